"""Near-duplicate documents by SimHash, found through the binary Golay code.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its shingles.  Fingerprints within four bits of each other are linked.
To find them without comparing all pairs:

* The fingerprint is cut into five blocks of about 13 bits.  Four differing bits
  leave at least one block equal.
* The other 51 bits give two segments of 23 bits.  One of them differs in at
  most two bits.
* Every 23-bit word lies within three bits of exactly one word of the perfect
  Golay code.  Two words that differ in at most two bits have a word halfway, so
  they share a code word within four bits.  A word has 5.3 such code words on
  average, and their 12-bit indices are its keys.

A block with the index of a nearby code word is a key of 25 bits.  Fingerprints
that share a key are compared exactly.  Only distinct fingerprints take part, so
any number of exact copies counts once, and each key's group yields links that
span it, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.columns import chunks, id_and_text, numbered
from sluice.llm.components import components
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

MOST_BITS = 4
_SEED = 42
_GENERATOR = 0b101011100011  # of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
_SLICE = 1 << 16  # shingles whose bits are counted at once
_PAIRWISE = 8  # members of a key's group up to which all are compared side by side


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of ``text``; zero for a text without words.

    Words lie between ASCII white space, A to Z are lowered.  A text with fewer
    words than a shingle has is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), _SLICE):
        part = [digest(line[a:b], _SEED) for a, b in zip(starts[i : i + _SLICE], ends[i : i + _SLICE])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""
    rows = id_and_text(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


@lru_cache(maxsize=1)
def _near_code_words() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each remainder by the generator: the flips of at most four bits that
    lead to a code word, and how many; and the remainders of single bits."""
    single = []
    for bit in range(23):
        r = 1 << bit
        for k in range(22, 10, -1):
            r ^= (_GENERATOR << (k - 11)) if r >> k & 1 else 0
        single.append(r)
    flips: list[list[int]] = [[] for _ in range(1 << 11)]
    for n in range(5):
        for bits in combinations(range(23), n):
            r = 0
            for b in bits:
                r ^= single[b]
            flips[r].append(sum(1 << b for b in bits))
    table = np.zeros((1 << 11, max(map(len, flips))), np.uint64)
    for r, found in enumerate(flips):
        table[r, : len(found)] = found
    return table, np.array([len(x) for x in flips]), np.array(single, np.uint64)


def golay_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` (23-bit) with the 12-bit indices of all code words within four bits."""
    table, counts, single = _near_code_words()
    rest = np.zeros(len(words), np.uint64)
    for bit in range(23):
        rest ^= np.where(words >> np.uint64(bit) & np.uint64(1) == 1, single[bit], np.uint64(0))
    rest = rest.astype(np.int64)
    which = np.repeat(np.arange(len(words)), counts[rest])
    nth = np.arange(len(which)) - np.repeat(np.cumsum(counts[rest]) - counts[rest], counts[rest])
    # The code is systematic in its upper 12 bits, so these name the code word.
    return which, (words[which] ^ table[rest[which], nth]) >> np.uint64(11)


def _keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, with its position."""
    keys, owners = [], []
    for n, (low, high) in enumerate(_BLOCKS):
        width = np.uint64(high - low)
        block = fps >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)
        rest = fps & np.uint64((1 << low) - 1) | (fps >> np.uint64(high) << np.uint64(low) if high < 64 else np.uint64(0))
        for half in range(2):
            which, index = golay_indices(rest >> np.uint64(23 * half) & np.uint64((1 << 23) - 1))
            keys.append(((np.uint64(2 * n + half) << np.uint64(12) | index) << width) | block[which])
            owners.append(which)
    return np.concatenate(keys), np.concatenate(owners)


def _near(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= most


def _spanning_links(keys: np.ndarray, fps: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key; ``keys`` are sorted.

    Small groups are compared side by side.  In a larger one each member takes
    its neighbours out of those not yet reached, so every member is linked once.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= _PAIRWISE, sizes)
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for lag in range(1, _PAIRWISE):
        i = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
        i = i[_near(fps[i], fps[i + lag], most)]
        left.append(fps[i])
        right.append(fps[i + lag])
    for g in np.flatnonzero(sizes > _PAIRWISE):
        rest = np.unique(fps[starts[g] : starts[g] + sizes[g]])
        while len(rest):
            reached, rest = [rest[:1]], rest[1:]
            while reached and len(rest):
                for one in reached.pop():
                    hit = _near(rest, one, most)
                    if hit.any():
                        reached.append(rest[hit])
                        left.append(np.full(int(hit.sum()), one))
                        right.append(rest[hit])
                        rest = rest[~hit]
    return np.concatenate(left), np.concatenate(right)


def near_links(fps: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``most_bits`` of each other."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find fingerprints up to {MOST_BITS} bits apart")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fp").to_numpy(zero_copy_only=False)
            keys, owners = _keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values[owners])], ["key", "fp"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the last key, which may go on in the next batch

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            a, b = _spanning_links(rows[0], rows[1].view(np.uint64), most_bits)
            found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(found)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            now = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fp")])
            if held and now[0, 0] == now[0, -1] == held[-1][0, -1]:
                held.append(now)
                continue
            rows = np.concatenate([*held, now], axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1])
            held = [rows[:, cut:]]
            if cut:
                yield compare(rows[:, :cut])
        if held:
            yield compare(np.concatenate(held, axis=1))

    keyed = fps.select("fp").distinct().mapInArrow(spread, "key long, fp long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _smallest_ids(marked: DataFrame, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(fp, component)`` of each fingerprint, and ``(component, component_id)`` with the smallest id of each component."""
    classes = marked.groupBy("fp").agg(F.min("id").alias("first"))
    found = components(near_links(classes, most_bits))
    named = classes.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    return named.select("fp", "component"), named.groupBy("component").agg(F.min("first").alias("component_id"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, most_bits: int = MOST_BITS
) -> DataFrame:
    """``(id, fp, component_id)``: ``component_id`` is the smallest id among all rows
    that chains of near fingerprints lead to, the row's own included.

    A null text is an empty one, and all texts without words are alike.  Rows
    with a null id take part; they get the smallest id of their component, which
    is null if no row of it has one.  Repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    named, smallest = _smallest_ids(marked, most_bits)
    by_fp = named.join(smallest, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("id", "fp", "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, most_bits: int = MOST_BITS
) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id.

    Null ids come last.  Rows are told apart by a number of their own, so of
    several rows with the smallest id one stays, and a row never goes for what
    another row with its id holds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = numbered(docs, "__row")
    id_ = F.col(f"`{id_col}`")
    named = rows.select(F.struct(id_.isNull().alias("none"), id_.alias("id"), F.col("__row").alias("row")).alias("id"), F.col(f"`{text_col}`").alias("text"))
    marked = fingerprints(named, "id", "text", shingle).checkpoint()
    _, smallest = _smallest_ids(marked, most_bits)
    return rows.join(smallest.select(F.col("component_id.row").alias("__row")), "__row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
