"""Remove long strings that occur more than once in a corpus, by suffix sorting.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else.  To find these strings, suffixes are sorted by their first ``length``
bytes, and only where a repeat can be:

* Each string is assigned to the smallest hash among the short grams inside it
  (the leftmost of equals).  Equal strings have the same one, so they meet.
  Neighbouring strings mostly share theirs and form one block of text, so a
  corpus has about one gram per 85 bytes.  Blocks whose gram is found once in
  the corpus are done with.
* Of equal blocks one goes on, with their number as its weight.  Their texts are
  fetched and dealt out by gram, and each task sorts the suffixes it has.
* Sorting is deep-shallow.  A multikey quicksort that takes eight bytes as one
  symbol orders the first 24 bytes.  Groups that are still tied have long common
  prefixes; for these a blind trie is built from the top: a group's members are
  compared with its first one, the shortest common prefix is where the trie
  branches, and only the byte there tells the branches apart.

A string is repeated if its leaf holds a weight of two or more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.llm.columns import id_and_text
from sluice.session import fresh_path
from sluice.sources.tables import read_table

_GRAM = 24
_SEGMENT = 1 << 20  # bytes that are hashed at once
_SORTED = 1 << 20  # bytes of blocks whose suffixes are sorted together
_SHALLOW = 24
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    n = len(x) - width + 1
    rows = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


class BlockHasher:
    """Cuts bytes into blocks of strings that share their smallest gram."""

    def __init__(self, length: int):
        if length < 2 * _GRAM:
            raise ValueError(f"length must be at least {2 * _GRAM} bytes")
        self.length = length
        most = 2 * _SEGMENT + length
        self._up, self._down = _powers(_BASE, most), _powers(_INVERSE, most)

    def __call__(self, data: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, ...]:
        """``strings`` are the (sorted) starts to look at.  Per block: the place of its
        first string in ``strings``, how many it has, its gram's and its own hash."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        hashes = lambda a, b: (sums[b] - sums[a]) * self._down[a]
        n = len(data) - _GRAM + 1
        grams = _mix((sums[_GRAM:] - sums[:-_GRAM]) * self._down[:n])
        low = np.uint64((1 << 24) - 1)
        owner = (_sliding_min(grams & ~low | np.arange(n, dtype=np.uint64), self.length - _GRAM + 1) & low).astype(np.int64)[strings]
        first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (strings[1:] != strings[:-1] + 1))))
        count = np.diff(np.append(first, len(strings)))
        start = strings[first]
        own = hashes(start, start + count - 1 + self.length)
        return first, count, grams[owner[first]], _mix(own ^ (owner[first] - start).astype(np.uint64) * np.uint64(_BASE))


def _segments(texts: Iterable[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side in bounded pieces: bytes, starts of strings, their text and place there."""
    parts, size = [], 0

    def flush():
        data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
        sizes = np.array([len(p) for _, _, p in parts])
        counts = sizes - length + 1
        begin = np.repeat(np.cumsum(sizes) - sizes, counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return data, begin + inside, np.repeat([i for i, _, _ in parts], counts), np.repeat([o for _, o, _ in parts], counts) + inside

    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, _SEGMENT):
            parts.append((i, at, text[at : at + _SEGMENT + length - 1]))
            size += len(parts[-1][2])
            if size >= _SEGMENT:
                yield flush()
                parts, size = [], 0
    if parts:
        yield flush()


def _symbols(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each place as one number that sorts like them."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(">u8").ravel().astype(np.uint64)


def _groups(sorted_keys: tuple[np.ndarray, ...]) -> np.ndarray:
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for k in sorted_keys:
        new[1:] |= k[1:] != k[:-1]
    return np.cumsum(new) - 1


def repeated_strings(data: bytes, starts: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` have a total weight of two or more."""
    text = np.frombuffer(data + bytes(length + 8), np.uint8)
    repeated = weights >= 2
    live, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(keys: np.ndarray) -> None:
        """Order each group by the keys; a string that is alone then is done with."""
        nonlocal live, group
        order = np.lexsort((keys, group)) if group.any() else np.argsort(keys)
        live, found = live[order], _groups((group[order], keys[order]))
        shared = np.bincount(found)[found] > 1 if len(found) else np.zeros(0, bool)
        live, group = live[shared], _groups((found[shared],))

    for depth in range(0, _SHALLOW, 8):
        split(_symbols(text, starts[live] + depth))
    depths = np.full(len(starts), _SHALLOW)
    while len(live):
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        at, leader = starts[live], starts[live[first]][group]
        common, going = depths[live], np.arange(len(live))
        while len(going):  # common prefix with the group's first member, eight bytes a step
            a, b = _symbols(text, at[going] + common[going]), _symbols(text, leader[going] + common[going])
            unequal = (a ^ b).astype(">u8").view(np.uint8).reshape(-1, 8) != 0
            step = np.where(unequal.any(axis=1), unequal.argmax(axis=1), 8)
            common[going] += step
            going = going[(step == 8) & (common[going] < length)]
        branch = np.minimum.reduceat(np.minimum(common, length), first)[group]
        leaf = branch == length
        repeated[live[leaf]] = True
        depths[live] = branch
        live, group = live[~leaf], _groups((group[~leaf],))
        split(text[starts[live] + depths[live]].astype(np.uint64))
    return repeated


def _ranges(flags: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Byte ranges covered by the flagged strings of one block."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2].tolist(), (edges[1::2] - 1 + length).tolist()


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """``(text_key, start, n, gram, block)``: the blocks of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        for batch in batches:
            hasher = hasher or BlockHasher(length)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            values = (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("data"))
            for data, strings, owner, place in _segments(values, length):
                first, count, gram, block = hasher(data, strings)
                columns = [keys[owner[first]], place[first], count, gram.view(np.int64), block.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "start", "n", "gram", "block"])

    return texts.select("text_key", "data").mapInArrow(run, "text_key long, start long, n long, gram long, block long")


def _sorted_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """``(gram, block, starts, ends)``: what is repeated inside each block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def sort() -> pa.RecordBatch:
            counts, sizes = np.array([r[3] for r in rows]), np.array([len(r[4]) for r in rows])
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
            flags = repeated_strings(b"".join(r[4] for r in rows), starts, np.repeat([r[2] for r in rows], counts), length)
            found = [(r[0], r[1], *_ranges(f, length)) for r, f in zip(rows, np.split(flags, np.cumsum(counts)[:-1])) if f.any()]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = list(zip(*found)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["gram", "block", "starts", "ends"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "block", "weight", "n", "data"))):
                if size >= _SORTED and row[0] != rows[-1][0]:
                    yield sort()
                    rows.clear()
                    size = 0
                if not rows or rows[-1][:2] != row[:2]:
                    rows.append(row)
                    size += len(row[4])
        if rows:
            yield sort()

    dealt = blocks.repartition("gram").sortWithinPartitions("gram", "block")
    return dealt.mapInArrow(run, "gram long, block long, starts array<long>, ends array<long>")


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    """What is left of ``text``, the bytes removed and the runs they form."""
    kept, end, runs, removed = [], 0, 0, 0
    for r in sorted((r["from"], r["to"]) for r in ranges):
        if r[0] > end or not runs:
            kept.append(text[end : r[0]])
            runs += 1
            removed += r[1] - r[0]
            end = r[1]
        elif r[1] > end:
            removed += r[1] - end
            end = r[1]
    return b"".join(kept) + text[end:], removed, runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes outside all strings of ``length`` bytes that
    start at another place too, in the same row or another.  Repeats are judged on
    the input, so all occurrences go.  A cut may fall inside a character.

    A null text is an empty one.  Rows count one by one: repeated rows remove each
    other, and a null id makes no difference.  Strings never span two rows.
    """
    texts = id_and_text(docs, id_col, text_col).select(
        "id", F.xxhash64("text", F.octet_length("text")).alias("text_key"), F.col("text").cast("binary").alias("data")
    )
    # A written table is compressed, which a checkpoint is not.
    path = fresh_path(docs.sparkSession, "text-blocks")
    _blocks(texts, length).write.option("compression", "zstd").parquet(path)
    # No hash is null.  Saying so here, not only in the last join, lets Spark deal the blocks out once for both uses.
    blocks = docs.sparkSession.read.parquet(path).where("gram IS NOT NULL AND block IS NOT NULL")
    # Counted where the blocks are dealt by gram anyway: a count of its own would shuffle all grams once more.
    shared = blocks.withColumn("met", F.count("*").over(Window.partitionBy("gram"))).where("met > 1").drop("met")
    distinct = shared.groupBy("gram", "block").agg(
        F.count("*").alias("weight"), F.min(F.struct("text_key", "start", "n")).alias("at")
    )
    wanted = distinct.groupBy(F.col("at.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("gram", "block", "weight", "at.start", "at.n")).alias("wanted")
    )
    # The id goes along unused: so this join reads the same columns of the texts as
    # the last one, and Spark shuffles them once for both.
    fetched = texts.join(wanted, "text_key").select("id", F.explode("wanted").alias("w"), "data").select(
        "id", "w.gram", "w.block", "w.weight", "w.n",
        F.substring("data", (F.col("w.start") + 1).cast("int"), (F.col("w.n") + length - 1).cast("int")).alias("data"),
    )
    found = _sorted_blocks(fetched, length)
    ranges = (
        shared.join(found, ["gram", "block"])
        .select("text_key", "start", "n", F.explode(F.arrays_zip("starts", "ends")).alias("r"))
        .groupBy("text_key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("r.starts")).alias("from"), (F.col("start") + F.least(F.col("r.ends"), F.col("n") - 1 + length)).alias("to"))).alias("ranges"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [x.as_buffer().to_pybytes() for x in batch.column("data")]
            done = [_cut(d, r or []) for d, r in zip(data, batch.column("ranges").to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "n_bytes": pa.array([len(d) for d in data], pa.int64()),
                "n_removed": pa.array([x[1] for x in done], pa.int64()),
                "n_spans": pa.array([x[2] for x in done], pa.int64()),
                "kept": pa.array([x[0] for x in done], pa.binary()),
            })

    kind = texts.schema["id"].dataType.simpleString()
    marked = texts.join(ranges, "text_key", "left").select("id", "data", "ranges")
    return marked.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
