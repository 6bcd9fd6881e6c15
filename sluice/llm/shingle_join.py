"""Documents that share most of their word shingles, joined by a blocked sparse matrix product.

Documents are rows and shingles are columns of a sparse incidence matrix.  Its
product with its own transpose holds the number of shingles that any two
documents share, and sizes with that number give their Jaccard similarity.  Most
of the product is never made:

* Columns are put in order of how many documents hold them.  Two similar
  documents meet in their first columns, of which a fifth is enough for a
  similarity of 0.8.  So only these columns are multiplied across all documents,
  and the rarest come first.
* Pairs that meet there with too many columns passed, or whose sizes differ too
  much, can't reach the bound any more and go.
* For the others the remaining product is made in tiles, one block of columns
  after the other.  The overlap is added up, and a pair goes as soon as the
  columns left can't lift it to the bound.

Equal shingle sets are one row.  A column that many documents hold ties them to one
of them; other pairs of the column follow only where that left them apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.columns import CHUNK_BYTES, chunks, id_and_text
from sluice.llm.components import components
from sluice.session import ensure_checkpoint_dir, fresh_path
from sluice.sources.tables import read_table

WORDS = 5
PERCENT = 80
_SLOTS = 1 << 20  # of the table of column counts, whatever the number of columns
_SLICE = 1 << 16  # slots that are added up in one row
_FEW = 8  # rows of a column up to which all pairs are compared at once
_BLOCK_ROWS = 20_000  # rows of a column in one task
_HELD = 1 << 19  # entries that rows left apart are multiplied with in one task, about
_TILE = 1 << 21  # entries of the incidence matrix multiplied at once
_MARKS = 1 << 25  # bits that mark the sets of pairs
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SETS = ["id", "set", "n", "slice", "counts"]


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``.

    Words lie between ASCII white space, A to Z are lowered.  Fewer words than a
    shingle has are one shingle, no words are none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    width = min(words, len(found))
    if not width:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    rows = len(found) - width + 1
    mixed = np.full(rows, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + rows]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _set_id(columns: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(columns.tobytes())


def _signed(values: np.ndarray | list[int]) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _distinct_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[str, np.ndarray, int]]:
    """Text, shingles and set id of the first text of each distinct set in a task; empty sets are left out."""
    seen = set()
    for batch in chunks(batches):
        for text in batch.column("text").to_pylist():
            columns = shingles(text, words)
            name = _set_id(columns)
            if len(columns) and name not in seen:
                seen.add(name)
                yield text, columns, name


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> tuple[DataFrame, np.ndarray]:
    """``(id, set, n)`` of every row, and how many rows hold the columns of each hash slot.

    ``set`` is a hash that tells the shingle set, ``n`` its size.  The table of counts has a
    fixed size.  Columns of one slot share a count, so counts may be too high; they
    only serve to put rare columns first and to deal out full ones.  Equal sets
    of one task count once.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(_SLOTS, np.int64), set()
        kind = None
        for batch in chunks(batches):
            kind = batch.column("id").type
            names, sizes = [], []
            for text in batch.column("text").to_pylist():
                columns = shingles(text, words)
                names.append(_set_id(columns))
                sizes.append(len(columns))
                if names[-1] not in seen:
                    seen.add(names[-1])
                    np.add.at(total, (columns % np.uint64(_SLOTS)).astype(np.int64), 1)
            none = pa.nulls(len(names))
            yield pa.RecordBatch.from_arrays([batch.column("id"), _signed(names), pa.array(sizes, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names=_SETS)
        if seen:
            parts = [zlib.compress(total[i : i + _SLICE].tobytes(), 1) for i in range(0, _SLOTS, _SLICE)]
            none = pa.nulls(len(parts))
            yield pa.RecordBatch.from_arrays([none.cast(kind), none.cast(pa.int64()), none.cast(pa.int64()), pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names=_SETS)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(*(c.to_pylist() for c in batch.columns)):
                totals[i] = totals.get(i, 0) + np.frombuffer(zlib.decompress(part), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "counts"])

    path = fresh_path(spark, "shingle-sets")
    rows.mapInArrow(run, f"id {id_type}, set long, n long, slice int, counts binary").write.parquet(path)
    found = spark.read.parquet(path)
    parts = found.where("slice IS NOT NULL").select("slice", "counts").repartition(_SLOTS // _SLICE, "slice")
    counts = np.zeros(_SLOTS, np.int64)
    for i, part in parts.mapInArrow(add, "slice int, counts binary").collect():  # 8 MB in all
        counts[i * _SLICE : (i + 1) * _SLICE] = np.frombuffer(part, np.int64)
    return found.where("slice IS NULL").select("id", "set", "n"), counts


def _first_columns(texts: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """``(column, block, set, n, at)``: the first columns of each row, with the row's size and the columns before.

    ``block`` deals the rows of a column that very many rows hold.
    """
    shared = texts.sparkSession.sparkContext.broadcast((counts, max(_BLOCK_ROWS, 4 * int(counts.mean()))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (counts, most), held, size = shared.value, [], 0

        def flush() -> pa.RecordBatch:
            arrays = [np.concatenate(x) for x in zip(*held)]
            return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["column", "block", "set", "n", "at"])

        for _, columns, name in _distinct_sets(batches, words):
            n = len(columns)
            often = counts[(columns % np.uint64(_SLOTS)).astype(np.int64)]
            first = np.lexsort((columns, often))[: n - -(-percent * n // 100) + 1]
            blocks = (often[first] // most + 1).astype(np.uint64)
            block = (np.uint64(name) % blocks).astype(np.int32)
            block[blocks == 1] = -1  # the column is whole
            signed = np.array([name], np.uint64).view(np.int64)
            held.append((columns[first].view(np.int64), block, np.repeat(signed, len(first)), np.full(len(first), n), np.arange(len(first))))
            size += len(first)
            if size > 1 << 16:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return texts.mapInArrow(run, "column long, block int, set long, n long, at long")


def _reachable(n: int, at: int, m: int, to: int, percent: int) -> bool:
    """Whether rows of sizes ``n`` and ``m`` that first meet after ``at`` and ``to`` columns can be similar."""
    most = min(n - at, m - to)
    return 100 * most >= percent * (n + m - most)


def _meeting_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of rows that share a first column with few others, with ``column`` null.

    Rows ``a`` of a column with more come with the column.  They are paired with one row of about
    their size, ``b``, which is null if that can't be similar or is the row itself (``lead``).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, few, lead, last = None, [], None, None
        out: list[tuple] = []

        def close() -> None:  # a column with few rows: all pairs
            for i, (a, n, at) in enumerate(few):
                for b, m, to in few[i + 1 :]:
                    if _reachable(n, at, m, to, percent):
                        out.append((a, b, None, None, None, None))

        def tie(row: tuple[int, int, int]) -> None:
            nonlocal lead
            fresh = lead is None or 100 * lead[1] < percent * row[1]
            if fresh:
                lead = row
            tied = not fresh and _reachable(lead[1], lead[2], row[1], row[2], percent)
            out.append((row[0], lead[0] if tied else None, place[0], row[1], row[2], fresh))

        def taken() -> pa.RecordBatch:
            arrays = [pa.array(values, field.type) for values, field in zip(zip(*out), _MET)]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=_MET)

        for batch in batches:
            column, block = (batch.column(c).to_numpy() for c in ("column", "block"))
            # Most whole columns have one row only.  The ends of a batch may go on elsewhere.
            same = (column[1:] == column[:-1]) & (block[1:] == block[:-1])
            shared = block >= 0
            shared[:1] = shared[-1:] = True
            shared[1:-1] |= same[1:] | same[:-1]
            for column, block, name, n, at in zip(*(c.to_pylist() for c in batch.filter(pa.array(shared)).columns)):
                if place != (column, block):
                    close()
                    place, few, lead, last = (column, block), [], None, None
                if name == last:  # the same set from another task
                    continue
                last = name
                if lead is None and block < 0 and len(few) < _FEW:
                    few.append((name, n, at))
                    continue
                for row in few:
                    tie(row)
                few = []
                tie((name, n, at))
                if len(out) > 1 << 16:
                    yield taken()
        close()
        if out:
            yield taken()

    rows = members.repartition("column", "block").sortWithinPartitions("column", "block", "n", "set")
    return rows.mapInArrow(run, "a long, b long, column long, n long, at long, lead boolean")


_MET = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("column", pa.int64()), ("n", pa.int64()), ("at", pa.int64()), ("lead", pa.bool_())])


def similar(lefts: list[np.ndarray], rights: list[np.ndarray], of: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether each of ``rights`` is similar to the one of ``lefts`` that ``of`` names.

    This is the blocked product: overlaps are added up over four blocks of
    columns, and pairs that can't reach their bound any more are left out of the next.
    """
    left_size, right_size = np.array([len(x) for x in lefts]), np.array([len(x) for x in rights])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    left_row, right_row = np.repeat(np.arange(len(lefts)), left_size), np.repeat(np.arange(len(rights)), right_size)
    need = -(-percent * (left_size[of] + right_size) // (100 + percent))
    overlap = np.zeros(len(rights), np.int64)
    possible = np.minimum(left_size[of], right_size) >= need
    for block in range(4):
        here = left >> np.uint64(62) == block
        there = (right >> np.uint64(62) == block) & possible[right_row]
        left_size = left_size - np.bincount(left_row[here], minlength=len(lefts))
        right_size = right_size - np.bincount(right_row[there], minlength=len(rights))
        # An entry is told by its column and its row on the left.
        entries = left[here] + left_row[here].astype(np.uint64) * _MIX
        asked = right[there] + of[right_row[there]].astype(np.uint64) * _MIX
        overlap += np.bincount(right_row[there][np.isin(asked, entries)], minlength=len(rights))
        possible &= overlap + np.minimum(left_size[of], right_size) >= need
    return possible


def _texts_of(ends: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``(set, text)`` for the sets in ``ends``, and for a few others; a set may come more than once."""
    spark = ends.sparkSession
    slots = F.pmod("set", F.lit(_MARKS)) + 1
    maps = ends.groupBy(F.bitmap_bucket_number(slots).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slots)).alias("bits"))
    marks = bytearray(_MARKS // 8)  # which sets to fetch; a few others may share a bit with them
    for bucket, bits in maps.collect():  # 4 MB at most
        marks[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    wanted = spark.sparkContext.broadcast(bytes(marks))

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for text, _, name in _distinct_sets(batches, words):
            slot = name % _MARKS
            if wanted.value[slot >> 3] >> (slot & 7) & 1:
                found.append((name, text))
                size += len(text)
                if size > CHUNK_BYTES:
                    yield pa.RecordBatch.from_arrays([_signed([n for n, _ in found]), pa.array([t for _, t in found])], ["set", "text"])
                    found, size = [], 0
        yield pa.RecordBatch.from_arrays([_signed([n for n, _ in found]), pa.array([t for _, t in found], pa.string())], ["set", "text"])

    return texts.mapInArrow(fetch, "set long, text string")


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``(a, b)`` of ``pairs`` whose sets are similar; ``texts`` holds a text of each."""

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lefts, rights, names, of, size = [], [], [], [], 0
        lead, last = None, None  # the left row at hand, and the pair before

        def product() -> pa.RecordBatch:
            found = np.array(names)[similar(lefts, rights, np.array(of), percent)].reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

        for batch in chunks(batches):
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text"))):
                if (a, b) == last:
                    continue
                last = (a, b)
                columns = shingles(text, words)
                size += len(columns)
                if b is None:
                    lead = columns
                    lefts.append(columns)
                    continue
                rights.append(columns)
                names.append((a, b))
                of.append(len(lefts) - 1)
                if size > _TILE:
                    yield product()
                    lefts, rights, names, of, size = [lead], [], [], [], len(lead)
        if rights:
            yield product()

    sized = pairs.join(pairs.groupBy("a").agg(F.ceil(F.count("*") / 1000).cast("int").alias("blocks")), "a")
    dealt = sized.select("a", "b", F.pmod(F.xxhash64("b"), "blocks").cast("int").alias("block"))
    sides = dealt.select(F.col("b").alias("set"), "a", "b", "block").unionByName(
        dealt.select(F.col("a").alias("set"), "a", F.lit(None).cast("long").alias("b"), "block").distinct()
    )
    met = texts.join(sides, "set").select("a", "block", "b", "text").repartition("a", "block").sortWithinPartitions("a", "block", "b")
    return met.mapInArrow(multiply, "a long, b long")


def _links_left_apart(members: DataFrame, found: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between rows of full columns that ``found (node, component)`` doesn't connect yet.

    The smallest component number of a column most likely names its largest component.  The
    rows outside it are multiplied with the rows inside and with each other.  That is done in
    tiles, each with a block of these rows as columns of its own, so the pairs are
    never rows of a table.
    """
    named = members.join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    main = named.groupBy("column").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("main != other").drop("other")
    outside = named.join(main, "column").where("component != main").select(F.col("main").alias("tile"), "set", "n").distinct()
    inside = named.select(F.col("component").alias("tile"), "set", "n").distinct().join(outside.select("tile").distinct(), "tile", "left_semi")
    held = inside.withColumn("outside", F.lit(False)).unionByName(outside.withColumn("outside", F.lit(True)))
    blocks = held.groupBy("tile").agg(F.ceil(F.sum("n") / _HELD).cast("int").alias("blocks"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (
        held.join(blocks, "tile").select("tile", F.pmod(F.xxhash64("set"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks"), "set", "outside")
        .unionByName(outside.join(blocks, "tile").select("tile", each.alias("block"), F.lit(True).alias("asks"), "set", F.lit(True).alias("outside")))
    )

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last, kept, table = None, None, [], None
        for batch in chunks(batches):
            links = []
            for tile, block, asks, name, outside, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place != (tile, block):
                    place, last, kept, table = (tile, block), None, [], None
                if last == (asks, name):  # one set from several tasks
                    continue
                last = (asks, name)
                row = shingles(text, words)
                if not asks:
                    kept.append((name, outside, row))
                    continue
                if not kept:
                    continue
                if table is None:
                    sizes, names = np.array([len(r) for _, _, r in kept]), np.array([n for n, _, _ in kept])
                    groups = np.where([apart for _, apart, _ in kept], np.arange(1, len(kept) + 1), 0)  # rows inside are connected
                    columns, owners = np.concatenate([r for _, _, r in kept]), np.repeat(np.arange(len(kept)), sizes)
                    order = np.argsort(columns)
                    table = columns[order], owners[order]
                low, high = np.searchsorted(table[0], row), np.searchsorted(table[0], row, "right")
                hits = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(int((high - low).sum()))
                overlap = np.bincount(table[1][hits], minlength=len(kept))
                near = np.flatnonzero((100 * overlap >= percent * (sizes + len(row) - overlap)) & (names != name))
                # One link to each group will do, and makes them one group.
                met, first = np.unique(groups[near], return_index=True)
                links += [(name, other) for other in names[near[first]].tolist()]
                groups[np.isin(groups, met)] = met[0] if len(met) else 0
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()), pa.array([y for _, y in links], pa.int64())], ["a", "b"])

    met = texts.join(rows, "set").select("tile", "block", "asks", "set", "outside", "text").repartition("tile", "block")
    return met.sortWithinPartitions("tile", "block", "asks", "set").mapInArrow(multiply, "a long, b long")


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row.

    Two rows are linked if they share at least ``percent`` of the distinct shingles
    that either has.  ``component_id`` is the smallest id that links lead to, the
    row's own included.  A null text and one without words have no shingles and no
    links.  Rows with a null id take part; they get the smallest id of their
    component, null if it has none.  Repeated rows stay.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = fresh_path(spark, "shingle-join")
    texts = id_and_text(docs, id_col, text_col).select("text")
    sets, counts = shingle_sets(docs, id_col, text_col, words)
    _meeting_pairs(_first_columns(texts, counts, words, percent), percent).write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    full = met.where("column IS NOT NULL")
    leads = full.where("lead").select("column", F.lit(-1).alias("block"), F.col("a").alias("set"), "n", "at")
    across = _meeting_pairs(leads, percent)  # the blocks of a column among each other
    # A row is compared with the one that it was paired with in most columns.
    ties = full.unionByName(across.where("column IS NOT NULL")).where("b IS NOT NULL").groupBy("a", "b").agg(F.count("*").alias("columns"))
    closest = ties.groupBy("a").agg(F.max_by("b", F.struct("columns", "b")).alias("b"))
    few = met.unionByName(across).where("column IS NULL").select("a", "b")
    few.unionByName(closest).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).unionByName(full.select(F.col("a").alias("set")))
    _texts_of(ends, texts, words).write.option("compression", "zstd").parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    links = _links(pairs, texts, words, percent).checkpoint()
    members = full.select("column", F.col("a").alias("set"), "n")
    links = links.unionByName(_links_left_apart(members, components(links), texts, words, percent)).checkpoint()

    first = sets.where("n > 0").groupBy("set").agg(F.min("id").alias("first"))
    named = first.join(components(links).withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = named.join(smallest, "component").select("set", "component_id")
    linked = sets.where("n > 0").join(by_set, "set").select("id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(sets.where("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of similar texts of every document."""
    return shingle_groups(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).withColumnRenamed("id", "doc_id")
