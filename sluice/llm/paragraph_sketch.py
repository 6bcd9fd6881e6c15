"""Compare versions of a document by invertible Bloom lookup sketches.

Every distinct paragraph is hashed and added to three cells of a sketch; a cell
holds the exclusive-or of its paragraph digests.  Subtracting two sketches, again by
exclusive-or, cancels what the versions share.  Part of a digest checks the rest, so
cells that are left with one digest give it away; taking it out of its other cells
uncovers more, until all digests that differ are known.

A fingerprint deals the paragraphs out into groups of a few each and holds one
sketch for every group, so it grows with the document.  Each sketch is large enough
to be peeled on its own.  If the difference of two stored sketches gets stuck,
their digests can therefore be recovered and put into larger ones.

Everything is a column expression on the row that holds both versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sluice.llm.columns import id_and_text
from sluice.sources.tables import read_table

_WIDTHS = (7, 13, 29, 61, 127, 251, 509)  # cells of each of a sketch's three tables, by size
_GROUP = 6  # paragraphs a group holds at most on average
_ROUNDS = 24
_CHECK_BITS = 24
_SLOT_BITS = 13
_LONG_LINE = 200


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def paragraphs(text: Column) -> Column:
    """Distinct non-blank lines; long ones are cut after each sentence."""
    cut = lambda x: F.when(F.length(x) > _LONG_LINE, F.split(x, r"(?<=[.!?;|])\s+|(?<=[。！？])")).otherwise(F.array(x))
    return F.array_distinct(F.filter(F.flatten(F.transform(F.split(text, "\n"), cut)), lambda x: ~x.rlike(r"^\s*\z")))


def digests(text: Column) -> Column:
    """One number per distinct paragraph; its low bits check the others."""
    return F.array_distinct(F.transform(paragraphs(text), lambda x: _let(F.shiftright(F.xxhash64(x), _CHECK_BITS), _checked)))


def _checked(h: Column) -> Column:
    return F.shiftleft(h, _CHECK_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(h), 64 - _CHECK_BITS))


def sketch(found: Column, width: Column) -> Column:
    """Cells of an array of digests; each of three tables of ``width`` cells takes other bits of them."""

    def table(first_bit: Column) -> Column:
        slot = lambda d: (F.call_function("shiftrightunsigned", d, first_bit).bitwiseAND(F.lit((1 << _SLOT_BITS) - 1).cast("long")) % width).cast("int")
        add = lambda i: lambda cell, d: F.when(d["slot"] == i, cell.bitwiseXOR(d["key"])).otherwise(cell)
        placed = F.transform(found, lambda d: F.struct(slot(d).alias("slot"), d.alias("key")))
        return _let(placed, lambda p: F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.aggregate(p, F.lit(0).cast("long"), add(i))))

    return F.flatten(F.transform(F.array(*(F.lit(_CHECK_BITS + t * _SLOT_BITS) for t in range(3))), table))


def subtract(a: Column, b: Column) -> Column:
    """Cells of what only one of two sketches of equal size holds."""
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column) -> Column:
    """All digests in a sketch or a difference; null if it is too small to tell."""
    single = lambda c: (c != 0) & (_checked(F.shiftright(c, _CHECK_BITS)) == c)

    def turn(state: Column, _: Column) -> Column:
        def go_on(more: Column) -> Column:
            left = subtract(state["cells"], sketch(more, (F.size(state["cells"]) / 3).cast("int")))
            return F.when(F.size(more) > 0, F.struct(left.alias("cells"), F.concat(state["known"], more).alias("known"), F.lit(True).alias("going"))).otherwise(
                F.struct(state["cells"].alias("cells"), state["known"].alias("known"), F.lit(False).alias("going"))
            )

        return F.when(state["going"], _let(F.array_distinct(F.filter(state["cells"], single)), go_on)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("known"), F.lit(True).alias("going"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn)
    return _let(end, lambda s: F.when(~F.exists(s["cells"], lambda c: c != 0), s["known"]))


def _first(attempt, kind: str, widths: tuple[int, ...] = _WIDTHS) -> Column:
    """What the smallest size gives for which ``attempt(width)`` is not null."""
    return F.aggregate(F.array(*map(F.lit, widths)), F.lit(None).cast(kind), lambda found, width: F.coalesce(found, attempt(width)))


def _dealt(found: Column, groups: Column) -> Column:
    """Digests dealt out into ``groups`` arrays by their hash.

    This goes in two steps, as looking at all digests for each group would take time
    that grows with the square of their number.
    """
    group_of = lambda d, n: F.pmod(F.xxhash64(d), n)

    def deal(s: Column) -> Column:
        step = F.ceil(F.sqrt(s["groups"])).cast("int")

        def part(first: Column) -> Column:
            last = F.least(first + step, s["groups"]) - 1
            inside = F.filter(s["found"], lambda d: group_of(d, s["groups"]).between(first, last))
            return _let(inside, lambda some: F.transform(F.sequence(first, last), lambda g: F.filter(some, lambda d: group_of(d, s["groups"]) == g)))

        return F.flatten(F.transform(F.sequence(F.lit(0), s["groups"] - 1, step), part))

    return _let(F.struct(found.alias("found"), groups.alias("groups")), deal)


def _sketches(dealt: Column) -> Column:
    """A sketch for each group of digests, as large as it takes to peel it."""
    readable = lambda members: _first(lambda w: _let(sketch(members, w), lambda c: F.when(peel(c).isNotNull(), c)), "array<bigint>")
    return F.transform(dealt, readable)


def with_fingerprints(df: DataFrame, name: str, texts: Column) -> DataFrame:
    """``df`` with the fingerprints of an array of texts in the column ``name``.

    Each is ``(n, sketches)``: the number of paragraphs and a sketch for each group of
    them.  The number of groups is a power of two.  Each step is a column of its own,
    as deeply nested functions take long to plan.
    """
    groups = lambda n: F.pow(F.lit(2), F.ceil(F.log2(F.greatest(n / _GROUP, F.lit(1.0))))).cast("int")
    df = df.withColumn(name, F.transform(texts, digests))
    df = df.withColumn(name, F.transform(name, lambda d: F.struct(F.size(d).alias("n"), _dealt(d, groups(F.size(d))).alias("dealt"))))
    return df.withColumn(name, F.transform(name, lambda f: F.struct(f["n"].alias("n"), _sketches(f["dealt"]).alias("sketches"))))


def with_likeness(df: DataFrame, name: str, one: Column, others: Column) -> DataFrame:
    """``df`` with the share of paragraphs that ``one`` fingerprint and each of the ``others`` have in common.

    It goes from 0 to 1, and is 1 if both are empty.  It comes from the fingerprints
    alone.  That of fewer groups is first dealt out into as many as the other has.  Then
    sketches are subtracted and peeled.  Where that gets stuck, the digests of both are
    recovered and put into larger sketches.  The result is exact but for clashes of
    40-bit hashes; it is null if the largest sketches fail too, which takes digests that
    share all three cells at every size.
    """
    groups = lambda f: F.size(f["sketches"])
    field = lambda p, **more: F.struct(*(more.get(k, p[k]).alias(k) for k in ("few", "many", "both")))
    same = lambda p: F.size(p["few"]) == F.size(p["many"])

    def pair(other: Column) -> Column:
        fewer = groups(one) <= groups(other)
        side = lambda x, y: F.when(fewer, x["sketches"]).otherwise(y["sketches"])
        return F.struct(side(one, other).alias("few"), side(other, one).alias("many"), (one["n"] + other["n"]).alias("both"))

    def apart(x: Column, y: Column) -> Column:
        at_once = F.when(F.size(x) == F.size(y), F.array_size(peel(subtract(x, y))))
        # Only where that is null are the digests of both needed.
        return _let(at_once, lambda n: F.struct(n.alias("n"), F.when(n.isNull(), peel(x)).alias("a"), F.when(n.isNull(), peel(y)).alias("b")))

    def counted(d: Column) -> Column:
        larger = _first(lambda w: F.array_size(peel(subtract(sketch(d["a"], w), sketch(d["b"], w)))), "int", _WIDTHS[1:])
        return F.coalesce(d["n"], larger)

    df = df.withColumn(name, F.transform(others, pair))
    df = df.withColumn("__dealt", F.transform(name, lambda p: F.when(~same(p), _dealt(F.flatten(F.transform(p["few"], peel)), F.size(p["many"])))))
    df = df.withColumn("__dealt", F.transform("__dealt", lambda d: F.when(d.isNotNull(), _sketches(d))))
    df = df.withColumn(name, F.zip_with(name, "__dealt", lambda p, d: field(p, few=F.coalesce(d, p["few"])))).drop("__dealt")
    df = df.withColumn(name, F.transform(name, lambda p: F.struct(F.zip_with(p["few"], p["many"], apart).alias("parts"), p["both"].alias("both"))))
    total = lambda p: F.aggregate(F.transform(p["parts"], counted), F.lit(0), lambda n, d: n + d)
    df = df.withColumn(name, F.transform(name, lambda p: F.struct(total(p).alias("apart"), p["both"].alias("both"))))
    return df.withColumn(name, F.transform(name, lambda p: F.when(p["both"] == 0, 1.0).otherwise((p["both"] - p["apart"]) / (p["both"] + p["apart"]))))


def written(found: Column) -> Column:
    """A fingerprint as text: the number of paragraphs, then each sketch's cells, empty for unused ones, behind a ``;``."""
    cell = lambda c: F.when(c == 0, "").otherwise(F.lower(F.hex(c)))
    return F.concat_ws(";", found["n"].cast("string"), F.transform(found["sketches"], lambda s: F.array_join(F.transform(s, cell), ",")))


def read_fingerprint(text: Column) -> Column:
    """The fingerprint that ``written`` gave as text."""
    cell = lambda c: F.when(c == "", F.lit(0).cast("long")).otherwise(F.conv(c, 16, -10).cast("long"))
    cells = lambda s: F.transform(F.split(s, ","), cell)
    return _let(F.split(text, ";"), lambda p: F.struct(p[0].cast("int").alias("n"), F.transform(F.slice(p, 2, F.size(p) - 1), cells).alias("sketches")))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """``(id, text, next)``: each row with the text of the next one by descending id; the last is followed by the first.

    Rows are dealt out by ranges of the id and looked at range by range.  The
    first row of a range is also sent to the range before, whose last row needs
    it.  Of the ranges, no more than a border and a largest id reach the driver.
    Equal ids follow the hash of their texts; null ids come last, and if all are
    null the last row is followed by itself.
    """
    rows = id_and_text(docs, id_col, text_col)
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = rows.select(F.percentile_approx("id", [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else []
    borders = F.array(*(F.lit(b) for b in sorted(set(borders or [])))) if borders else F.array().cast("array<long>")
    part = F.size(F.filter(borders, lambda b: b < F.col("id")))
    tops = sorted((r for r in rows.groupBy(part.alias("part")).agg(F.max("id").alias("top")).collect() if r["top"] is not None), reverse=True)
    goes_to = [(after["top"], before["part"]) for before, after in zip(tops, tops[1:] + tops[:1])]
    if goes_to:
        targets = F.create_map(*(F.lit(x) for pair in goes_to for x in pair))
        extra = F.when(F.col("id").isNotNull(), F.get(F.filter(F.array(targets[F.col("id")]), lambda x: x.isNotNull()), F.lit(0)))
    else:
        extra = F.lit(None).cast("int")
    places = F.filter(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")), F.struct(extra.alias("part"), F.lit(True).alias("guest"))), lambda p: p["part"].isNotNull())
    order = Window.partitionBy("part").orderBy("guest", F.col("id").desc_nulls_last(), F.xxhash64("text"))
    placed = rows.select("id", "text", F.explode(places).alias("p")).select("id", "text", "p.part", "p.guest")
    placed = placed.repartitionById(n, "part")  # by a hash some tasks would get several ranges
    return placed.withColumn("next", F.lead("text").over(order)).where("not guest").select("id", "text", F.coalesce("next", "text").alias("next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of every document and of an edit of it, which ends like the next document, with their likeness."""
    pairs = with_next(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), n - half), F.left(F.col("next"), half))
    df = pairs.select("id", n.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next")
    df = with_fingerprints(df, "prints", F.array("text", "edited", "next"))
    df = with_likeness(df, "near", F.col("prints")[0], F.slice("prints", 2, 2))
    return df.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("prints")[0]).alias("fingerprint"), written(F.col("prints")[1]).alias("edited_fingerprint"),
        F.col("near")[0].alias("near_edited"), F.col("near")[1].alias("near_next"),
    )
