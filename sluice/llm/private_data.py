"""Find personal data: by its form, and by the contexts that its form teaches.

E-mail and IP addresses, card and telephone numbers are found by their form.
These seeds stand in contexts such as ``call me at``.  Contexts and the
identifier-like tokens that they precede make a graph, scored in turns: a context
that met enough different seeds, and little else, is trusted, and tokens behind it
whose form alone says nothing become seeds for further contexts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.llm.columns import chunks, id_and_text, numbered
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_MIN_SEEDS = 3
_MIN_SCORE = 0.5

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's first digit is where its run of digits starts, so these need not
# try the others; possessive runs keep them linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\s\"'<>()\[\]{},;:=])[^\s\"'<>()\[\]{},;:=0-9@]*+[0-9@][^\s\"'<>()\[\]{},;]*+")
# A word ends at white space or with a sign that introduces a value, as in ``id:7``.
_PIECE = re.compile(r"\n|[^\s:=]++[:=]?|[:=]")
_LETTER = re.compile(r"[^\W\d_]")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            yield start, m.end()
            end = m.end()
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind and start."""
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def _pieces(text: str) -> Iterator[tuple[str, int]]:
    """Each word's context, the two words before it on its line in lower case, and its end."""
    before: tuple[str, ...] = ()
    for m in _PIECE.finditer(text):
        if m[0] == "\n":
            before = ()
        else:
            yield " ".join(before), m.end()
            before = (*before[-1:], m[0].lower())


def _mentions(text: str, base: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and identifier-like tokens with their contexts.

    ``times`` of a context's first mention says how often the context stands in the
    text without any of these behind it.  Long values are known by a digest.
    """
    taken = sorted((s, e) for _, s, e in base)
    found = [(s, e, k) for k, s, e in base]
    n = 0
    for m in _TOKEN.finditer(text):
        while n < len(taken) and taken[n][1] <= m.start():
            n += 1
        if (n == len(taken) or taken[n][0] >= m.end()) and m.end() - m.start() >= 5:
            found.append((m.start(), m.end(), None))
    if not found:
        return []
    found.sort(key=lambda f: f[:2])
    out, pieces = [], _pieces(text)
    context, end = next(pieces)
    for s, e, kind in found:
        while end <= s:
            context, end = next(pieces)
        if _LETTER.search(context):
            value = text[s:e] if e - s <= 32 else xxhash.xxh3_128_hexdigest(text[s:e])
            out.append({"context": context, "value": value, "kind": kind, "start": s, "end": e, "times": 0})
    places = Counter(m["context"] for m in out)
    stands = Counter(c for c, _ in _pieces(text) if c in places) if places else places
    for m in out:
        if n := places.pop(m["context"], 0):
            m["times"] = max(0, stands[m["context"]] - n)
    return out


_SPAN = "struct<kind:string,start:int,end:int>"
_MENTION = "struct<context:string,value:string,kind:string,start:int,end:int,times:int>"
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_ARROW_MENTION = pa.struct(
    [("context", pa.string()), ("value", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("times", pa.int32())]
)


def _by_form(rows: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            spans, mentions = [], []
            for text in batch.column("text").to_pylist():
                base = base_spans(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in base])
                mentions.append(_mentions(text, base))
            columns = [batch.column("id"), batch.column("text_key"), pa.array(spans, pa.list_(_ARROW_SPAN)), pa.array(mentions, pa.list_(_ARROW_MENTION))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "base", "mentions"])

    keyed = rows.withColumn("text_key", F.xxhash64("text", F.octet_length("text")))
    return keyed.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_key long, base array<{_SPAN}>, mentions array<{_MENTION}>")


def learned_contexts(mentions: DataFrame, min_seeds: int = _MIN_SEEDS, min_score: float = _MIN_SCORE) -> DataFrame:
    """``(context, kind, score)`` of the contexts that can be trusted.

    ``mentions`` has ``text_key, context, value, kind, times``; ``kind`` is null where
    the form tells nothing, ``times`` adds up to how often the context occurs in a text
    with no value behind it.  Values count once each and equal texts count once, so
    copies of a text or of a contact line teach neither more nor less than one.

    A known value counts with its own score: 1 if its form tells its kind, else that of
    the best context that it was found by.  A context scores the sum of its known values
    over all that it was seen with.  Values found in one turn teach further contexts in
    the next, until a turn finds none.
    """
    bare = mentions.where("times > 0").select("text_key", "context", "times").distinct()
    times = bare.groupBy("context").agg(F.sum("times").alias("times"))
    edges = mentions.groupBy("context", "value").agg(F.max("kind").alias("own"))
    total = F.col("values") + F.coalesce("times", F.lit(0))
    # Contexts that could not be trusted even if all their values were known stay out.
    able = (
        edges.groupBy("context").agg(F.count("*").alias("values")).where(F.col("values") >= min_seeds)
        .join(times, "context", "left").where(F.col("values") >= min_score * total).select("context", total.alias("total"))
    )
    graph = edges.join(able, "context").checkpoint()
    known = graph.where("own is not null").select("value", F.col("own").alias("kind"), F.lit(1.0).alias("value_score")).distinct()
    while True:
        trusted = (
            graph.join(known, "value").groupBy("context", "kind", "total")
            .agg(F.count("*").alias("seeds"), F.sum("value_score").alias("score"))
            .select("context", "kind", "seeds", (F.col("score") / F.col("total")).alias("score"))
            .where((F.col("seeds") >= min_seeds) & (F.col("score") >= min_score)).drop("seeds").checkpoint()
        )
        found = (
            graph.where("own is null").join(trusted, "context").join(known, "value", "left_anti")
            .groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("value_score")).checkpoint()
        )
        if found.isEmpty():
            return trusted
        known = known.unionByName(found).checkpoint()


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, spans)`` of every row: what the form shows, and that with what contexts add.

    Both are arrays of ``(kind, start, end)`` in code points, end exclusive, sorted
    by kind (in the order of ``KINDS``) and start.  Added spans never overlap
    others.  A null text is an empty one and has none; repeated rows and rows with
    a null id are searched each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _by_form(id_and_text(docs, id_col, text_col)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    mentions = found.select("row", "text_key", F.explode("mentions").alias("m")).select("row", "text_key", "m.*")
    best = learned_contexts(mentions).groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    added = (
        mentions.where("kind is null").drop("kind").join(best, "context")
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    every = F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")))
    return found.join(added, "row", "left").select("id", "base", _in_order(every).alias("spans"))


def _in_order(spans: Column) -> Column:
    of = lambda kind: F.array_sort(F.filter(spans, lambda s: s["kind"] == kind))
    return F.concat(*(of(k) for k in KINDS))


def mask_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Rows without any stay as they are.  Each row is masked by the spans of its own
    text, so ``id_col`` may hold repeated and null ids.
    """
    rows = numbered(docs, "__row")
    found = find_private_data(rows, "__row", text_col).where(F.size("spans") > 0).select(F.col("id").alias("__row"), F.col("spans").alias("__spans"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(*(batch.column(c).to_pylist() for c in (text_col, "__spans"))):
                end, parts = 0, []
                for start, stop, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans or []):
                    if start >= end:
                        parts += [text[end:start], f"[{kind}]"]
                    end = max(end, stop)  # what overlaps the span before goes with it
                texts.append(text and "".join(parts) + text[end:])
            at = batch.schema.get_field_index(text_col)
            masked = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield masked.drop_columns(["__spans"])

    joined = rows.join(found, "__row", "left").drop("__row")
    return joined.mapInArrow(run, docs.schema)


def private_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by kind and the places of all personal data in every document."""
    found = find_private_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *(count(k) for k in KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
