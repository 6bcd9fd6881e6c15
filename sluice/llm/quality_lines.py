"""Line-first cleaning of documents, in column expressions only.

Each line is judged by itself: navigation, boilerplate, shouting, symbol noise,
stuttering, lines cut off without punctuation, and repeats of an earlier line
are taken out.  A document that loses too much of its text that way is rejected,
as is one that is very short or made mostly of repeated phrases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.llm.columns import ascii_words
from sluice.sources.tables import read_table

MIN_WORDS = 50
MOST_REPEATED = 0.5  # share of words inside phrases that recur
MOST_LOST = 0.3  # share of characters on lines that are taken out

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "sign in to your account",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "we use cookies",
)

_BLANK = r"^[\x20\x09-\x0D]*\z"  # "$" would also match before a last U+0085
_SYMBOLS = r"[#*$%&|<>]+"
_MENU_MARKS = "|»›•·>"
_NAVIGATION = rf"(?:[{_MENU_MARKS}][^{_MENU_MARKS}]*){{3}}"
_STUTTER = r"(?:^|\s)(\S+)(?:\s+\1){4}(?=\s|$)"
_SHOUTING = r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"
_OPEN_END = r"[\p{L}\p{N},;\-–]"
_PHRASES = r"(?i)\b(?=[%s])(?:%s)" % ("".join(sorted({p[0] for p in BOILERPLATE})), "|".join(BOILERPLATE))


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))


def _faulty(line: Column, document: Column) -> Column:
    """Whether a line fails one of the rules.

    ``document`` says which faults its document can have at all, so that most
    lines are spared the searches.
    """
    return (
        (document["symbols"] & (_symbols(line) * 60 > F.length(line)))  # more than one in about ten words
        | (document["menus"] & line.rlike(_NAVIGATION))
        | ((F.length(line) > 12) & line.rlike(_SHOUTING))
        | (document["repeats"] & line.rlike(_STUTTER))
        | ((F.length(line) > 50) & F.substring(F.rtrim(line), -1, 1).rlike(_OPEN_END))
        | (document["phrases"] & line.rlike(_PHRASES))
    )


def judge_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``quality``, a struct of measures and verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in three-word phrases
    that occur twice or more), ``n_faulty_lines``, ``lost`` (share of characters
    on lines taken out), ``clean_text`` (the lines left, or the text as it was
    if none went), ``base_failed`` (too
    short or too repetitive) and ``kept``.

    A null text is an empty one and is rejected.  Rows are judged one by one, so
    ties and repeated rows make no difference.  A column named ``quality`` in
    the input is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "quality"]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    read = docs.select(*columns, F.struct(text.alias("text"), ascii_words(text).alias("words")).alias("__q"))

    def add(df: DataFrame, **more: Column) -> DataFrame:
        """Each step's arrays are held in a column, as lambdas would compute them anew per element."""
        return df.withColumns({f"__{k}": v for k, v in more.items()})

    words, hashes, place = F.col("__words"), F.col("__hashes"), F.col("__place")
    df = add(read, text=F.col("__q.text"), words=F.col("__q.words"))
    # Hash and place of each three-word phrase share one number: the place takes
    # the low bits.  Equal phrases then lie side by side, and numbers sort fast.
    df = add(
        df,
        hashes=F.transform(words, lambda w: F.xxhash64(w)),
        place=F.expr("shiftleft(1L, length(bin(size(__words)))) - 1"),
        lines=F.filter(F.split("__text", "\n"), lambda x: ~x.rlike(_BLANK)),
    )

    def phrase(i: Column) -> Column:
        h = hashes[i].bitwiseXOR(F.shiftleft(hashes[i + 1], 1)).bitwiseXOR(F.shiftleft(hashes[i + 2], 2))
        return h.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long"))

    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    df = add(df, phrases=F.sort_array(F.transform(starts, phrase)))
    phrases, lines = F.col("__phrases"), F.col("__lines")

    def same(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(place).cast("int"), b.bitwiseAND(place).cast("int")
        alike = a.bitwiseXOR(b).between(F.lit(0), place)
        return F.coalesce(reduce(lambda x, k: x & (words[i + k] == words[j + k]), range(3), alike), F.lit(False))

    again = F.filter(phrases, lambda p, k: same(p, F.get(phrases, k - 1)) | same(p, F.get(phrases, k + 1)))
    at = F.sort_array(F.transform(again, lambda p: p.bitwiseAND(place).cast("int")))
    df = add(df, at=at, distinct=F.array_distinct(lines))
    covered = F.aggregate(
        F.col("__at"),
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
    )["n"]
    df = add(df, repeat=covered, symbols=_symbols(F.col("__text")).cast("long"))
    faults = F.struct(
        (F.col("__symbols") > 0).alias("symbols"),
        reduce(lambda a, b: a | b, (F.contains(F.col("__text"), F.lit(m)) for m in _MENU_MARKS)).alias("menus"),
        # A word five times running makes repeated phrases of one word only.
        F.exists("__at", lambda i: (hashes[i] == hashes[i + 1]) & (hashes[i] == hashes[i + 2])).alias("repeats"),
        F.col("__text").rlike(_PHRASES).alias("phrases"),
    )
    df = add(df, faults=faults)
    df = add(df, clean=F.filter("__distinct", lambda x: ~_faulty(x, F.col("__faults"))))
    size = lambda c: F.size(c).cast("long")
    whole = F.aggregate(lines, F.lit(0), lambda n, x: n + F.length(x))
    left = F.aggregate(F.col("__clean"), F.lit(0), lambda n, x: n + F.length(x))
    df = add(df, lost=F.when(F.size(lines) > 0, 1 - left / whole).otherwise(0.0), n=size(words))
    failed = (F.col("__n") < MIN_WORDS) | (F.col("__repeat") > F.lit(MOST_REPEATED) * F.col("__n"))
    quality = F.struct(
        F.col("__n").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.col("__symbols").alias("n_symbols"),
        (size(lines) - size("__distinct")).alias("n_dup_lines"),
        F.col("__repeat").alias("n_repeat_words"),
        (size("__distinct") - size("__clean")).alias("n_faulty_lines"),
        F.col("__lost").alias("lost"),
        F.when(F.size("__clean") == F.size(lines), F.col("__text")).otherwise(F.array_join("__clean", "\n")).alias("clean_text"),
        failed.alias("base_failed"),
        (~failed & (F.col("__lost") <= MOST_LOST)).alias("kept"),
    )
    # The generator keeps the optimizer from moving a later filter on the verdict
    # below the steps, where it would compute their arrays anew for each element.
    return df.select(*columns, F.explode_outer(F.array(quality)).alias("quality"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is kept."""
    found = judge_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_faulty_lines", "lost"]
    return found.select("doc_id", *(F.col(f"quality.{n}") for n in names))
