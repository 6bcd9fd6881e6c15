"""Word counting over the free-text line files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.numbering import number_rows
from sluice.operators.relational import tokenize, word_count
from sluice.session import fresh_path
from sluice.sources.sinks import read_lines, write_key_values
from sluice.sources.tables import read_table

# Reference SQL for the word counts (DuckDB): tokens are maximal runs of
# characters other than space, tab, newline, carriage return and form feed.
WORD_COUNT_SQL = r"""
select w as word, count(*)::bigint as count
from (select unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) as w from text_lines)
group by w
"""

WORD_COUNT_BY_FILE_SQL = r"""
select file_name, w as word, count(*)::bigint as count
from (select file_name, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) as w from text_lines)
group by file_name, w
"""

TOKENIZE_LINES_SQL = r"""
select line_id, (generate_subscripts(t, 1) - 1)::int as pos, unnest(t) as word
from (select line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') as t from text_lines)
"""

HEAVY_HITTERS_SQL = r"""
with w as (select unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) as word from text_lines),
c as (select word, count(*)::bigint as est_count from w group by word)
select word, est_count from c where est_count >= 0.001 * (select count(*) from w)
"""

WORD_FREQUENCY_RANK_SQL = r"""
select word, count, row_number() over (order by count desc, word) as rank
from (
  select w as word, count(*)::bigint as count
  from (select unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) as w from text_lines)
  group by w
)
"""


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", list(cols))


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every word of every line; write ``word<TAB>count`` lines in word order.

    The output folder is replaced.  Words are ordered by binary string order
    through a range-partitioned sort, so part files concatenate in order.
    Returns ``(word, count)`` read back from the written files.
    """
    return count_words(_lines(spark, tables_dir, "value"), out_dir or fresh_path(spark, "word_count"))


def count_words(lines: DataFrame, out_dir: str) -> DataFrame:
    """:func:`word_count_job` on any lines with a ``value``."""
    counts = word_count(lines, "value")
    write_key_values(counts.orderBy("word"), out_dir, "word", "count")
    back = read_lines(lines.sparkSession, out_dir)
    # A word never holds a tab, so the only tab separates word and count.
    return back.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("count"),
    )


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, word, count)``: word counts per source file."""
    return word_count(_lines(spark, tables_dir, "file_name", "value"), "value", by=["file_name"])


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, pos, word)``: one row per token occurrence with its position."""
    return tokenize(_lines(spark, tables_dir, "line_id", "value"), "value", keep=["line_id"], pos="pos")


def word_frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count, rank)``: words numbered by count descending, then word."""
    counts = word_count(_lines(spark, tables_dir, "value"), "value")
    return number_rows(counts, [F.col("count").desc(), F.col("word").asc()], "rank")


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words.

    With a relative standard deviation of 1 %, a 5 % error is five standard
    deviations.  The sketch is merged across tasks; no word list is built.
    """
    words = tokenize(_lines(spark, tables_dir, "value"), "value")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_word_heavy_hitters(
    spark: SparkSession,
    tables_dir: str,
    support: float = 0.001,
    candidates: int = 5000,
    tracked: int = 100_000,
) -> DataFrame:
    """Words whose count is at least ``support`` of all tokens, in bounded memory.

    Pass one keeps a frequent-items sketch of at most ``tracked`` entries per
    task (``approx_top_k``) and yields the ``candidates`` words with the
    largest estimates.  At most ``1 / support`` words can reach the support,
    and the sketch error, at most ``3.5 / tracked`` of all tokens, must be no more
    than half of it, so every such word is a candidate.  Pass two counts only the candidates, through a semi-join with
    the broadcast candidate list (at most ``candidates`` rows), so the
    reported counts are exact.  No pass builds the whole vocabulary.
    """
    if candidates < 2 / support:
        raise ValueError("candidates must be at least twice 1 / support")
    if tracked < 7 / support:
        raise ValueError("tracked must be at least seven times 1 / support")
    words = tokenize(_lines(spark, tables_dir, "value"), "value")
    top = words.agg(F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("top"))
    cands = top.select(F.explode("top.item").alias("word"))
    total = words.select(F.count(F.lit(1))).scalar()
    counts = words.join(F.broadcast(cands), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.filter(F.col("est_count") >= total * F.lit(support))
