"""Jobs over the line files: integers, child-parent edges, registries, weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.numbering import number_rows
from sluice.operators.relational import equi_join, group_max, two_hop
from sluice.session import fresh_path
from sluice.sources.records import parse_edges, parse_numbers, parse_weather, route_records
from sluice.sources.sinks import read_lines, write_key_values, write_lines
from sluice.sources.tables import read_table

# --- integers -------------------------------------------------------------

# Reference SQL: a value is accepted when, stripped of blanks, it is an
# optionally signed decimal that fits in 32 bits.
NUMBER_PARSE_SQL = r"""
select line_id, file_name, try_cast(trim(value, ' ' || chr(9)) as integer) as value
from number_lines
where regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?[0-9]+')
  and try_cast(trim(value, ' ' || chr(9)) as integer) is not null
"""

GLOBAL_SORT_SQL = r"""
select row_number() over (order by v) as rank, v as value
from (
  select try_cast(trim(value, ' ' || chr(9)) as integer) as v from number_lines
  where regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?[0-9]+')
)
where v is not null
"""


def number_parse(spark: SparkSession, tables_dir: str, mode: str = "drop") -> DataFrame:
    """``(line_id, file_name, value)`` for every line holding a 32-bit integer.

    ``mode='fail'`` stops the job at the first bad line instead of dropping it.
    """
    lines = read_table(spark, tables_dir, "number_lines", ["line_id", "file_name", "value"])
    parsed = parse_numbers(lines, mode=mode)
    return parsed.filter(F.col("parsed").isNotNull()).select("line_id", "file_name", F.col("parsed").alias("value"))


def global_sort_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Sort all integers of all number files and number them 1..n.

    Writes ``rank<TAB>value`` lines in rank order to ``out_dir/sorted`` and
    the rejected lines, with file name and raw text, to ``out_dir/quarantine``
    (parquet); both are replaced.  ``strict`` fails on the first bad line.
    The numbering is range-partitioned on (value, line_id), so a value that
    fills a large share of the input is spread over many tasks.  Returns
    ``(rank, value)`` read back from the written lines.
    """
    lines = read_table(spark, tables_dir, "number_lines", ["line_id", "file_name", "value"])
    return sort_numbers(lines, out_dir or fresh_path(spark, "global_sort"), strict)


def sort_numbers(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """:func:`global_sort_job` on any lines with ``file_name``, ``line_id`` and ``value``."""
    parsed = parse_numbers(lines, mode="fail" if strict else "drop")
    (
        parsed.filter(F.col("parsed").isNull())
        .select("file_name", "line_id", "value")
        .write.mode("overwrite")
        .parquet(f"{out_dir}/quarantine")
    )
    accepted = parsed.filter(F.col("parsed").isNotNull()).select("line_id", F.col("parsed").alias("value"))
    ranked = number_rows(accepted, [F.col("value"), F.col("line_id")], "rank")
    # Range partitions are numbered in key order, so sorting inside each
    # partition leaves the part files in global rank order.
    write_key_values(ranked.sortWithinPartitions("rank"), f"{out_dir}/sorted", "rank", "value")
    back = read_lines(lines.sparkSession, f"{out_dir}/sorted")
    return back.select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("rank"),
        F.substring_index("value", "\t", -1).cast("int").alias("value"),
    )


# --- child-parent edges -------------------------------------------------------

GRANDPARENT_SQL = r"""
with lines as (
  select value, strpos(value, ' ') as sp from kin_lines
), edges as (
  select value[1:sp - 1] as child, value[sp + 1:] as parent
  from lines where sp > 0 and value[1:sp - 1] <> 'child'
)
select a.child as grandchild, b.parent as grandparent
from edges a join edges b on a.parent = b.child
"""


def grandparent_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every grandchild-grandparent pair reached by exactly two parent hops.

    Writes a ``grandchild grandparent`` header and one space-separated line
    per pair to ``out_dir`` (replaced).  Returns ``(grandchild, grandparent)``.
    """
    return find_grandparents(read_table(spark, tables_dir, "kin_lines", ["value"]), out_dir or fresh_path(spark, "grandparent"))


def find_grandparents(lines: DataFrame, out_dir: str) -> DataFrame:
    """:func:`grandparent_job` on any lines with a ``value``."""
    path = fresh_path(lines.sparkSession, "grandparent_pairs")  # the join runs once for the lines and the result
    two_hop(parse_edges(lines)).write.parquet(path)
    pairs = lines.sparkSession.read.parquet(path)
    write_lines(pairs, F.concat_ws(" ", "grandchild", "grandparent"), out_dir, header="grandchild grandparent")
    return pairs


# --- factory and address registries ------------------------------------------

ROUTE_REGISTRY_SQL = r"""
with l as (
  select line_id, value, strpos(value, ' ') as sp,
         length(value) - strpos(reverse(value), ' ') + 1 as lsp
  from registry_lines
  where not (contains(value, 'factoryname') or contains(value, 'addressID'))
)
select line_id,
  case when regexp_matches(value, '^[0-9]') then 'address' else 'factory' end as kind,
  case when regexp_matches(value, '^[0-9]') then (case when sp > 0 then value[1:sp - 1] else value end)
       else (case when sp > 0 then value[lsp + 1:] else value end) end as id,
  case when regexp_matches(value, '^[0-9]') then (case when sp > 0 then value[sp + 1:] else '' end)
       else (case when sp > 0 then value[1:lsp - 1] else '' end) end as name
from l
"""

FACTORY_ADDRESS_SQL = r"""
with l as (
  select value, strpos(value, ' ') as sp,
         length(value) - strpos(reverse(value), ' ') + 1 as lsp
  from registry_lines
  where not (contains(value, 'factoryname') or contains(value, 'addressID'))
), a as (
  select case when sp > 0 then value[1:sp - 1] else value end as id,
         case when sp > 0 then value[sp + 1:] else '' end as addressname
  from l where regexp_matches(value, '^[0-9]')
), f as (
  select case when sp > 0 then value[lsp + 1:] else value end as id,
         case when sp > 0 then value[1:lsp - 1] else '' end as factoryname
  from l where not regexp_matches(value, '^[0-9]')
)
select f.factoryname, a.addressname from f join a on f.id = a.id
"""


def route_registry_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, kind, id, name)``: the mixed registry scan as typed records."""
    lines = read_table(spark, tables_dir, "registry_lines", ["line_id", "value"])
    return route_records(lines, keep=["line_id"])


def factory_address_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join factories to the names of their addresses by id, from one mixed scan.

    Writes a ``factoryname addressname`` header and tab-separated rows to
    ``out_dir`` (replaced), and returns ``(factoryname, addressname)``.  The
    few shared city ids that many factories point to are a skewed join key;
    adaptive execution splits the skewed partitions.
    """
    return join_registry(read_table(spark, tables_dir, "registry_lines", ["value"]), out_dir or fresh_path(spark, "factory_address"))


def join_registry(lines: DataFrame, out_dir: str) -> DataFrame:
    """:func:`factory_address_job` on any lines with a ``value``."""
    records = route_records(lines)
    factories = records.filter(F.col("kind") == "factory").select(F.col("id").alias("f_id"), F.col("name").alias("factoryname"))
    addresses = records.filter(F.col("kind") == "address").select(F.col("id").alias("a_id"), F.col("name").alias("addressname"))
    path = fresh_path(lines.sparkSession, "factory_addresses")
    equi_join(factories, addresses, "f_id", "a_id", ["factoryname", "addressname"]).write.parquet(path)
    joined = lines.sparkSession.read.parquet(path)
    write_lines(joined, F.concat_ws("\t", "factoryname", "addressname"), out_dir, header="factoryname addressname")
    return joined


# --- weather records ----------------------------------------------------------

_WEATHER_PARSE_SQL_BODY = r"""
  select line_id,
    length(line) < 93 or not regexp_full_match(line[88:92], '[+-][0-9]{4}') as malformed,
    line[5:10] as station, line[16:19] as year, try_cast(line[88:92] as integer) as temperature,
    line[93:93] as quality
  from weather_lines
"""

WEATHER_PARSE_SQL = (
    "with p as (" + _WEATHER_PARSE_SQL_BODY + r""")
select line_id,
  case when malformed then null else station end as station,
  case when malformed then null else year end as year,
  case when malformed then null else temperature end as temperature,
  case when malformed then null else quality end as quality,
  malformed,
  case when malformed then null else temperature <> 9999 and quality in ('0','1','4','5','9') end as valid
from p
"""
)

MAX_TEMPERATURE_SQL = (
    "with p as (" + _WEATHER_PARSE_SQL_BODY + r""")
select year, max(temperature) as max_temperature from p
where not malformed and temperature <> 9999 and quality in ('0','1','4','5','9')
group by year
"""
)

STATION_YEAR_MAX_SQL = (
    "with p as (" + _WEATHER_PARSE_SQL_BODY + r""")
select station, year, max(temperature) as max_temperature, count(*)::bigint as n_valid from p
where not malformed and temperature <> 9999 and quality in ('0','1','4','5','9')
group by station, year
"""
)


def _weather(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "weather_lines", ["line", *keep])
    return parse_weather(lines, keep=keep)


def weather_parse_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed fields of every weather line; malformed lines also go to a quarantine.

    Writes ``(line_id, file_name, line)`` of malformed lines as parquet to
    ``out_dir`` (replaced) and returns ``(line_id, station, year,
    temperature, quality, malformed, valid)`` for all lines.
    """
    out_dir = out_dir or fresh_path(spark, "weather_quarantine")
    lines = read_table(spark, tables_dir, "weather_lines", ["line_id", "file_name", "line"])
    parsed = parse_weather(lines, keep=["line_id", "file_name", "line"])
    parsed.filter("malformed").select("line_id", "file_name", "line").write.mode("overwrite").parquet(out_dir)
    return parsed.drop("file_name", "line")


def max_temperature_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest valid air temperature per year, in tenths of a degree.

    Writes ``year<TAB>max`` lines in year order to ``out_dir/max`` and the
    malformed lines to ``out_dir/quarantine`` (parquet).  Validity is decided
    per line before the shuffle, and the maximum combines within each task,
    so a busy station or year adds no skew.  Returns ``(year,
    max_temperature)`` read back.
    """
    lines = read_table(spark, tables_dir, "weather_lines", ["line_id", "file_name", "line"])
    return yearly_maxima(lines, out_dir or fresh_path(spark, "max_temperature"))


def yearly_maxima(lines: DataFrame, out_dir: str) -> DataFrame:
    """:func:`max_temperature_job` on any lines with ``file_name``, ``line_id`` and ``line``."""
    parsed = parse_weather(lines, keep=["line_id", "file_name", "line"])
    parsed.filter("malformed").select("line_id", "file_name", "line").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    best = group_max(parsed.filter(F.col("valid")), ["year"], "temperature", "max_temperature")
    write_key_values(best.orderBy("year"), f"{out_dir}/max", "year", "max_temperature")
    back = read_lines(lines.sparkSession, f"{out_dir}/max")
    return back.select(
        F.substring_index("value", "\t", 1).alias("year"),
        F.substring_index("value", "\t", -1).cast("int").alias("max_temperature"),
    )


def weather_station_year_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station, year, max_temperature, n_valid)`` over valid lines."""
    parsed = _weather(spark, tables_dir).filter(F.col("valid"))
    return parsed.groupBy("station", "year").agg(
        F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("n_valid")
    )


WEATHER_QUALITY_SQL = (
    "with p as (" + _WEATHER_PARSE_SQL_BODY.replace("line[16:19] as year", "case when length(line) >= 19 then line[16:19] end as year") + r""")
select year,
  case when malformed then 'malformed' when temperature = 9999 then 'missing'
       when quality not in ('0','1','4','5','9') then 'bad_quality' else 'kept' end as outcome,
  count(*)::bigint as n
from p group by all
"""
)


def weather_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, outcome, n)``: how many weather lines of each year were kept or why not.

    Outcomes: ``kept``, ``missing`` (the missing-temperature marker),
    ``bad_quality`` (an untrusted quality code) and ``malformed``.  The year
    of a malformed line is read when the line is long enough, else NULL.
    """
    lines = read_table(spark, tables_dir, "weather_lines", ["line"])
    parsed = parse_weather(lines, keep=["line"])
    year = F.when(F.length("line") >= 19, F.substring("line", 16, 4))
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("temperature") == 9999, "missing")
        .when(~F.col("valid"), "bad_quality")
        .otherwise("kept")
    )
    return parsed.groupBy(year.alias("year"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
