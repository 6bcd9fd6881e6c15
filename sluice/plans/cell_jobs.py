"""Jobs over the wide-column cell table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import cells as C
from sluice.session import fresh_path
from sluice.sources.tables import read_table

# Column families of the device table.
DEVICE_FAMILIES = ("info", "cal", "last")
# Column selections the row counter reports, by name.
ROW_COUNTER_SELECTIONS = {"all": "", "info": "info", "cal:zero": "cal:zero", "info last:state": "info last:state"}
SCAN_SPEC = "info cal:zero"

CELLS_LATEST_SQL = """
select row_key, family, qualifier, ts, value from (
  select *, row_number() over (partition by row_key, family, qualifier order by ts desc, value desc) as rn from cells
) where rn = 1
"""

SCAN_CELLS_SQL = """
select row_key, family, qualifier, ts, value from cells
where family = 'info' or (family = 'cal' and qualifier = 'zero')
"""

ROW_COUNTER_SQL = """
with sel as (
  select 'all' as selection, * from cells
  union all select 'info', * from cells where family = 'info'
  union all select 'cal:zero', * from cells where family = 'cal' and qualifier = 'zero'
  union all select 'info last:state', * from cells where family = 'info' or (family = 'last' and qualifier = 'state')
), firsts as (
  select selection, row_key, octet_length(value) > 0 as filled,
    row_number() over (partition by selection, row_key order by family, qualifier, ts desc, octet_length(value) desc) as rn
  from sel
)
select selection, count(*) filter (where rn = 1 and filled)::bigint as rows_first,
       count(distinct row_key) filter (where filled)::bigint as rows_any
from firsts group by selection
"""

CREATE_CELL_TABLE_SQL = "select row_key, family, qualifier, ts, value from cells"


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cells", C.CELL_COLUMNS)


def create_cell_table_job(
    spark: SparkSession, tables_dir: str, table: str | None = None, location: str | None = None
) -> DataFrame:
    """Replace table ``table`` (families info, cal, last) and load the cells into it.

    Without a name the cells get a new table of their own, so no other is touched.
    """
    table = table or f"device_cells_{uuid.uuid4().hex[:12]}"
    location = location or fresh_path(spark, table)
    return C.create_cell_table(spark, _cells(spark, tables_dir), table, DEVICE_FAMILIES, location)


def row_counter_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """``(selection, rows_first, rows_any)`` for the four standard selections.

    Counts the cells as they are stored: those of ``table`` if it is named.
    """
    return C.count_rows(spark.table(table) if table else _cells(spark, tables_dir), ROW_COUNTER_SELECTIONS)


def scan_cells_selection(spark: SparkSession, tables_dir: str, spec: str = SCAN_SPEC) -> DataFrame:
    """Cells of family ``info`` or of column ``cal:zero``, repeats kept."""
    return C.scan_cells(_cells(spark, tables_dir), spec)


def cells_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every cell: newest version per (row, family, qualifier)."""
    return C.latest_versions(_cells(spark, tables_dir))


CELL_HISTORY_SQL = """
with v as (select row_key, family, qualifier, ts, max(value) as value from cells group by all),
c as (select *, lag(value) over (partition by row_key, family, qualifier order by ts) as before from v)
select row_key, family, qualifier, value, ts as valid_from,
  lead(ts) over (partition by row_key, family, qualifier order by ts) as valid_to
from c where before is null or before <> value
"""


def cell_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change history of every cell: each value with the time from which and until which it held."""
    return C.value_periods(_cells(spark, tables_dir))


def cell_family_map_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested view: one qualifier -> current value map per row and family."""
    return C.family_maps(C.latest_versions(_cells(spark, tables_dir)))

FAMILY_MAP_SQL = f"""with latest as ({CELLS_LATEST_SQL})
select row_key, family, map_from_entries(list(struct_pack(k := qualifier, v := value))) as cells,
  count(*)::int as n_cells
from latest group by row_key, family
"""
