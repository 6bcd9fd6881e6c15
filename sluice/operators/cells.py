"""Wide-column cell tables: one row per stored cell version.

Layout ``(row_key binary, family string, qualifier string, ts, value binary)``
stored partitioned by ``family``, so selecting families prunes whole folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.functions.parse import ntz_micros
from sluice.operators.ordered import nearest

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def parse_spec(spec: str | Sequence[str]) -> list[tuple[str, str | None]]:
    """``"info cal:zero"`` -> ``[("info", None), ("cal", "zero")]``."""
    items = spec.split() if isinstance(spec, str) else list(spec)
    out = []
    for item in items:
        family, _, qualifier = item.partition(":")
        out.append((family, qualifier if _ else None))
    return out


def spec_condition(spec: str | Sequence[str]) -> Column:
    """OR of family / family:qualifier equalities; an empty spec matches all."""
    parts = parse_spec(spec)
    if not parts:
        return F.lit(True)
    cond = F.lit(False)
    for family, qualifier in parts:
        c = F.col("family") == family
        if qualifier is not None:
            c = c & (F.col("qualifier") == qualifier)
        cond = cond | c
    return cond


def scan_cells(cells: DataFrame, spec: str | Sequence[str] = ()) -> DataFrame:
    """Cells matching any spec item, repeats kept; the family test prunes partitions."""
    return cells.filter(spec_condition(spec))


def latest_versions(cells: DataFrame) -> DataFrame:
    """Current value per (row_key, family, qualifier).

    Newest ``ts`` wins; among equal ``ts`` the value greatest in unsigned
    byte order.  ``max`` of a (ts, value) struct combines within each task.
    """
    newest = F.max(F.struct("ts", "value"))
    return cells.groupBy("row_key", "family", "qualifier").agg(newest.alias("_v")).select(
        "row_key", "family", "qualifier", F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value")
    )


def value_periods(cells: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, value, valid_from, valid_to)``: what each cell held, and when.

    Among versions of equal ``ts`` the value greatest in unsigned byte order
    counts.  Neighbouring versions with equal values form one period; the last
    period of a cell has no ``valid_to``.
    """
    cell = ["row_key", "family", "qualifier"]
    versions = cells.groupBy(*cell, "ts").agg(F.max("value").alias("value"))
    day = F.to_date("ts")
    changes = nearest(versions, cell, ["ts"], F.col("value"), "_before", day)
    changes = changes.where(F.col("_before").isNull() | (F.col("_before") != F.col("value")))
    return nearest(changes, cell, ["ts"], F.col("ts"), "valid_to", day, ahead=True).select(
        *cell, "value", F.col("ts").alias("valid_from"), "valid_to"
    )


def family_maps(latest: DataFrame) -> DataFrame:
    """Nested view: per (row_key, family) a map qualifier -> current value."""
    entries = F.map_from_entries(F.collect_list(F.struct("qualifier", "value")))
    return latest.groupBy("row_key", "family").agg(entries.alias("cells")).withColumn(
        "n_cells", F.size("cells")
    )


def count_rows(cells: DataFrame, selections: dict[str, str]) -> DataFrame:
    """Rows with a non-empty cell, per named selection, in two modes at once.

    ``rows_any``: rows with at least one selected non-empty cell.
    ``rows_first``: rows whose first selected cell - lowest (family,
    qualifier), then newest ts, then longest value - is non-empty.
    One scan tags each cell with the selections it belongs to; only the
    families some selection names are read.  A selection without cells has zeros.
    """
    tags = F.filter(
        F.array(*[F.when(spec_condition(spec), F.lit(name)) for name, spec in selections.items()]),
        lambda x: x.isNotNull(),
    )
    wanted = F.lit(False)
    for spec in selections.values():
        wanted = wanted | spec_condition(spec)
    tagged = cells.filter(wanted).select(
        F.explode(tags).alias("selection"), "row_key", "family", "qualifier", "ts",
        (F.length("value") > 0).alias("filled"), F.length("value").alias("len"),
    )
    first_key = F.struct("family", "qualifier", (-ntz_micros(F.col("ts"))).alias("age"), (-F.col("len")).alias("short"))
    per_row = tagged.groupBy("selection", "row_key").agg(
        F.max("filled").alias("any_filled"), F.min_by("filled", first_key).alias("first_filled")
    )
    counts = per_row.groupBy("selection").agg(
        F.count_if("first_filled").alias("rows_first"), F.count_if("any_filled").alias("rows_any")
    )
    names = cells.sparkSession.createDataFrame([(name,) for name in selections], "selection string")
    return names.join(counts, "selection", "left").fillna(0, ["rows_first", "rows_any"])


def create_cell_table(
    spark: SparkSession, cells: DataFrame, table: str, families: Sequence[str], location: str
) -> DataFrame:
    """Drop ``table`` if it exists, create it partitioned by family, load ``cells``.

    The declared families are stored as a table property; a cell of an
    undeclared family fails the load.  Returns the table.
    """
    fam_list = ",".join(families)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"""CREATE TABLE {table} (row_key BINARY, qualifier STRING, ts TIMESTAMP_NTZ, value BINARY, family STRING)
        USING parquet PARTITIONED BY (family) LOCATION '{location}'
        TBLPROPERTIES ('families' = '{fam_list}')"""
    )
    checked = cells.select(
        "row_key",
        "qualifier",
        "ts",
        "value",
        F.when(F.col("family").isin(*families), F.col("family"))
        .otherwise(F.raise_error(F.concat(F.lit("undeclared column family: "), F.col("family"))))
        .alias("family"),
    )
    checked.write.insertInto(table)
    return spark.table(table).select(*CELL_COLUMNS)
