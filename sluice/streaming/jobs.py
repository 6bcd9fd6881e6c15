"""Streaming versions of the batch jobs.

Each job reads a folder (or a glob such as ``folder/*`` whose matches are
folders) that receives new parquet files as a stream, keeps its state
in the checkpoint folder, and maintains a result table (see
``sluice.streaming.tables``).  ``run`` processes what is available and stops;
called again on the same folders it resumes where it stopped.  Each job
returns the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import cells as C
from sluice.operators.relational import tokenize
from sluice.sources.records import parse_weather
from sluice.streaming.tables import BATCH_COLUMN, batch_writer, current, read_log, run_available, write_batch, write_new_rows

READINGS_SCHEMA = "reading_id bigint, sensor_id string, read_at timestamp_ntz, value double, loaded_at timestamp_ntz"
TEXT_SCHEMA = "line_id bigint, file_name string, value string"
WEATHER_SCHEMA = "line_id bigint, file_name string, line string"
CELLS_SCHEMA = "row_key binary, family string, qualifier string, ts timestamp_ntz, value binary"
RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"

DANGER_THRESHOLD = 0.18
#: New files that one micro-batch takes in; results do not depend on it.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def word_counts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running word counts; the result equals the batch word count."""
    words = tokenize(_stream(spark, source, TEXT_SCHEMA, files_per_batch), "value")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    return current(spark, table, ["word"], "word string, count bigint")


def _valid_daily(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("value").isNotNull() & ~F.isnan("value")).withColumn("day", F.to_date("read_at"))


def daily_max(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily max per sensor; a late reading updates its own day however late."""
    daily = _valid_daily(_stream(spark, source, READINGS_SCHEMA, files_per_batch))
    agg = daily.groupBy("sensor_id", "day").agg(F.max("value").alias("y"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    return current(spark, table, ["sensor_id", "day"], "sensor_id string, day date, y double")


def daily_max_bounded(
    spark: SparkSession,
    source: str,
    table: str,
    too_late: str,
    checkpoint: str,
    lateness_days: int = 2,
    disorder_days: int = 1,
    closed: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Daily max per sensor counting only readings loaded in time.

    A reading counts if ``loaded_at <= start of the day after read_at +
    lateness_days``; the rest go to the ``too_late`` table.  The decision uses
    only the row's own timestamps, so neither the order of arrival nor the split
    into files matters, and no reading is lost.  ``n`` counts distinct counted
    readings of any value; ``y`` is the max of the valid ones.

    The returned table also holds days that are still open.  With ``closed``, days
    whose deadline lies ``disorder_days`` behind the newest reading are written to
    that table once; should a reading that counts still turn up for one of them,
    its corrected row is written again.
    """
    counted, schema = f"{table}_readings", "sensor_id string, day date, y double, n bigint"
    deadline = F.date_add("day", 1 + lateness_days).cast("timestamp_ntz")
    valid = F.col("value").isNotNull() & ~F.isnan("value")

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("day", F.to_date("read_at"))
        write_batch(rows.filter(F.col("loaded_at") > deadline), too_late, batch_id)
        write_new_rows(rows.filter(F.col("loaded_at") <= deadline), counted, batch_id, ["reading_id"], f"{READINGS_SCHEMA}, day date")
        fresh = read_log(df.sparkSession, counted).filter(F.col(BATCH_COLUMN) == batch_id)
        daily = fresh.groupBy("sensor_id", "day").agg(F.max(F.when(valid, F.col("value"))).alias("y"), F.count(F.lit(1)).alias("n"))
        write_batch(daily, table, batch_id)

    run_available(_stream(spark, source, READINGS_SCHEMA, files_per_batch).writeStream.foreachBatch(handle), checkpoint)
    # A reading is in one batch only, so the batches' parts add up.
    result = read_log(spark, table, schema).groupBy("sensor_id", "day").agg(F.max("y").alias("y"), F.sum("n").alias("n"))
    result = result.filter(F.col("y").isNotNull())
    if closed is not None:
        logs = [read_log(spark, t, READINGS_SCHEMA).select("loaded_at") for t in (counted, too_late)]
        newest = logs[0].unionByName(logs[1]).agg(F.max("loaded_at")).first()[0]
        done = read_log(spark, closed, schema)
        ready = result.filter(F.date_add("day", 1 + lateness_days + disorder_days).cast("timestamp_ntz") <= F.lit(newest).cast("timestamp_ntz"))
        last = done.agg(F.max(BATCH_COLUMN)).first()[0]
        write_batch(ready.join(done, ["sensor_id", "day", "y", "n"], "left_anti"), closed, 0 if last is None else last + 1)
    return result


def danger_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One alert per reading above the danger threshold, even if resent at any later time."""
    columns = "reading_id bigint, sensor_id string, read_at timestamp_ntz, value double"
    rows = _stream(spark, source, READINGS_SCHEMA, files_per_batch)
    alerts = rows.filter(~F.isnan("value") & (F.col("value") > DANGER_THRESHOLD)).select("reading_id", "sensor_id", "read_at", "value")

    def handle(df: DataFrame, batch_id: int) -> None:
        write_new_rows(df, table, batch_id, ["reading_id"], columns)

    run_available(alerts.writeStream.foreachBatch(handle), checkpoint)
    return current(spark, table, ["reading_id"], columns)


def max_temperature(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Yearly max valid temperature; malformed lines go to ``quarantine``."""
    parsed = parse_weather(_stream(spark, source, WEATHER_SCHEMA, files_per_batch), keep=["line_id", "file_name", "line"])
    bad = parsed.filter("malformed").select("line_id", "file_name", "line")
    run_available(bad.writeStream.foreachBatch(batch_writer(quarantine)), f"{checkpoint}/quarantine")
    agg = parsed.filter(F.col("valid")).groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_writer(table)), f"{checkpoint}/max")
    return current(spark, table, ["year"], "year string, max_temperature int")


def cells_latest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Current value per cell; an older version arriving late never wins."""
    cells = _stream(spark, source, CELLS_SCHEMA, files_per_batch)
    newest = cells.groupBy("row_key", "family", "qualifier").agg(F.max(F.struct("ts", "value")).alias("v"))
    flat = newest.select("row_key", "family", "qualifier", F.col("v.ts").alias("ts"), F.col("v.value").alias("value"))
    run_available(flat.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    return current(spark, table, ["row_key", "family", "qualifier"], CELLS_SCHEMA).select(*C.CELL_COLUMNS)


def readings_merge(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge reading batches into one row per reading id.

    Each batch adds the readings that the stored table does not have yet, so the
    result is the same for any split into files and any order of them.
    """

    def handle(df: DataFrame, batch_id: int) -> None:
        write_new_rows(df, table, batch_id, ["reading_id"], READINGS_SCHEMA)

    run_available(_stream(spark, source, READINGS_SCHEMA, files_per_batch).writeStream.foreachBatch(handle), checkpoint)
    return current(spark, table, ["reading_id"], READINGS_SCHEMA).select(
        "reading_id", "sensor_id", "read_at", "value", "loaded_at"
    )


def ratings_latest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Current rating per (user, film): newest ts; at equal ts a rating beats NULL, then the larger."""
    rows = _stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    best = F.max(F.struct("ts", F.col("rating").isNotNull().alias("rated"), "rating"))
    agg = rows.groupBy("user_id", "item_id").agg(best.alias("v")).select(
        "user_id", "item_id", F.col("v.rating").alias("rating"), F.col("v.ts").alias("ts")
    )
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    return current(spark, table, ["user_id", "item_id"], "user_id bigint, item_id bigint, rating double, ts bigint")
