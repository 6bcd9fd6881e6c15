"""The line-file jobs on folders of plain text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.plans.file_jobs import find_grandparents, join_registry, sort_numbers, yearly_maxima
from sluice.plans.text_jobs import count_words
from sluice.session import fresh_path
from sluice.sources.records import read_text_folder


def _read_once(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder, stored as a table.

    A job reads its lines several times, and opening very many small files takes far
    longer than reading what is in them.
    """
    lines, path = read_text_folder(spark, folder), fresh_path(spark, "folder_lines")
    lines.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(path)
    return spark.read.parquet(path)


def file_jobs_from_folders(
    spark: SparkSession, text: str, numbers: str, kin: str, registry: str, weather: str, out_dir: str | None = None
) -> DataFrame:
    """Run five jobs, each on the text files of its own folder.

    Every file is opened once.  Every job writes to its own folder in ``out_dir`` (replaced).  Returns all
    results as ``(job, key, value)``, each job's two columns as text.
    """
    out_dir = out_dir or fresh_path(spark, "file_jobs")
    results = {
        "word_count_job": count_words(_read_once(spark, text), f"{out_dir}/words"),
        "global_sort_job": sort_numbers(_read_once(spark, numbers), f"{out_dir}/numbers"),
        "grandparent_job": find_grandparents(_read_once(spark, kin), f"{out_dir}/grandparents"),
        "factory_address_job": join_registry(_read_once(spark, registry), f"{out_dir}/factories"),
        "max_temperature_job": yearly_maxima(
            _read_once(spark, weather).withColumnRenamed("value", "line"), f"{out_dir}/temperatures"
        ),
    }
    named = lambda job, df: df.select(
        F.lit(job).alias("job"), *(F.col(c).cast("string").alias(name) for c, name in zip(df.columns, ("key", "value")))
    )
    return reduce(DataFrame.unionByName, (named(job, df) for job, df in results.items()))
