"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept and is written to the session's shared
folder, so a lost executor or a failed stage never costs the stages before it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.packing import pack_documents
from sluice.llm.private_data import mask_private_data
from sluice.llm.quality_lines import judge_documents
from sluice.llm.simhash import keep_one_per_group
from sluice.llm.suffix_repeats import remove_repeats
from sluice.session import fresh_path
from sluice.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out faulty lines; documents that lose too much, or are poor as a whole, go."""
    judged = judge_documents(docs).where("quality.kept")
    return _with_text(judged.withColumn("text", F.col("quality.clean_text")), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that occur more than once; documents with nothing else go."""
    others = [c for c in docs.columns if c != "text"]
    found = remove_repeats(docs.select(F.struct(*others).alias("others"), "text"), "others")
    # A cut may leave part of a character; such bytes go too.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    whole = found.select("id.*", F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string")).alias("text"))
    return _with_text(whole.where(F.col("text") != ""), docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(mask_private_data(docs), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("private_data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
