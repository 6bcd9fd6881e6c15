"""Hashed-feature logistic classification on MLlib.

Predictors are typed ``numeric`` (the value itself), ``word`` (one term
``name=value``) or ``text`` (one term ``name=token`` per whitespace token,
valued by its count).  Terms hash into a fixed number of slots by
:func:`sluice.functions.hashing.md5_slot`; colliding values add.  The model
is MLlib's L1-regularised logistic regression (a distributed optimiser),
saved together with a JSON spec of everything needed to score new rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from sluice.functions.hashing import md5_slot

# Whitespace that separates the tokens of a text predictor.
TEXT_TOKEN_PATTERN = r"\S+"
# Training rows per partition of the cached training vectors.
ROWS_PER_PARTITION = 200_000
# Term that carries the intercept in a coefficient table.
INTERCEPT_TERM = "(intercept)"


@dataclass
class ModelSpec:
    """What a saved classifier needs besides its weights."""

    target: str
    categories: list[str]
    predictors: list[str]
    types: list[str]
    width: int = 1000
    intercept: bool = True
    penalty: float = 1e-4
    max_iter: int = 100
    extra: dict = field(default_factory=dict)

    def types_for(self) -> list[str]:
        """One type per predictor; a short list repeats its last entry."""
        if not self.types:
            raise ValueError("at least one predictor type is needed")
        return [self.types[min(i, len(self.types) - 1)] for i in range(len(self.predictors))]


def _terms_of_row(predictors: Sequence[str], types: Sequence[str]) -> Column:
    """Array of ``(term, value)`` of a row's predictors."""
    one = lambda term, value: F.struct(term.alias("term"), value.alias("value"))
    parts = []
    for name, kind in zip(predictors, types):
        c = F.col(name)
        if kind == "numeric":
            parts.append(F.array(F.when(c.isNotNull(), one(F.lit(name), c.cast("double")))))
        elif kind == "word":
            parts.append(F.array(F.when(c.isNotNull(), one(F.concat(F.lit(name + "="), c), F.lit(1.0)))))
        elif kind == "text":
            toks = F.coalesce(F.regexp_extract_all(c, F.lit(TEXT_TOKEN_PATTERN), 0), F.array().cast("array<string>"))
            parts.append(F.transform(toks, lambda t: one(F.concat(F.lit(name + "="), t), F.lit(1.0))))
        else:
            raise ValueError(f"unknown predictor type {kind!r}")
    return F.filter(F.concat(*parts), lambda x: x.isNotNull())


def terms(df: DataFrame, id_col: str, predictors: Sequence[str], types: Sequence[str]) -> DataFrame:
    """``(id, term, value)``: one row per term of each row's predictors."""
    return df.select(id_col, F.inline(_terms_of_row(predictors, types)))


def _with_slots(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``_slots``, the row's ``(slot, value)`` in slot order; values of one slot add up.

    All of it happens inside the row.  A row has at most ``width`` slots, so the
    work grows with its number of terms.
    """
    hashed = F.transform(
        _terms_of_row(spec.predictors, spec.types_for()),
        lambda t: F.struct(md5_slot(t["term"], spec.width).alias("slot"), t["value"].alias("value")),
    )
    df = df.withColumn("_hashed", hashed)
    value_of = lambda slot: F.aggregate(
        F.filter("_hashed", lambda h: h["slot"] == slot), F.lit(0.0), lambda total, h: total + h["value"]
    )
    slots = F.array_sort(F.array_distinct("_hashed.slot"))
    return df.withColumn("_slots", F.transform(slots, lambda s: F.struct(s.alias("slot"), value_of(s).alias("value")))).drop("_hashed")


def hash_features(df: DataFrame, id_col: str, spec: ModelSpec) -> DataFrame:
    """``(id, slot, value)``: one row per slot hit by at least one term."""
    return _with_slots(df, spec).select(id_col, F.inline("_slots"))


def category_list(df: DataFrame, target: str, max_categories: int = 2) -> list[str]:
    """Distinct non-NULL target values in ascending binary order.

    Only ``max_categories + 1`` values ever reach the driver; more than
    ``max_categories`` is an error.
    """
    vals = [r[0] for r in df.select(target).filter(F.col(target).isNotNull()).distinct().orderBy(target).limit(max_categories + 1).collect()]
    if len(vals) > max_categories:
        raise ValueError(f"{target} has more than {max_categories} categories")
    return vals


def encode_target(df: DataFrame, target: str, categories: Sequence[str], out: str = "label") -> DataFrame:
    """Index of the target in ``categories`` (exact match); unknown values fail."""
    cats = F.array(*[F.lit(c) for c in categories])
    idx = F.array_position(cats, F.col(target)).cast("int") - 1
    checked = F.when(idx >= 0, idx).otherwise(F.raise_error(F.concat(F.lit("unknown category: "), F.col(target))))
    return df.withColumn(out, checked)


def _sparse_vector(slots: Column, values: Column, width: int) -> Column:
    """An MLlib vector of sorted ``slots``, read from its stored form, so no row goes through Python."""
    stored = F.struct(F.lit(0).alias("type"), F.lit(width).alias("size"), slots.alias("indices"), values.alias("values"))
    vector = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(stored.alias("vector"))), vector)["vector"]


def feature_vectors(df: DataFrame, spec: ModelSpec, *keep: str) -> DataFrame:
    """``(keep..., features)`` for every row of ``df``; rows without terms get an empty vector."""
    vec = _sparse_vector(F.col("_slots.slot"), F.col("_slots.value"), spec.width)
    return _with_slots(df, spec).select(*keep, vec.alias("features"))


def train(df: DataFrame, spec: ModelSpec) -> LogisticRegressionModel:
    """Fit the L1 logistic model on rows whose target is not NULL."""
    labelled = encode_target(df.filter(F.col(spec.target).isNotNull()), spec.target, spec.categories)
    data = feature_vectors(labelled, spec, "label")
    # Every optimiser iteration is a pass over the training vectors; they are
    # cached once, in partitions of about ROWS_PER_PARTITION rows, so small
    # training sets do not pay for many near-empty tasks per iteration.
    rows = labelled.count()
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    data = data.withColumn("label", F.col("label").cast("double")).repartition(parts).persist()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        elasticNetParam=1.0,
        regParam=spec.penalty,
        fitIntercept=spec.intercept,
        standardization=False,
        maxIter=spec.max_iter,
        family="binomial" if len(spec.categories) <= 2 else "multinomial",
    )
    try:
        return lr.fit(data)
    finally:
        data.unpersist()


def save_spec(spark: SparkSession, spec: ModelSpec, path: str) -> None:
    """Write the spec (JSON), with its category list, under ``path``."""
    spark.createDataFrame([(json.dumps(asdict(spec)),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/spec")


def save(spark: SparkSession, model: LogisticRegressionModel, spec: ModelSpec, path: str) -> None:
    """Write the weights (MLlib format) and the spec under ``path``."""
    model.write().overwrite().save(f"{path}/weights")
    save_spec(spark, spec, path)


def load(spark: SparkSession, path: str) -> tuple[LogisticRegressionModel, ModelSpec]:
    """Read a classifier written by :func:`save`."""
    text = spark.read.text(f"{path}/spec").first()[0]
    return LogisticRegressionModel.load(f"{path}/weights"), ModelSpec(**json.loads(text))


def score(model: LogisticRegressionModel, spec: ModelSpec, df: DataFrame, *keep: str, category: int = 1) -> DataFrame:
    """``(keep..., score)``: probability of ``categories[category]`` for every row."""
    scored = model.transform(feature_vectors(df, spec, *keep))
    return scored.select(*keep, F.get(vector_to_array("probability"), category).alias("score"))


def coefficients(model: LogisticRegressionModel, spec: ModelSpec, df: DataFrame, id_col: str) -> DataFrame:
    """``(category, term, weight)``: each term's weight is its slot's coefficient.

    Terms are the distinct terms of ``df``; the coefficient table has one row
    per slot and category (bounded by the width), so it is broadcast.
    Zero weights are left out.
    """
    spark = df.sparkSession
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    cats = spec.categories[1:] if len(spec.categories) <= 2 else spec.categories
    weights = [(cats[r], int(s), float(matrix[r][s])) for r in range(len(cats)) for s in range(spec.width)]
    table = spark.createDataFrame(weights, "category string, slot int, weight double")
    found = terms(df, id_col, spec.predictors, spec.types_for()).select("term").distinct()
    found = found.withColumn("slot", md5_slot(F.col("term"), spec.width))
    per_term = found.join(F.broadcast(table), "slot").select("category", "term", "weight")
    icpt = spark.createDataFrame([(cats[r], INTERCEPT_TERM, float(intercepts[r])) for r in range(len(cats))], "category string, term string, weight double")
    return per_term.unionByName(icpt).filter(F.col("weight") != 0.0)


__all__ = [
    "ModelSpec",
    "category_list",
    "coefficients",
    "encode_target",
    "feature_vectors",
    "hash_features",
    "load",
    "save",
    "score",
    "terms",
    "train",
    "Column",
]
