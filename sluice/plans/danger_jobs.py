"""Danger classifier jobs over hand-taken gas samples (``gas_samples``).

Target ``danger`` (YES/NO as judged by an inspector, NULL when not judged);
predictors ``value``, ``temperature`` and ``humidity`` (numeric), ``shift``
(word) and ``note`` (text), hashed into 1,000 slots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import classify as C
from sluice.operators import metrics as M
from sluice.session import fresh_path, shared_root
from sluice.sources.records import BAD_RECORD, read_delimited
from sluice.sources.tables import read_if_there, read_table

# List of trained models, under the shared folder.
_MODELS = "sluice/danger_models"

SAMPLE_SPEC = dict(
    target="danger",
    predictors=["value", "temperature", "humidity", "shift", "note"],
    types=["numeric", "numeric", "numeric", "word", "text"],
    width=1000,
    intercept=True,
    penalty=1e-4,
)

ENCODE_TARGET_SQL = """
select sample_id, danger, (dense_rank() over (order by danger) - 1)::int as label
from gas_samples where danger is not null
"""

HASH_FEATURES_SQL = """
with t as (
  select sample_id, 'value' as term, value as v from gas_samples where value is not null
  union all select sample_id, 'temperature', temperature from gas_samples where temperature is not null
  union all select sample_id, 'humidity', humidity from gas_samples where humidity is not null
  union all select sample_id, 'shift=' || shift, 1.0 from gas_samples where shift is not null
  union all select sample_id, 'note=' || unnest(regexp_extract_all(note, '\\S+')), 1.0 from gas_samples
)
select sample_id, (('x' || substr(md5(term), 1, 8))::bit::bigint % 1000)::int as slot, sum(v) as value
from t group by all
"""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["sample_id", "value", "temperature", "humidity", "shift", "note", "danger"]
    return read_table(spark, tables_dir, "gas_samples", cols)


def sample_spec(samples: DataFrame) -> C.ModelSpec:
    """The sample classifier's spec, with the categories found in ``samples``."""
    return C.ModelSpec(categories=C.category_list(samples, "danger"), **SAMPLE_SPEC)


def danger_encode_target(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(sample_id, danger, label)`` for judged samples.

    The category list is written to ``model_dir`` as part of the model's spec, where
    training puts the weights and scoring looks for it.
    """
    samples = _samples(spark, tables_dir)
    spec = sample_spec(samples)
    C.save_spec(spark, spec, model_dir or fresh_path(spark, "danger_model"))
    labelled = samples.filter(F.col("danger").isNotNull())
    return C.encode_target(labelled, "danger", spec.categories).select("sample_id", "danger", "label")


def danger_hash_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sample_id, slot, value)``: every sample's hashed predictor terms."""
    samples = _samples(spark, tables_dir)
    spec = C.ModelSpec(categories=[], **SAMPLE_SPEC)
    return C.hash_features(samples, "sample_id", spec)


def _train_and_save(spark: SparkSession, samples: DataFrame, model_dir: str) -> None:
    spec = sample_spec(samples)
    model = C.train(samples, spec)
    C.save(spark, model, spec, model_dir)
    loaded, spec = C.load(spark, model_dir)
    C.coefficients(loaded, spec, samples.filter(F.col("danger").isNotNull()), "sample_id").write.mode(
        "overwrite"
    ).parquet(f"{model_dir}/coefficients")


def _register(spark: SparkSession, samples: DataFrame, model_dir: str) -> None:
    """Note in the shared folder that the model of these samples is in ``model_dir``."""
    row = spark.createDataFrame([(_content(samples), model_dir)], "samples string, model_dir string")
    row.withColumn("trained_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{shared_root(spark)}/{_MODELS}")


def _content(samples: DataFrame) -> str:
    """Tells whether two sets of samples are the same, whatever their order."""
    rows = samples.agg(F.count("*"), F.sum(F.xxhash64(*samples.columns).cast("decimal(38,0)"))).first()
    return f"{rows[0]}:{rows[1]}"


def _model(spark: SparkSession, samples: DataFrame, model_dir: str | None):
    """The model in ``model_dir``, or the latest one trained on these samples; trains only if there is none."""
    if model_dir is None:
        known = read_if_there(spark, f"{shared_root(spark)}/{_MODELS}")
        latest = known and known.where(F.col("samples") == _content(samples)).orderBy(F.col("trained_at").desc()).first()
        model_dir = latest["model_dir"] if latest else fresh_path(spark, "danger_model")
        if not latest:
            _train_and_save(spark, samples, model_dir)
            _register(spark, samples, model_dir)
    return C.load(spark, model_dir)


def train_danger_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save (weights, spec, coefficient table), reload, and score the training rows.

    Returns ``(sample_id, danger, score)`` with score = P(YES) under the
    reloaded model.
    """
    model_dir = model_dir or fresh_path(spark, "danger_model")
    samples = _samples(spark, tables_dir)
    _train_and_save(spark, samples, model_dir)
    _register(spark, samples, model_dir)
    model, spec = C.load(spark, model_dir)
    labelled = samples.filter(F.col("danger").isNotNull())
    return C.score(model, spec, labelled, "sample_id", "danger")


def classifier_coefficients(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(category, term, weight)`` of the trained classifier's nonzero terms."""
    samples = _samples(spark, tables_dir)
    model, spec = _model(spark, samples, model_dir)
    return C.coefficients(model, spec, samples.filter(F.col("danger").isNotNull()), "sample_id")


def evaluation(scored: DataFrame, positive: str = "positive", score: str = "score") -> DataFrame:
    """One row: AUC, the four confusion counts and the four entropy means."""
    auc = M.auc(scored, positive, score).select("auc").scalar()
    act, pred = F.col(positive), F.col(score) > 0.5
    lp_no = M.floored_log(F.lit(1.0) - F.col(score))
    lp_yes = M.floored_log(F.col(score))
    return scored.agg(
        auc.alias("auc"),
        F.count_if(~act & ~pred).alias("tn"),
        F.count_if(~act & pred).alias("fp"),
        F.count_if(act & ~pred).alias("fn"),
        F.count_if(act & pred).alias("tp"),
        F.avg(F.when(~act, lp_no)).alias("no_no"),
        F.avg(F.when(~act, lp_yes)).alias("no_yes"),
        F.avg(F.when(act, lp_no)).alias("yes_no"),
        F.avg(F.when(act, lp_yes)).alias("yes_yes"),
    )


def evaluate_danger_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score judged samples with the saved classifier and report all metrics together."""
    samples = _samples(spark, tables_dir)
    model, spec = _model(spark, samples, model_dir)
    labelled = samples.filter(F.col("danger").isNotNull())
    scored = C.score(model, spec, labelled, "danger")
    return evaluation(scored.withColumn("positive", F.col("danger") == spec.categories[-1]))


def danger_classifier_cross_validation_job(
    spark: SparkSession, tables_dir: str, folds: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Score every judged sample with a classifier trained on the other folds.

    ``(sample_id, fold, danger, score)``; the fold is the remainder of the sample's
    id.  ``out_dir`` (replaced) gets these rows in ``scores`` and all metrics of the
    held-out scores in ``metrics``.
    """
    out_dir = out_dir or fresh_path(spark, "danger_cross_validation")
    samples = _samples(spark, tables_dir).where("danger is not null").withColumn("fold", F.pmod("sample_id", F.lit(folds)).cast("int"))
    spec = sample_spec(samples)
    scored = [
        C.score(C.train(samples.where(F.col("fold") != fold), spec), spec, samples.where(F.col("fold") == fold), "sample_id", "fold", "danger")
        for fold in range(folds)
    ]
    reduce(DataFrame.unionByName, scored).write.mode("overwrite").parquet(f"{out_dir}/scores")
    back = spark.read.parquet(f"{out_dir}/scores")
    evaluation(back.withColumn("positive", F.col("danger") == spec.categories[-1])).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return back


_CSV_TYPES = {"sample_id": "bigint", "value": "double", "temperature": "double", "humidity": "double"}


def danger_classifier_from_csv(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Train the classifier from CSV files with a header and score all of their good rows.

    ``(sample_id, danger, score)``.  Rows with another number of fields than the header, or
    with something else than a finite number in a numeric field, are bad.  ``out_dir``
    (replaced) gets their text in ``rejected``, the others in ``samples``, the model with its
    category list in ``model``, and all metrics of the judged rows in ``metrics``.
    """
    out_dir = out_dir or fresh_path(spark, "danger_from_csv")
    rows = read_delimited(spark, source, _CSV_TYPES, header=True, on_error="mark")
    fields = [c for c in rows.columns if c != BAD_RECORD]
    numbers = [F.col(c) for c, kind in _CSV_TYPES.items() if kind == "double"]
    endless = reduce(lambda a, b: a | b, [F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(False)) for c in numbers])
    text = F.coalesce(BAD_RECORD, F.when(endless, F.to_csv(F.struct(*fields))))
    rows.withColumn(BAD_RECORD, text).write.mode("overwrite").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    rows.where(F.col(BAD_RECORD).isNotNull()).select(BAD_RECORD).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    rows.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD).write.mode("overwrite").parquet(f"{out_dir}/samples")
    samples = spark.read.parquet(f"{out_dir}/samples")
    _train_and_save(spark, samples, f"{out_dir}/model")
    model, spec = C.load(spark, f"{out_dir}/model")
    C.score(model, spec, samples, "sample_id", "danger").write.mode("overwrite").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    judged = scored.where("danger IS NOT NULL").withColumn("positive", F.col("danger") == spec.categories[-1])
    evaluation(judged).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return scored


def score_unlabelled_samples(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(sample_id, score, prediction)`` for samples not judged yet."""
    samples = _samples(spark, tables_dir)
    model, spec = _model(spark, samples, model_dir)
    scored = C.score(model, spec, samples.filter(F.col("danger").isNull()), "sample_id")
    yes, no = spec.categories[-1], spec.categories[0]
    return scored.withColumn("prediction", F.when(F.col("score") > 0.5, yes).otherwise(no))
