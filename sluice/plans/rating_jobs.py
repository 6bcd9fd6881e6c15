"""Slope One jobs over film ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators import slope_one as SO
from sluice.operators.relational import top_n
from sluice.session import fresh_path
from sluice.sources.records import parse_rating_lines
from sluice.sources.sinks import write_delimited, write_lines
from sluice.sources.tables import read_table

_PREFS_SQL = """prefs as (
  select user_id, item_id, max(rating) as rating from ratings where rating is not null group by user_id, item_id
)"""

RATING_PREFERENCES_SQL = f"with {_PREFS_SQL} select user_id, item_id, rating from prefs"

ITEM_DEVIATIONS_SQL = f"""with {_PREFS_SQL}
select a.item_id as item_j, b.item_id as item_i, avg(a.rating - b.rating) as dev, count(*)::bigint as support
from prefs a join prefs b on a.user_id = b.user_id and a.item_id <> b.item_id
group by a.item_id, b.item_id
"""

_PREDICT_SQL = f"""with {_PREFS_SQL}, devs as (
  select a.item_id as item_j, b.item_id as item_i, avg(a.rating - b.rating) as dev, count(*) as support
  from prefs a join prefs b on a.user_id = b.user_id and a.item_id <> b.item_id
  group by a.item_id, b.item_id
), scores as (
  select p.user_id, d.item_j as item_id,
    sum(d.support * (p.rating + d.dev)) / sum(d.support) as weighted,
    avg(p.rating + d.dev) as unweighted
  from prefs p join devs d on d.item_i = p.item_id
  group by p.user_id, d.item_j
)"""

PREDICT_WEIGHTED_SQL = f"""{_PREDICT_SQL}
select s.user_id, s.item_id, s.weighted as score from scores s
where not exists (select 1 from prefs p where p.user_id = s.user_id and p.item_id = s.item_id)
"""

PREDICT_UNWEIGHTED_SQL = f"""{_PREDICT_SQL}
select s.user_id, s.item_id, s.unweighted as score from scores s
where not exists (select 1 from prefs p where p.user_id = s.user_id and p.item_id = s.item_id)
"""


def _recommend_sql(col: str) -> str:
    return f"""{_PREDICT_SQL}, unrated as (
  select s.user_id, s.item_id, s.{col} as score from scores s
  where not exists (select 1 from prefs p where p.user_id = s.user_id and p.item_id = s.item_id)
)
select user_id, rank::int as rank, item_id, score from (
  select *, row_number() over (partition by user_id order by round(score, 9) desc, item_id) as rank from unrated
) where rank <= 10
"""


RECOMMEND_WEIGHTED_SQL = _recommend_sql("weighted")
RECOMMEND_UNWEIGHTED_SQL = _recommend_sql("unweighted")


def _prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.preferences(read_table(spark, tables_dir, "ratings", ["user_id", "item_id", "rating"]))


def rating_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, item_id, rating)``: the largest non-NULL rating of each rated pair."""
    return _prefs(spark, tables_dir)


def item_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_j, item_i, dev, support)``: the Slope One model over all ratings."""
    return SO.item_deviations(_prefs(spark, tables_dir))


def _predicted(prefs: DataFrame, weighted: bool = True, best: int | None = None) -> DataFrame:
    """Scores from preferences that are stored first, as they are read for the sizes, the deviations and the scores."""
    path = fresh_path(prefs.sparkSession, "preferences")
    prefs.write.parquet(path)
    stored = prefs.sparkSession.read.schema(prefs.schema).parquet(path)
    return SO.predict_ratings(stored, SO.item_deviations(stored), weighted, best)


def _scores(spark: SparkSession, tables_dir: str, weighted: bool, best: int | None = None) -> DataFrame:
    return _predicted(_prefs(spark, tables_dir), weighted, best)


def predict_ratings_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted Slope One score of every unrated film per user."""
    return _scores(spark, tables_dir, True)


def predict_ratings_unweighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted Slope One score of every unrated film per user."""
    return _scores(spark, tables_dir, False)


HOLDOUT_SQL = """
with prefs as (
  select user_id, item_id, max(rating) as rating, max(ts) as ts, from ratings where rating is not null group by all
), ranked as (
  select *, row_number() over (partition by user_id order by ts desc, item_id desc) as back, count(*) over (partition by user_id) as n
  from prefs
), hidden as (select * from ranked where back = 1 and n > 1),
rest as (select * from ranked where back > 1 or n = 1),
devs as (
  select a.item_id as item_j, b.item_id as item_i, avg(a.rating - b.rating) as dev, count(*) as support
  from rest a join rest b on a.user_id = b.user_id and a.item_id <> b.item_id group by all
), scores as (
  select h.user_id, sum(d.support * (r.rating + d.dev)) / sum(d.support) as predicted
  from hidden h join rest r on r.user_id = h.user_id join devs d on d.item_j = h.item_id and d.item_i = r.item_id
  group by h.user_id
)
select h.user_id, h.item_id, h.rating, s.predicted from hidden h left join scores s on s.user_id = h.user_id
"""


def recommender_holdout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hide each user's latest rating and predict it from all that is left.

    ``(user_id, item_id, rating, predicted)`` for users with two ratings or more.
    ``out_dir`` (replaced) gets these rows in ``ratings``, and the mean absolute
    error, root mean squared error and share of predicted ratings in ``errors``.
    """
    out_dir = out_dir or fresh_path(spark, "recommender_holdout")
    rated = read_table(spark, tables_dir, "ratings", ["user_id", "item_id", "rating", "ts"]).where("rating is not null")
    prefs = rated.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"), F.max("ts").alias("ts"))
    latest = prefs.groupBy("user_id").agg(F.max(F.struct("ts", "item_id", "rating")).alias("last"), F.count("*").alias("n"))
    hidden = latest.where("n > 1").select("user_id", "last.item_id", "last.rating")
    rest = prefs.drop("ts").join(hidden, ["user_id", "item_id"], "left_anti")
    SO.predict_for(hidden, rest, SO.item_deviations(rest)).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    back = spark.read.parquet(f"{out_dir}/ratings")
    error = F.col("predicted") - F.col("rating")
    back.agg(
        F.avg(F.abs(error)).alias("mean_absolute_error"), F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        F.avg(F.col("predicted").isNotNull().cast("double")).alias("share_predicted"),
    ).write.mode("overwrite").parquet(f"{out_dir}/errors")
    return back


def _write_recommendations(scores: DataFrame, out_dir: str) -> DataFrame:
    """The recommendations, as a table and as ``user_id,rank,item_id,score`` lines."""
    SO.recommend(scores).write.mode("overwrite").parquet(f"{out_dir}/table")
    recs = scores.sparkSession.read.parquet(f"{out_dir}/table")
    write_delimited(recs, f"{out_dir}/lines")
    return recs


def slope_one_recommend_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten best-predicted unrated films per user (weighted Slope One).

    ``out_dir`` (replaced) gets the recommendations in ``table`` and one
    ``user_id,rank,item_id,score`` line for each in ``lines``.
    """
    return _write_recommendations(_scores(spark, tables_dir, True, SO.RECOMMENDED), out_dir or fresh_path(spark, "slope_one_recommend"))


def slope_one_recommend_unweighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unrated films per user under the unweighted Slope One score."""
    return SO.recommend(_scores(spark, tables_dir, False, SO.RECOMMENDED))


def recommend_from_ratings_file(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Ten films for every user from files of ``user::item::rating::time`` lines.

    Lines without two whole numbers and a finite rating in four fields are set aside
    as they are, in ``rejected``.  ``out_dir`` (replaced) also gets the others as
    ``user,item,rating,time`` lines in ``ratings``, and the recommendations as
    :func:`slope_one_recommend_job` writes them.
    """
    out_dir = out_dir or fresh_path(spark, "recommend_from_file")
    lines = parse_rating_lines(spark.read.text(source))
    write_lines(lines.where("rating IS NULL"), F.col("value"), f"{out_dir}/rejected")
    write_delimited(lines.where("rating IS NOT NULL").select("user_id", "item_id", "rating", "time"), f"{out_dir}/ratings", header=False)
    ratings = spark.read.schema("user_id bigint, item_id bigint, rating double, time string").csv(f"{out_dir}/ratings")
    return _write_recommendations(_predicted(SO.preferences(ratings), best=SO.RECOMMENDED), out_dir)


FILMS_SEEN_TOGETHER_SQL = """
with seen as (select distinct user_id, item_id from ratings), viewers as (select item_id, count(*) as n from seen group by item_id),
pairs as (
  select a.item_id, b.item_id as similar_item_id, count(*) as n_both
  from seen a join seen b on a.user_id = b.user_id and a.item_id <> b.item_id group by all
), scored as (
  select p.*, n_both / (v.n + w.n - n_both) as similarity
  from pairs p join viewers v using (item_id) join viewers w on w.item_id = p.similar_item_id
)
select item_id, rank::int as rank, similar_item_id, n_both, similarity from (
  select *, row_number() over (partition by item_id order by similarity desc, similar_item_id) as rank from scored
) where rank <= 10
"""


def films_seen_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, rank, similar_item_id, n_both, similarity)``: the ten films most seen by each film's viewers.

    ``similarity`` is the share of viewers that two films have in common.  Every row of
    ``ratings`` is a viewing, also one without a rating.
    """
    seen = SO.preferences(read_table(spark, tables_dir, "ratings", ["user_id", "item_id"]), rating=None)
    viewers = seen.groupBy("item_id").agg(F.count("*").alias("n"))
    pairs = SO.item_deviations(seen).select(F.col("item_j").alias("item_id"), F.col("item_i").alias("similar_item_id"), F.col("support").alias("n_both"))
    both = pairs.join(viewers, "item_id").join(viewers.select(F.col("item_id").alias("similar_item_id"), F.col("n").alias("n_2")), "similar_item_id")
    scored = both.withColumn("similarity", F.col("n_both") / (F.col("n") + F.col("n_2") - F.col("n_both")))
    top = top_n(scored, ["item_id"], [F.col("similarity").desc(), F.col("similar_item_id")])
    return top.select("item_id", F.col("rank").cast("int"), "similar_item_id", "n_both", "similarity")
