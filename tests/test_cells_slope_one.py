"""Cell tables and Slope One on the small examples."""

import datetime

import pytest

from sluice.operators import cells as C
from sluice.operators import slope_one as SO
from sluice.plans import rating_jobs
from sluice.streaming import slope_one as stream


def _cells(spark, rows):
    return spark.createDataFrame(
        [(k.encode(), f, q, datetime.datetime(2025, 1, 1, 0, 0, ts), v.encode()) for k, f, q, ts, v in rows],
        "row_key binary, family string, qualifier string, ts timestamp_ntz, value binary",
    )


EXAMPLE = [("r1", "a", "x", 0, "1"), ("r2", "a", "x", 0, ""), ("r2", "a", "y", 0, "2"), ("r3", "b", "x", 0, "3"), ("r4", "a", "x", 0, "")]


def test_row_counts_both_modes(spark):
    out = {r["selection"]: (r["rows_first"], r["rows_any"]) for r in C.count_rows(_cells(spark, EXAMPLE), {"all": "", "a": "a", "a:y": "a:y"}).collect()}
    assert out == {"all": (2, 3), "a": (1, 2), "a:y": (1, 1)}


def test_latest_version_rules(spark):
    rows = [("r", "a", "x", 1, "old"), ("r", "a", "x", 2, "b"), ("r", "a", "x", 2, "c"), ("r", "a", "x", 2, "c"), ("r", "a", "z", 0, "")]
    got = {r["qualifier"]: bytes(r["value"]) for r in C.latest_versions(_cells(spark, rows)).collect()}
    assert got == {"x": b"c", "z": b""}
    maps = C.family_maps(C.latest_versions(_cells(spark, rows))).collect()
    assert maps[0]["n_cells"] == 2


def test_scan_spec(spark):
    rows = [("r", "info", "a", 0, "1"), ("r", "cal", "zero", 0, "2"), ("r", "cal", "zero_12", 0, "3"), ("r", "last", "zero", 0, "4")]
    got = sorted((r["family"], r["qualifier"]) for r in C.scan_cells(_cells(spark, rows), "info cal:zero").collect())
    assert got == [("cal", "zero"), ("info", "a")]
    assert C.scan_cells(_cells(spark, rows), "").count() == 4


RATINGS = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 2.0), (2, 1, 3.0), (2, 2, 4.0), (3, 2, 2.0), (3, 3, 5.0)]


def _prefs(spark, extra=()):
    return SO.preferences(spark.createDataFrame(RATINGS + list(extra), "user_id long, item_id long, rating double"))


def test_slope_one_three_users(spark):
    prefs = _prefs(spark, [(2, 2, 1.0), (1, 1, None)])
    devs = SO.item_deviations(prefs)
    w = {(r["user_id"], r["item_id"]): r["score"] for r in SO.predict_ratings(prefs, devs, True).collect()}
    u = {(r["user_id"], r["item_id"]): r["score"] for r in SO.predict_ratings(prefs, devs, False).collect()}
    assert w == pytest.approx({(2, 3): 10 / 3, (3, 1): 13 / 3})
    assert u == pytest.approx({(2, 3): 2.5, (3, 1): 5.25})
    d = {(r["item_j"], r["item_i"]): (r["dev"], r["support"]) for r in devs.collect()}
    for (j, i), (dev, sup) in d.items():
        assert d[(i, j)] == (pytest.approx(-dev), sup)


def test_recommend_excludes_rated_and_ranks(spark):
    prefs = _prefs(spark)
    recs = SO.recommend(SO.predict_ratings(prefs, SO.item_deviations(prefs))).collect()
    assert sorted((r["user_id"], r["rank"], r["item_id"]) for r in recs) == [(2, 1, 3), (3, 1, 1)]


def test_preferences_without_rating_column(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "user_id long, item_id long")
    assert sorted(tuple(r) for r in SO.preferences(df, rating=None).collect()) == [(1, 1, 1.0), (1, 2, 1.0)]


@pytest.mark.parametrize("cell", [(1_000_000, 100), (40, 4)])
@pytest.mark.parametrize("weighted", [True, False])
def test_predictions_equal_the_sum_of_their_terms(spark, monkeypatch, cell, weighted):
    """One film is rated by everybody; the small cells split users and items."""
    monkeypatch.setattr(SO, "CELL_ENTRIES", cell[0])
    monkeypatch.setattr(SO, "CELL_ITEMS", cell[1])
    rows = [(u, i, float((u * 7 + i * 3) % 10) / 2 + 0.5) for u in range(30) for i in range(25) if i == 3 or (u * i + u) % 5 == 0]
    prefs = SO.preferences(spark.createDataFrame(rows, "user_id long, item_id long, rating double"))
    devs = SO.item_deviations(prefs)
    known = {(r["item_j"], r["item_i"]): (r["dev"], r["support"] if weighted else 1) for r in devs.collect()}
    rated = {}
    for u, i, r in rows:
        rated.setdefault(u, {})[i] = r
    want = {}
    for u, own in rated.items():
        for j in set(range(25)) - own.keys():
            terms = [(known[j, i][1], r + known[j, i][0]) for i, r in own.items() if (j, i) in known]
            if terms:
                want[u, j] = sum(w * x for w, x in terms) / sum(w for w, _ in terms)
    found = SO.predict_ratings(prefs, devs, weighted).collect()
    assert {(r[0], r[1]): r[2] for r in found} == pytest.approx(want) and len(found) == len(want)


def test_rising_ratings_keep_deviations_current(spark, tmp_path):
    """Batches of new and raised ratings of one user with very many films and two others."""
    schema = "user_id long, item_id long, rating double, ts long"
    batches = [
        [(1, i, float(i % 9) / 2, 0) for i in range(1200)] + [(2, 5, 1.0, 0), (2, 6, None, 0)],
        [(1, i, 4.5, 1) for i in range(0, 1500, 3)] + [(2, 6, 2.0, 1), (2, 7, 2.0, 1), (3, 5, 1.5, 1)],
        [(1, 4, 0.5, 2), (2, 5, 3.0, 2), (3, 6, 5.0, 2)],
    ]
    prefs, deltas = str(tmp_path / "prefs"), str(tmp_path / "deltas")
    for n, rows in enumerate(batches):
        for _ in range(2 if n == 1 else 1):  # a batch that is replayed counts once
            stream.apply_batch(spark, spark.createDataFrame(rows, schema), n, prefs, deltas)
    every = SO.preferences(spark.createDataFrame([r for b in batches for r in b], schema))
    want = {(r[0], r[1]): (r[2], r[3]) for r in SO.item_deviations(every).collect()}
    found = {(r[0], r[1]): (r[2], r[3]) for r in stream.deviations(spark, deltas).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_recommendations_from_a_ratings_file(spark, tmp_path):
    bad = ["1::2::3", "1::2::::5", "x::2::3::4", "1::2::NaN::4", "1::2::1e999::4", "1.0::2::3::4", "1::2::3::4::5", ""]
    good = [f"{u}::{i}::{r}::9" for u, i, r in RATINGS]
    (tmp_path / "ratings.txt").write_text("\n".join(bad + good + good[:2]))
    out = str(tmp_path / "out")
    found = rating_jobs.recommend_from_ratings_file(spark, str(tmp_path / "ratings.txt"), out)
    prefs = _prefs(spark)
    want = SO.recommend(SO.predict_ratings(prefs, SO.item_deviations(prefs)))
    plain = lambda recs: sorted((*r[:3], round(r[3], 9)) for r in recs.collect())
    assert plain(found) == plain(want)
    assert sorted(r[0] for r in spark.read.text(f"{out}/rejected").collect()) == sorted(bad)
    assert spark.read.text(f"{out}/ratings").count() == len(good) + 2


def test_wall_clock_order_ignores_session_zone(spark):
    from pyspark.sql import functions as F

    from sluice.functions.parse import ntz_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2025-03-09 02:30:00' as ts union all select timestamp_ntz'2025-03-09 03:10:00'")
        m = [r[0] for r in df.select(ntz_micros(F.col("ts"))).collect()]
        assert m[1] - m[0] == 40 * 60 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_summed_products_equal_pairs(spark, monkeypatch):
    """Blocks of items, groups of users and slices of users smaller than the table; odd ratings stay with their films."""
    monkeypatch.setattr(SO, "PRODUCT_ITEMS", 9)
    monkeypatch.setattr(SO, "PRODUCT_RATINGS", 150)
    monkeypatch.setattr(SO, "PRODUCT_USERS", 4)
    rows = [(u, i, float((u * i) % 10) / 2) for u in range(40) for i in range(25) if (u * 7 + i * 3) % 5 < 2]
    rows += [(90, 1, float("nan")), (90, 2, 1.0), (91, 3, float("inf")), (91, 4, 2.0), (91, 24, 3.0)]
    prefs = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    found = {(r[0], r[1]): r[2:] for r in SO.item_deviations(prefs).collect()}
    monkeypatch.setattr(SO, "PRODUCT_BLOCKS", 0)
    want = {(r[0], r[1]): r[2:] for r in SO.item_deviations(prefs).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k], nan_ok=True) for k in want)


def _scored(spark, monkeypatch, weighted):
    """Scores in cells of few ratings, whose users are taken three at a time, and in one cell."""
    rows = [(u, i, float((u * 7 + i * 3) % 10) / 2) for u in range(40) for i in range(25) if (u * i + u) % 4 == 0]
    prefs = SO.preferences(spark.createDataFrame(rows, "user_id long, item_id long, rating double"))
    devs = SO.item_deviations(prefs)
    want = {(r[0], r[1]): r[2] for r in SO.predict_ratings(prefs, devs, weighted).collect()}
    monkeypatch.setattr(SO, "CELL_RATINGS", 100)
    monkeypatch.setattr(SO, "CELL_USERS", 3)
    return {(r[0], r[1]): r[2] for r in SO.predict_ratings(prefs, devs, weighted).collect()}, want


def test_weighted_scores_of_few_users_at_once(spark, monkeypatch):
    found, want = _scored(spark, monkeypatch, True)
    assert want and found == pytest.approx(want)


def test_unweighted_scores_of_few_users_at_once(spark, monkeypatch):
    found, want = _scored(spark, monkeypatch, False)
    assert want and found == pytest.approx(want)


def test_only_scores_that_can_be_recommended_leave_their_cell(spark):
    """Many scores are tied, so the lower items must still be there."""
    rows = [(u, i, float(u % 3 + i % 2)) for u in range(12) for i in range(40) if (u + i) % 3 == 0 or i == 0]
    prefs = SO.preferences(spark.createDataFrame(rows, "user_id long, item_id long, rating double"))
    devs = SO.item_deviations(prefs)
    every, some = SO.predict_ratings(prefs, devs), SO.predict_ratings(prefs, devs, best=2)
    plain = lambda recs: sorted((*r[:3], round(r[3], 9)) for r in recs.collect())
    assert plain(SO.recommend(some, 2)) == plain(SO.recommend(every, 2))
    assert some.count() < every.count()


def test_users_of_a_cell_are_not_held_together():
    """The first users are handed on before the last ones are read."""
    import pyarrow as pa

    read = []

    def batches():
        for n in range(5):
            read.append(n)
            yield pa.RecordBatch.from_pydict({"part": pa.array([n, n, n + 1], pa.int32())})

    parts = SO._parts(batches())
    assert next(parts).num_rows == 2 and read == [0]
    assert [p.num_rows for p in parts] == [3, 3, 3, 3, 1]


def test_differences_of_users_with_few_films_are_summed_pair_by_pair(spark, monkeypatch):
    """Users on either side of the limit, some with ratings that are not finite, give the same sums as all by products."""
    monkeypatch.setattr(SO, "PRODUCT_ITEMS", 9)
    rows = [(u, i, float((u * i) % 10) / 2) for u in range(30) for i in range(25) if i % (u % 6 + 1) == 0]
    rows += [(90, 1, float("nan")), (90, 2, 1.0), (91, 3, float("inf")), (91, 4, 2.0), (91, 24, 3.0)]
    prefs = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    found = []
    for share in (0.0, 0.1, 2.0):
        monkeypatch.setattr(SO, "PRODUCT_SHARE", share)
        found.append({(r[0], r[1]): r[2:] for r in SO.item_deviations(prefs).collect()})
    assert found[0].keys() == found[1].keys() == found[2].keys()
    assert all(found[0][k] == pytest.approx(f[k], nan_ok=True) for f in found[1:] for k in f)


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("weighted", [True, False])
def test_scores_of_users_with_few_and_many_films(monkeypatch, weighted, odd):
    """A deviation that is not finite reaches only those who rated its film."""
    import numpy as np
    import pyarrow as pa

    items = range(20)
    known = {(j, i): (float((j * 3 + i) % 7) - 3, float((i + j) % 4 + 1)) for j in items for i in items if i != j and (i * j) % 3 != 1}
    if odd:
        known[5, 6] = (float("nan"), 1.0)
    own = {u: {i: float((u + i) % 5) for i in items if i % (u + 1) == 0} for u in range(8)}
    columns = [[[x for (a, i), (dev, n) in known.items() if a == j for x in [(i, dev, n)[c]]] for j in items] for c in range(3)]
    table = pa.table({"item_j": list(items), "items": columns[0], "value": columns[1], "support": columns[2]})
    users = pa.RecordBatch.from_pydict({"user_id": list(own), "items": [list(r) for r in own.values()], "value": [list(r.values()) for r in own.values()]})
    want = {}
    for u, rated in own.items():
        for j in set(items) - rated.keys():
            terms = [(known[j, i][1] if weighted else 1.0, r + known[j, i][0]) for i, r in rated.items() if (j, i) in known]
            if terms:
                want[u, j] = sum(w * x for w, x in terms) / sum(w for w, _ in terms)
    for share in (0.0, 0.3, 2.0):
        monkeypatch.setattr(SO, "CELL_SHARE", share)
        monkeypatch.setattr(SO, "CELL_ENTRIES", 40)  # two users in a product
        found = SO._KnownItems(table, weighted).scores(users, None).to_pydict()
        assert dict(zip(zip(found["user_id"], found["item_id"]), found["score"])) == pytest.approx(want, nan_ok=True)
    assert np.isnan(list(want.values())).any() == odd


def test_preferences_are_made_once_for_deviations_and_scores(spark, tmp_path):
    spark.createDataFrame([(*r, 0) for r in RATINGS], "user_id long, item_id long, rating double, ts long").write.parquet(str(tmp_path / "ratings.parquet"))
    scores = rating_jobs.predict_ratings_unweighted(spark, str(tmp_path))
    assert {(r[0], r[1]): r[2] for r in scores.collect()} == pytest.approx({(2, 3): 2.5, (3, 1): 5.25})
    assert not [f for f in scores.inputFiles() if "ratings.parquet" in f]
