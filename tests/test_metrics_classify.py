"""Binary-score metrics against brute force, and the hashed logistic classifier."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import classify as C
from sluice.operators import metrics as M
from sluice.functions.hashing import md5_slot
from sluice.plans import danger_jobs


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id long, g string, positive boolean, score double")


def brute_auc(rows):
    pos = [s for _, _, p, s in rows if p]
    neg = [s for _, _, p, s in rows if not p]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice("ab"), rnd.random() < 0.4, rnd.choice([0.0, 0.25, 0.5, 0.75, 1.0])) for i in range(300)]
    rows.append((999, "c", True, 0.3))  # a group with one class only
    got = {r["g"]: r["auc"] for r in M.auc(_scored(spark, rows), "positive", "score", by=["g"]).collect()}
    for g in "ab":
        assert got[g] == pytest.approx(brute_auc([r for r in rows if r[1] == g]))
    assert got["c"] is None
    total = M.auc(_scored(spark, rows), "positive", "score").collect()[0]
    assert total["auc"] == pytest.approx(brute_auc(rows))


def test_confusion_has_all_cells(spark):
    rows = [(1, "a", True, 0.9), (2, "a", True, 0.5), (3, "a", False, 0.1)]
    got = {(r["actual"], r["predicted"]): r["n"] for r in M.confusion(_scored(spark, rows), "positive", "score").collect()}
    assert got == {("NO", "NO"): 1, ("NO", "YES"): 0, ("YES", "NO"): 1, ("YES", "YES"): 1}


def test_entropy_floors_and_empty_class(spark):
    rows = [(1, "a", True, 1.0), (2, "a", True, 0.5)]
    got = {(r["actual"], r["category"]): r["mean_log_p"] for r in M.entropy_matrix(_scored(spark, rows), "positive", "score").collect()}
    assert got[("YES", "NO")] == pytest.approx((-100 + math.log(0.5)) / 2)
    assert got[("YES", "YES")] == pytest.approx(math.log(0.5) / 2)
    assert got[("NO", "NO")] is None


def test_smoothed_loglik_equals_recursion(spark):
    rnd = random.Random(3)
    xs = [rnd.uniform(-5, 0) for _ in range(1000)]
    df = spark.createDataFrame(list(enumerate(xs)), "id long, x double")
    out = M.smoothed_loglik(df, [F.col("id")], "x", decay=0.5, block=100, halo=80)
    got = {r["k"]: r["smoothed"] for r in out.collect()}
    s, total = 0.0, 0.0
    for k, x in enumerate(xs, start=1):
        total += x
        s = total / k if k <= 20 else 0.5 * s + 0.5 * x
        assert got[k] == pytest.approx(s, abs=1e-9)


def test_md5_slot_matches_hashlib(spark):
    terms = ["value", "shift= day", "note=ok", "note=é字"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in terms], "t string").select(md5_slot(F.col("t"), 1000)).collect()]
    assert got == [int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 1000 for t in terms]


SPEC = dict(target="y", predictors=["v", "kind", "note"], types=["numeric", "word", "text"], width=64)


def _samples(spark, n=200):
    """Made-up samples for the test: notes and labels are invented."""
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.5
        rows.append((i, (0.9 if hot else 0.1) + rnd.uniform(-0.05, 0.05), rnd.choice(["a", "A", " a"]),
                     "alarm alarm vent" if hot else ("" if i % 7 else None), "YES" if hot else "NO"))
    return spark.createDataFrame(rows, "id long, v double, kind string, note string, y string")


def test_hash_features_collisions_add(spark):
    df = spark.createDataFrame([(1, 2.0, "a", "x x y")], "id long, v double, kind string, note string")
    spec = C.ModelSpec(categories=[], **{**SPEC, "width": 1})
    rows = C.hash_features(df, "id", spec).collect()
    assert [(r["slot"], r["value"]) for r in rows] == [(0, 2.0 + 1 + 3)]


def test_short_type_list_repeats_last():
    spec = C.ModelSpec(target="y", categories=[], predictors=["a", "b", "c"], types=["numeric", "text"])
    assert spec.types_for() == ["numeric", "text", "text"]
    with pytest.raises(ValueError):
        C.ModelSpec(target="y", categories=[], predictors=["a"], types=[]).types_for()


def test_train_save_load_score(spark, tmp_path):
    df = _samples(spark)
    spec = C.ModelSpec(categories=C.category_list(df, "y"), **SPEC)
    assert spec.categories == ["NO", "YES"]
    model = C.train(df, spec)
    C.save(spark, model, spec, str(tmp_path / "m"))
    loaded, spec2 = C.load(spark, str(tmp_path / "m"))
    assert spec2 == spec
    a = {r["id"]: r["score"] for r in C.score(model, spec, df, "id").collect()}
    b = {r["id"]: r["score"] for r in C.score(loaded, spec2, df, "id").collect()}
    assert a == pytest.approx(b)
    scored = C.score(loaded, spec2, df, "id").join(df.select("id", (F.col("y") == "YES").alias("positive")), "id")
    assert M.auc(scored, "positive", "score").collect()[0]["auc"] == 1.0
    coef = C.coefficients(loaded, spec2, df, "id").collect()
    assert {r["category"] for r in coef} == {"YES"}
    assert all(r["weight"] != 0 for r in coef)


def test_too_many_categories(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "y string")
    with pytest.raises(ValueError):
        C.category_list(df, "y")


def test_multinomial_model_has_weights_per_category(spark):
    rnd = random.Random(5)
    # Made-up three-class samples for the test.
    rows = [(i, float(c) + rnd.uniform(-0.2, 0.2), "a", None, "abc"[c]) for i, c in enumerate(rnd.choice([0, 1, 2]) for _ in range(150))]
    df = spark.createDataFrame(rows, "id long, v double, kind string, note string, y string")
    spec = C.ModelSpec(categories=C.category_list(df, "y", max_categories=3), **SPEC)
    model = C.train(df, spec)
    coef = C.coefficients(model, spec, df, "id").collect()
    assert {r["category"] for r in coef} <= {"a", "b", "c"} and len({r["category"] for r in coef}) >= 2


def test_auc_of_no_rows(spark):
    assert [tuple(r) for r in M.auc(_scored(spark, []), "positive", "score").collect()] == [(0, 0, None)]


def test_classifier_from_csv_sets_bad_rows_aside(spark, tmp_path):
    """Columns in another order, quotes and line breaks, rows cut short and numbers that are none."""
    rng = random.Random(2)
    good = ["note,danger,value,sample_id,temperature,humidity,shift"]
    for n in range(400):
        value = rng.uniform(0, 0.4)
        danger = "" if n % 9 == 0 else "YES" if value > 0.2 else "NO"
        note = rng.choice(["calm", '"two, ""words"""', '"line\nbreak"', ""])
        good.append(f"{note},{danger},{value * 50},{n},{20 + n % 3},,day")
    # Made up for the test: rows that no clean export would hold.
    bad = ["calm,YES,1.0,901", "calm,YES,much,902,20.0,,day", "calm,YES,NaN,903,20.0,,day", "calm,NO,1e999,904,20.0,,day"]
    (tmp_path / "samples.csv").write_text("\n".join(good[:200] + bad + good[200:]) + "\n")
    out = str(tmp_path / "out")
    found = danger_jobs.danger_classifier_from_csv(spark, str(tmp_path / "samples.csv"), out)
    rows = found.collect()
    assert sorted(r["sample_id"] for r in rows) == list(range(400))
    assert all((r["danger"] is None) == (r["sample_id"] % 9 == 0) and 0 <= r["score"] <= 1 for r in rows)
    rejected = [r[0] for r in spark.read.parquet(f"{out}/rejected").collect()]
    assert sorted(r.split(",")[3] for r in rejected) == ["901", "902", "903", "904"]
    assert spark.read.parquet(f"{out}/metrics").first()["auc"] > 0.9
    model, spec = C.load(spark, f"{out}/model")
    assert spec.categories == ["NO", "YES"]


def test_vectors_are_made_without_python(spark):
    spec = C.ModelSpec(target="danger", categories=["NO", "YES"], predictors=["value", "note"], types=["numeric", "text"], width=50)
    samples = spark.createDataFrame([(1, 0.1, "a b a"), (2, None, None), (3, -1e-300, "é")], "id long, value double, note string")
    vectors = C.feature_vectors(samples, spec, "id")
    assert "Python" not in vectors._jdf.queryExecution().toString()
    slots = {}
    for r in C.hash_features(samples, "id", spec).collect():
        slots.setdefault(r["id"], {})[r["slot"]] = r["value"]
    for r in vectors.collect():
        assert r["features"].size == 50
        assert dict(zip(r["features"].indices.tolist(), r["features"].values.tolist())) == slots.get(r["id"], {})
