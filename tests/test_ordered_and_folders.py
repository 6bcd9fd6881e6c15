"""Looking back and ahead in order, and jobs on folders of text files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.ordered import nearest
from sluice.plans.folder_jobs import file_jobs_from_folders
from sluice.plans.forecast_jobs import gas_forecast_from_text_job

DAY = dt.datetime(2025, 3, 3)
ROWS = [(k, DAY + dt.timedelta(hours=7 * i), i, None if i % 5 in (1, 2, 3) else i * 10) for k in ("a", "b") for i in range(12)]
ROWS.append(("c", DAY, 0, None))


@pytest.mark.parametrize("own", [False, True])
@pytest.mark.parametrize("ahead", [False, True])
def test_nearest_equals_a_search_through_all_rows(spark, own, ahead):
    df = spark.createDataFrame(ROWS, "k string, at timestamp_ntz, n int, v int")
    got = nearest(df, ["k"], ["at", "n"], F.col("v"), "found", F.to_date("at"), own=own, ahead=ahead).collect()
    assert len(got) == len(ROWS)
    for row in got:
        side = [r for r in ROWS if r[0] == row.k and r[3] is not None and (own and r[2] == row.n or (r[2] > row.n if ahead else r[2] < row.n))]
        best = (min if ahead else max)(side, key=lambda r: r[2], default=(None,) * 4)
        assert row.found == best[3]


def test_file_jobs_read_every_text_file(spark, tmp_path):
    weather = " " * 15 + "1950" + " " * 68 + "+00221"
    files = {
        "text": {"a": "x y\r\nx", "b": "x z\n"}, "numbers": {"a": "3\n\nbad\n", "b": "1\n3\n"},
        "kin": {"a": "child parent\nTom Lucy\n", "b": "Lucy Mary\n"}, "registry": {"a": "1 Beijing\n", "b": "Red Star 1\n"},
        "weather": {"a": weather + "\n", "b": "short\n"},
    }
    for folder, named in files.items():
        (tmp_path / folder).mkdir()
        for name, text in named.items():
            (tmp_path / folder / name).write_text(text, encoding="utf-8", newline="")
    got = file_jobs_from_folders(spark, *(str(tmp_path / f) for f in files), out_dir=str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [
        ("factory_address_job", "Red Star", "Beijing"), ("global_sort_job", "1", "1"), ("global_sort_job", "2", "3"), ("global_sort_job", "3", "3"),
        ("grandparent_job", "Tom", "Mary"), ("max_temperature_job", "1950", "22"),
        ("word_count_job", "x", "2"), ("word_count_job", "x z", "1"), ("word_count_job", "y", "1"),
    ]


def test_file_jobs_open_every_text_file_once(spark, tmp_path, monkeypatch):
    """The jobs read their lines several times, but not from the text files."""
    from sluice.plans import folder_jobs

    read = []
    for job in ("count_words", "sort_numbers", "find_grandparents", "join_registry", "yearly_maxima"):
        plain = getattr(folder_jobs, job)
        monkeypatch.setattr(folder_jobs, job, lambda lines, out, plain=plain: read.append(lines.inputFiles()) or plain(lines, out))
    (tmp_path / "in").mkdir()
    for n in range(3):
        (tmp_path / "in" / f"{n}.txt").write_text(f"{n} x\n")
    file_jobs_from_folders(spark, *[str(tmp_path / "in")] * 5, out_dir=str(tmp_path / "out"))
    assert len(read) == 5 and all(files and not any(f.endswith(".txt") for f in files) for files in read)


def test_forecast_sets_malformed_day_values_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "s").write_text("\n".join(["2,5", "10,7", "2,9", "1,-4", "3,NaN", "4,", "x"]))
    (row,) = gas_forecast_from_text_job(spark, str(tmp_path / "in"), str(tmp_path / "bad")).collect()
    assert (row.actual, row.forecast) == (7.0, None)
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == ["3,NaN", "4,", "x"]
    with pytest.raises(Exception, match="not a day,value line"):
        gas_forecast_from_text_job(spark, str(tmp_path / "in"), str(tmp_path / "bad"), strict=True).collect()


def test_evaluation_loads_the_model_trained_on_the_same_samples(spark, sf001, monkeypatch):
    from sluice.plans import danger_jobs

    danger_jobs.train_danger_classifier(spark, sf001)
    monkeypatch.setattr(danger_jobs, "_train_and_save", lambda *a: pytest.fail("trained again"))
    assert danger_jobs.evaluate_danger_classifier(spark, sf001).first()["auc"] >= 0.8
    assert danger_jobs.classifier_coefficients(spark, sf001).count() > 0
    assert danger_jobs.score_unlabelled_samples(spark, sf001).where("score between 0 and 1").count() > 0
