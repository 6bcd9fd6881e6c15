"""Words and rows that a plain read-back or an inner join would lose."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import cells as C
from sluice.operators.metrics import smoothed_loglik
from sluice.plans import file_jobs, text_jobs


def test_words_keep_unusual_line_breaks(spark, tmp_path):
    words = ["a\u0085b", "c ", " "]
    spark.createDataFrame([(1, "f", " ".join(words))], "line_id long, file_name string, value string").write.parquet(str(tmp_path / "text_lines.parquet"))
    assert {r["word"]: r["count"] for r in text_jobs.word_count_job(spark, str(tmp_path)).collect()} == dict.fromkeys(words, 1)


def test_selection_without_cells_has_zeros(spark):
    cells = spark.sql("select cast('r' as binary) row_key, 'info' family, 'q' qualifier, timestamp_ntz'2025-01-01' ts, cast('v' as binary) value")
    found = {r["selection"]: (r["rows_first"], r["rows_any"]) for r in C.count_rows(cells, {"all": "", "cal": "cal"}).collect()}
    assert found == {"all": (1, 1), "cal": (0, 0)}


@pytest.mark.parametrize("decay", [0.95, 0.999])
def test_smoothing_follows_the_recursion_over_many_blocks(spark, decay):
    n, want, s = 130_000 if decay > 0.99 else 16_000, {}, 0.0
    for k in range(1, n + 1):
        x = -float(k % 97) - (500.0 if k < 3000 else 0.0)
        s = s + (x - s) / k if k <= 20 else decay * s + (1 - decay) * x
        want[k] = s
    x = -(F.col("id") % 97).cast("double") - F.when(F.col("id") < 3000, 500.0).otherwise(0.0)
    rows = smoothed_loglik(spark.range(1, n + 1).withColumn("x", x), [F.col("id")], "x", decay=decay).where("k % 501 = 0").collect()
    assert len(rows) == n // 501
    assert all(r["smoothed"] == pytest.approx(want[r["k"]], rel=1e-9) for r in rows)


def test_heavy_hitters_refuse_a_sketch_too_small_for_the_support():
    with pytest.raises(ValueError, match="tracked"):
        text_jobs.approx_word_heavy_hitters(None, "", support=1e-5, candidates=300_000, tracked=400_000)
