"""Write-then-read round trips of the line sinks and delimited readers."""

import pytest
from pyspark.sql import functions as F

from sluice.sources.records import drop_headers, read_delimited, read_fixed_width, read_series, read_text_folder, valid_readings
from sluice.sources.sinks import read_lines, write_delimited, write_key_values, write_lines


def test_key_value_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a b", 1), (" lead", 2), ("", 3), ('q"uote', 4)], "k string, v long").repartition(3)
    out = str(tmp_path / "kv")
    write_key_values(df, out, "k", "v", header="key value")
    back = read_lines(spark, out, header=True).select(
        F.regexp_extract("value", r"^(.*)\t", 1).alias("k"), F.substring_index("value", "\t", -1).cast("long").alias("v")
    )
    assert sorted(back.collect()) == sorted(df.collect())
    raw = [r[0] for r in spark.read.text(out).collect()]
    assert raw.count("key value") == len(list((tmp_path / "kv").glob("part-*")))


def test_write_replaces_folder(spark, tmp_path):
    out = str(tmp_path / "o")
    write_lines(spark.createDataFrame([("x",)], "v string"), F.col("v"), out)
    write_lines(spark.createDataFrame([("y",)], "v string"), F.col("v"), out)
    assert [r[0] for r in read_lines(spark, out).collect()] == ["y"]


def test_delimited_round_trip_both_modes(spark, tmp_path):
    good = spark.createDataFrame([(1, 16), (2, 17)], "day int, concentration int")
    out = str(tmp_path / "d")
    write_delimited(good, out, sep=",", header=False)
    with open(tmp_path / "d" / "bad.csv", "w") as fh:
        fh.write("3,x\n")
    dropped = read_delimited(spark, out, "day int, concentration int", on_error="drop")
    assert sorted(tuple(r) for r in dropped.collect()) == [(1, 16), (2, 17)]
    with pytest.raises(Exception):
        read_delimited(spark, out, "day int, concentration int", on_error="fail").collect()


def test_text_folder_and_headers(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a").write_text("child parent\nTom Lucy\n")
    (tmp_path / "t" / "b").write_text("child parent\nLucy Mary")
    lines = read_text_folder(spark, str(tmp_path / "t"))
    assert lines.count() == 4
    kept = drop_headers(lines, first_field="child")
    assert sorted(r["value"] for r in kept.collect()) == ["Lucy Mary", "Tom Lucy"]


def test_fixed_width_and_validity(spark):
    df = spark.createDataFrame([("abcdefgh",)], "line string")
    assert read_fixed_width(df, {"x": (1, 3), "y": (6, 10)}).collect()[0].asDict() == {"x": "bc", "y": "gh"}
    r = spark.createDataFrame([(22, "1"), (9999, "1"), (-9999, "5"), (5, "2")], "t int, q string")
    assert sorted(x["t"] for x in valid_readings(r, "t", "q").collect()) == [-9999, 22]


def test_series_files(spark, tmp_path):
    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "GS-1").write_text("1.5\n2.0\n  3e0\t4")
    (tmp_path / "s" / "GS-2").write_text("7")
    got = sorted(tuple(r) for r in read_series(spark, str(tmp_path / "s")).collect())
    assert got == [("GS-1", 0, 1.5), ("GS-1", 1, 2.0), ("GS-1", 2, 3.0), ("GS-1", 3, 4.0), ("GS-2", 0, 7.0)]
