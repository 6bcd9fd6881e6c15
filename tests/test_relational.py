"""Tokenising, word counts, global numbering, joins and line parsers."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators.numbering import number_rows, running_total
from sluice.operators.relational import top_n, tokenize, two_hop, word_count
from sluice.sources.records import parse_edges, parse_numbers, parse_weather, route_records

# Made-up lines for the test: tabs, double spaces, a non-breaking space, CJK,
# quotes, CR, blanks and NULL.
ODD_LINES = [
    "hello world hello",
    "hello\thadoop hadoop,  word",
    "  count mapreduce\r",
    "a b \"quoted\" 字 字",
    "",
    "   ",
    None,
    "\f form\nfeed",
]


def brute_tokens(line):
    return [] if line is None else [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def test_word_count_matches_brute_force(spark):
    df = spark.createDataFrame([(v,) for v in ODD_LINES], "value string")
    got = {r["word"]: r["count"] for r in word_count(df, "value").collect()}
    want = collections.Counter(t for line in ODD_LINES for t in brute_tokens(line))
    assert got == dict(want)
    assert "a b" in got and got["hello"] == 3


def test_reference_word_count_example(spark):
    lines = ["hello hadoop", "hello hadoop, word count", "hello mapreduce on mapreduce", "hello by hadoop, word count hadoop"]
    got = {r["word"]: r["count"] for r in word_count(spark.createDataFrame([(v,) for v in lines], "value string"), "value").collect()}
    assert got == {"hello": 4, "hadoop": 2, "hadoop,": 2, "word": 2, "count": 2, "mapreduce": 2, "by": 1, "on": 1}


def test_tokenize_positions(spark):
    df = spark.createDataFrame([(1, " a  b\tc "), (2, None), (3, "")], "line_id long, value string")
    rows = sorted((r["line_id"], r["pos"], r["word"]) for r in tokenize(df, "value", keep=["line_id"], pos="pos").collect())
    assert rows == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c")]


FIXTURE_SORT = [2, 6, 15, 22, 26, 32, 32, 54, 92, 650, 654, 756, 5956, 65223]


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_number_rows_is_a_permutation_in_order(spark, parts):
    import random

    values = FIXTURE_SORT[:]
    random.Random(parts).shuffle(values)
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value int").repartition(4)
    rows = number_rows(df, [F.col("value"), F.col("line_id")], "rank", num_partitions=parts).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 15))
    assert [r["value"] for r in rows] == FIXTURE_SORT


def test_number_rows_spreads_a_hot_value(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("line_id"), F.when(F.col("id") % 3 == 0, 32).otherwise(F.col("id")).alias("value"))
    ranked = number_rows(df, [F.col("value"), F.col("line_id")], "rank", num_partitions=8)
    rows = ranked.collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 3001))
    by_rank = [r["value"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank)


def test_running_total_by_group(spark):
    data = [("g", i, i % 3) for i in range(40)] + [("h", i, 1) for i in range(5)]
    df = spark.createDataFrame(data, "g string, t long, v long")
    out = {(r["g"], r["t"]): r["c"] for r in running_total(df, ["g"], [F.col("t")], "v", "c", num_partitions=6).collect()}
    acc = collections.defaultdict(int)
    for g, t, v in data:
        acc[g] += v
        assert out[(g, t)] == acc[g]


def test_top_n_ties_to_lower_id(spark):
    df = spark.createDataFrame([("s", i, 1.0 if i < 5 else float(i)) for i in range(20)], "sensor string, id long, v double")
    rows = top_n(df, ["sensor"], [F.col("v").desc(), F.col("id")], 10).orderBy("rank").collect()
    assert [r["id"] for r in rows] == [19, 18, 17, 16, 15, 14, 13, 12, 11, 10]


def test_parse_numbers_drop_and_fail(spark):
    vals = ["7", " 12 ", "+7", "-0", "12a", "3.5", "1e3", "0x1F", "NaN", "", "2147483648", "-2147483648"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "line_id long, value string")
    got = [r["parsed"] for r in parse_numbers(df).orderBy("line_id").collect()]
    assert got == [7, 12, 7, 0, None, None, None, None, None, None, None, -2147483648]
    with pytest.raises(Exception):
        parse_numbers(df, mode="fail").collect()


# Made-up child-parent lines for the test.
KIN = ["child parent", "Tom Lucy", "Tom Jack", "Jone Lucy", "Jone Jack", "Lucy Mary", "Lucy Ben", "Jack Alice",
       "Jack Jesse", "Terry Alice", "Terry Jesse", "Philip Terry", "Philip Alma", "Mark Terry", "Mark Alma"]


def test_two_hop_reference_table(spark):
    edges = parse_edges(spark.createDataFrame([(v,) for v in KIN], "value string"))
    got = collections.Counter((r["grandchild"], r["grandparent"]) for r in two_hop(edges).collect())
    want = collections.Counter(
        [(a, b) for a in ("Tom", "Jone") for b in ("Mary", "Ben", "Alice", "Jesse")]
        + [(a, b) for a in ("Philip", "Mark") for b in ("Alice", "Jesse")]
    )
    assert got == want


def test_two_hop_bag_semantics(spark):
    lines = ["x y", "y x", "a b", "a b", "b c d", "nospace"]
    edges = parse_edges(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = collections.Counter((r["grandchild"], r["grandparent"]) for r in two_hop(edges).collect())
    assert got == collections.Counter({("x", "x"): 1, ("y", "y"): 1, ("a", "c d"): 2})


def test_two_hop_splits_hubs(spark):
    rows = [(f"c{i}", "hub") for i in range(300)] + [("hub", f"p{i}") for i in range(200)] + [("c1", "hub"), ("x", "c1"), ("hub", "hub"), (None, "hub"), ("y", None)]
    edges = spark.createDataFrame(rows, "child string, parent string")
    got = two_hop(edges, paths_per_block=1000)
    want = collections.Counter((a, d) for a, b in rows for c, d in rows if b is not None and b == c)
    assert collections.Counter(map(tuple, got.collect())) == want
    # Spark would join and merge so few rows in one task, whatever their keys.
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in plain}
    for key, value in plain.items():
        spark.conf.set(key, value)
    try:
        hub = edges.where("child = 'hub' and parent != 'hub' or parent = 'hub' and child != 'hub'")
        tasks = lambda paths: two_hop(hub, paths_per_block=paths).select(F.spark_partition_id()).distinct().count()
        assert tasks(10**9) == 1 and tasks(1000) > 4
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_route_records(spark):
    lines = ["factoryname addressed", "Beijing Red Star 1", "No 12 Works 12", "12 Some City", "addressID addressname", "lonely"]
    rows = route_records(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    got = sorted((r["kind"], r["id"], r["name"]) for r in rows)
    assert got == sorted([("factory", "1", "Beijing Red Star"), ("factory", "12", "No 12 Works"),
                          ("address", "12", "Some City"), ("factory", "lonely", "")])


def _weather_line(year, temp, quality, station="010010"):
    line = [" "] * 105
    line[4:10] = station
    line[15:19] = year
    line[87:92] = temp
    line[92] = quality
    return "".join(line)


def test_parse_weather(spark):
    lines = [_weather_line("1950", "+0022", "1"), _weather_line("1950", "+9999", "9"), _weather_line("1950", "+0300", "2"),
             _weather_line("1949", "-0011", "5"), _weather_line("1951", "+9999", "1"), "short", _weather_line("1952", "+00x2", "1")]
    parsed = parse_weather(spark.createDataFrame([(v,) for v in lines], "line string")).collect()
    assert [r["malformed"] for r in parsed] == [False] * 5 + [True, True]
    kept = {}
    for r in parsed:
        if r["valid"]:
            kept[r["year"]] = max(kept.get(r["year"], -10**9), r["temperature"])
    assert kept == {"1950": 22, "1949": -11}


def test_number_rows_all_equal_and_negative(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-5, -5, -5, -5, -1, -2147483648])], "line_id long, value int")
    rows = number_rows(df, [F.col("value"), F.col("line_id")], "rank", num_partitions=4).orderBy("rank").collect()
    assert [r["value"] for r in rows] == [-2147483648, -5, -5, -5, -5, -1]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5, 6]


def test_word_count_of_empty_input(spark):
    df = spark.createDataFrame([], "value string")
    assert word_count(df, "value").count() == 0


def test_number_rows_and_running_total_on_empty_input(spark):
    df = spark.createDataFrame([], "line_id long, value int")
    assert number_rows(df, [F.col("value"), F.col("line_id")], "rank").count() == 0
    assert running_total(df, [], [F.col("line_id")], "value", "c").count() == 0
