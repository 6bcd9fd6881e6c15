"""Stored fingerprints alone must give the likeness of two documents."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from sluice.llm import paragraph_sketch as sketches
from tests.llm.conftest import ODD


def pieces(text):
    lines = [p for x in text.split("\n") for p in (re.split(r"(?<=[.!?;|])\s+|(?<=[。！？])", x) if len(x) > 200 else [x])]
    return {x for x in lines if x.strip()}


def share(a, b):
    a, b = pieces(a), pieces(b)
    return len(a & b) / len(a | b) if a | b else 1


def test_two_stored_fingerprints_give_the_likeness(spark):
    numbers = lambda *r: "\n".join(map(str, range(*r)))
    texts = [t or "" for _, t in ODD] + [numbers(300), numbers(100, 420), numbers(7), numbers(3, 9), numbers(40), " ".join(f"Sentence {i} is here." for i in range(50))]
    stored = sketches.with_fingerprints(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), "found", F.array("text"))
    prints = {r["i"]: r["print"] for r in stored.select("i", sketches.written(F.col("found")[0]).alias("print")).collect()}
    pairs = spark.createDataFrame([(i, j, prints[i], prints[j]) for i in prints for j in prints], "i int, j int, a string, b string").repartition(8)
    read = pairs.select("i", "j", *(sketches.read_fingerprint(F.col(c)).alias(c) for c in "ab"))
    found = sketches.with_likeness(read, "near", F.col("a"), F.array("b")).select("i", "j", F.col("near")[0].alias("near")).collect()
    assert len(found) == len(texts) ** 2
    for r in found:
        assert r["near"] == pytest.approx(share(texts[r["i"]], texts[r["j"]])), (r["i"], r["j"])


def test_documents_are_compared_with_their_edit_and_the_next(spark, tmp_path):
    texts = {3: "One line.\nAnother line.\nA third one.\nThe last.", 2: "Something else.\nAnother line.", 1: None, 0: "é漢\n" * 3}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in sketches.document_fingerprints(spark, str(tmp_path)).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        own, after = text or "", texts[i - 1 if i else 3] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i]["near_edited"] == pytest.approx(share(own, edited)) and found[i]["near_next"] == pytest.approx(share(own, after))
