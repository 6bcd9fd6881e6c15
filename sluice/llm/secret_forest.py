"""Tell real secrets from look-alikes with a random forest.

Scanners report every long token, and whatever is assigned to a name like ``password``.  Most are identifiers, long words or samples.
A forest trained on labelled findings looks at a candidate's length, its changes
between kinds of characters, how much of it common words cover, where the file
lies and which words stand beside it.  All steps are column expressions and MLlib.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

MIN_LENGTH = 16
DICTIONARY_SIZE = 300
TRAINING_ROWS = 50_000
FEATURES = ["length", "changes", "digits", "dictionary", "quoted", "cue", "assigned", "sample_path"]

_MARKS = r"\s\"'`=:<>()\[\]{},;"  # between names and values, in prose, code, JSON and settings files
_EDGES = "[.!?*#$%&]+$"
_CUE = r"(?i)(token|secret|passw|pwd|api|auth|key|credential)"
_SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"


def common_words(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_SIZE) -> list[str]:
    """The ``size`` most frequent words of at least three letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower(F.col(f"`{text_col}`")), r"[^\p{L}]+")).alias("word")).where("length(word) > 2")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def candidates(
    docs: DataFrame, dictionary: list[str], id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """``(id, word_index, candidate)`` of every long token and every value of a telling name, with its ``FEATURES``.

    Tokens end at white space, quotes, brackets, ``=`` and ``:``, and ``word_index``
    counts them.  What stands directly before a token says whether it is quoted or
    assigned, and to what.  A null text has none; a null path counts as no sample
    path.  Rows are looked at one by one, so repeated rows repeat their candidates.
    """
    text = F.col(f"`{text_col}`")
    words = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{path_col}`"), F.lit("")).alias("path"),
        F.regexp_extract_all(text, F.lit(f"[^{_MARKS}]+"), F.lit(0)).alias("words"),
        F.regexp_extract_all(text, F.lit(f"([{_MARKS}]*+)[^{_MARKS}]++"), F.lit(1)).alias("gaps"),
    )
    beside = lambda i, k: F.coalesce(F.get("words", i - k), F.lit(""))
    assigned = lambda gap, word: gap.rlike("[:=]") & ~word.startswith("//")  # an address is no value of its scheme

    def look(w: Column, i: Column) -> Column:
        gap = F.get("gaps", i)
        wanted = (F.length(w) >= MIN_LENGTH) | (assigned(gap, w) & beside(i, 1).rlike(_CUE))
        return F.when(wanted, F.struct(i.alias("i"), w.alias("w"), gap.alias("gap"), beside(i, 1).alias("p1"), beside(i, 2).alias("p2")))

    found = words.select("id", "path", F.explode(F.filter(F.transform("words", look), lambda x: x.isNotNull())).alias("c"))
    quoted = F.col("c.gap").rlike("[\"'`]$")
    found = found.select(
        "id", "path", F.col("c.i").alias("word_index"), "c.p1", "c.p2", quoted.alias("quoted"), assigned(F.col("c.gap"), F.col("c.w")).alias("assigned"),
        F.when(quoted, F.col("c.w")).otherwise(F.regexp_replace("c.w", _EDGES, "")).alias("candidate"),
    ).where((F.length("candidate") >= MIN_LENGTH) | (F.col("assigned") & F.col("p1").rlike(_CUE) & (F.col("candidate") != "")))
    share = lambda rest: 1 - F.length(rest) / F.length("candidate")
    covered = "|".join(re.escape(w) for w in sorted(dictionary, key=len, reverse=True)) or "(?!)"
    flag = lambda c: c.cast("double")
    return found.select(
        "id", "word_index", "candidate",
        F.length("candidate").cast("double").alias("length"),
        F.regexp_count("candidate", F.lit(r"\p{Lu}+|\p{Ll}+|\p{N}+|[^\p{L}\p{N}]+")).cast("double").alias("changes"),
        share(F.regexp_replace("candidate", "[0-9]", "")).alias("digits"),
        share(F.regexp_replace(F.lower("candidate"), covered, "")).alias("dictionary"),
        flag(F.col("quoted")).alias("quoted"),
        flag(F.concat_ws(" ", "p2", "p1").rlike(_CUE)).alias("cue"),
        flag(F.col("assigned")).alias("assigned"),
        flag(F.col("path").rlike(_SAMPLE_PATH)).alias("sample_path"),
    )


def train(findings: DataFrame, trees: int = 30, depth: int = 6, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel:
    """Fit on labelled findings: ``FEATURES`` and ``label`` (1 for a secret, null is left out).

    At most ``rows`` of each label are used, those with the smallest hashes of
    candidate and place, so the forest does not depend on the order of the input.
    """
    labelled = findings.where("label is not null")
    parts = [
        labelled.where(F.col("label") == v).orderBy(F.xxhash64("candidate", "id", "word_index")).limit(rows) for v in (0, 1)
    ]
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(parts[0].unionByName(parts[1]))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=17)
    return forest.fit(data.select("features", F.col("label").cast("double").alias("label")))


def classify(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``found`` with ``score``, the forest's share for a secret, and ``is_secret`` (one half or more)."""
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.withColumn("score", score).drop("features", "rawPrediction", "probability", "prediction").withColumn("is_secret", F.col("score") >= 0.5)
