"""Spelling variants of a corpus vocabulary, found with an FM-index.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Such an edit leaves the first or the second half of a word as
it is.  The half that is intact is matched exactly and the search goes on
across the other half, allowing one error.

The vocabulary is indexed in both directions: words as they are for errors in
the second half, reversed words for errors in the first.  An index holds a
delimited vocabulary and keeps, for the text read so far, an interval of suffix
ranks.  Reading one more letter narrows the interval by two rank lookups.

Near words share their first or their last letters, which spreads the words over
shards.  Letters that very many words begin or end with are indexed in several
blocks, so neither an index nor its task grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sluice.llm.columns import chunks, id_and_text
from sluice.session import fresh_path

#: Letters of a word, as a character class.
WORD_LETTERS = "A-Za-zÀ-ÿ"
BLOCK_WORDS = 50_000
_QUERIES = 10_000  # searched side by side


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: maximal runs of letters in all texts, with A to Z lowered, and how often they occur.

    Null and empty texts have no words.  Words are counted in each task before they are shuffled.
    """
    run = re.compile(f"[{WORD_LETTERS}]{{{min_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(run.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    texts = id_and_text(docs, text_col, text_col).select("text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class VocabularyIndex:
    """An FM-index of distinct words, searched from a word's first letter to its last.

    The indexed text is the reversed words between delimiters, since each step of
    a search puts a letter in front.  The suffixes that start with a delimiter
    rank first, in the order of the reversed words, so the rank of a full match
    names its word.
    """

    def __init__(self, words: list[str]):
        backwards = sorted(w[::-1] for w in words)
        self.words = [w[::-1] for w in backwards]
        text = np.frombuffer(("\0" + "\0".join(backwards) + "\0").encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)  # code 0 is the delimiter
        before = codes[self._suffix_order(codes) - 1]
        n, size = len(codes), len(self.letters)
        self.first = np.searchsorted(np.sort(codes), np.arange(size))
        self.row = n // 64 + 1
        marks = np.zeros((size, self.row * 64), bool)
        marks[before, np.arange(n)] = True
        self.marks = np.packbits(marks, axis=1, bitorder="little").view(np.uint64)
        sums = np.cumsum(np.bitwise_count(self.marks), axis=1, dtype=np.int64)
        self.sums = np.concatenate([np.zeros((size, 1), np.int64), sums[:, :-1]], axis=1).ravel()
        self.marks = self.marks.ravel()

    @staticmethod
    def _suffix_order(codes: np.ndarray) -> np.ndarray:
        """Suffixes in order: by as many letters as fit a number, then by twice as many each time."""
        n, bits = len(codes), int(codes.max()).bit_length() + 1
        width = 62 // bits
        padded = np.concatenate([codes + 1, np.zeros(width, np.int64)])
        key = np.zeros(n, np.int64)
        for i in range(width):
            key = key << bits | padded[i : i + n]
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            if rank[order[-1]] == n - 1:
                return order
            key = rank * (n + 1) + np.concatenate([rank[width:] + 1, np.zeros(min(width, n), np.int64)])[:n]
            width *= 2

    def _rank(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        at = code * self.row + (end >> 6)
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.first[code] + self.sums[at] + np.bitwise_count(self.marks[at] & below)

    def _step(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty for letters that no word has."""
        known = np.maximum(code, 0)
        low, high = self._rank(known, low), self._rank(known, high)
        return low, np.where(code < 0, low, high)

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``queries`` and ``self.words`` of all pairs one edit apart that share the query's first half."""
        lengths = np.array([len(q) for q in queries])
        width = int(lengths.max()) + 1
        points = np.frombuffer("".join(q.ljust(width, "\0") for q in queries).encode("utf-32-le"), np.uint32)
        codes = np.searchsorted(self.letters, points)
        codes[self.letters[np.minimum(codes, len(self.letters) - 1)] != points] = -1
        codes = codes.reshape(-1, width)
        query = np.arange(len(queries))
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.words) + 1)
        letters = np.arange(1, len(self.letters))
        # One state for each error made so far: its query, interval, and the next position in the query.
        wrong = [np.zeros((0,), np.int64)] * 4
        for at in range(width):
            if len(query):
                now = codes[query, at]
                may = at >= lengths[query] // 2  # past the intact half
                q, lo, hi, c = query[may], low[may], high[may], now[may]
                tried = np.tile(letters, len(q))
                each = np.repeat(np.arange(len(q)), len(letters))
                lo_c, hi_c = self._step(tried, lo[each], hi[each])
                hit = (hi_c > lo_c) & (tried != c[each])
                each, lo_c, hi_c = each[hit], lo_c[hit], hi_c[hit]
                inside = at < lengths[q]
                swap = inside[each]
                # A letter deleted from a run of equal ones is taken to be the last.
                gone = inside & (c != codes[q, np.minimum(at + 1, width - 1)]) | inside & (c < 0)
                wrong = [
                    np.concatenate(parts)
                    for parts in (
                        (wrong[0], q[each], q[each][swap], q[gone]),
                        (wrong[1], lo_c, lo_c[swap], lo[gone]),
                        (wrong[2], hi_c, hi_c[swap], hi[gone]),
                        (wrong[3], np.full(len(each), at), np.full(int(swap.sum()), at + 1), np.full(int(gone.sum()), at + 1)),
                    )
                ]
                low, high = self._step(now, low, high)
                on = (high > low) & (at < lengths[query])
                query, low, high = query[on], low[on], high[on]
            due = wrong[3] == at
            q, lo, hi, to = (x[due] for x in wrong)
            lo, hi = self._step(codes[q, at], lo, hi)
            alive = hi > lo
            ended = at == lengths[q]
            # A state that has read the closing delimiter is a result and rests at its end.
            to = np.where(ended, width, at + 1)
            wrong = [np.concatenate([x[~due], y[alive]]) for x, y in zip(wrong, (q, lo, hi, to))]
        return wrong[0], wrong[1] - 1  # the end of the text ranks before all words


def _near_pairs(counts: DataFrame, anchor: int, block_words: int) -> DataFrame:
    """``(word, near, near_n)`` for every ordered pair of near words."""
    ends = F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", 1, anchor).alias("end")),
        F.struct(F.lit(True).alias("backwards"), F.reverse(F.substring("word", -anchor, anchor)).alias("end")),
    )
    sided = counts.select("word", "n", F.inline(ends))
    # At most two rows for every ``block_words`` words of the vocabulary.
    full = sided.groupBy("backwards", "end").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks")).where("blocks > 1")
    sided = sided.join(F.broadcast(full), ["backwards", "end"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    shards = ceil(counts.count() / block_words)
    shard = F.pmod(F.xxhash64("end", "block"), F.lit(shards)).alias("shard")
    held = sided.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int")).select("backwards", shard, F.lit(False).alias("asks"), "word", "n")
    asks = sided.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "backwards", shard, F.lit(True).alias("asks"), "word", F.lit(0).cast("long").alias("n")
    )
    rows = held.unionByName(asks.distinct()).repartition("backwards", "shard").sortWithinPartitions("backwards", "shard", "asks")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, words, index = None, {}, None
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERIES):
                part = batch.slice(start, _QUERIES).to_pandas()
                for (backwards, shard_, asking), group in part.groupby(["backwards", "shard", "asks"], sort=True):
                    if place != (backwards, shard_):
                        place, words, index = (backwards, shard_), {}, None
                    turn = -1 if backwards else 1
                    group_words = [w[::turn] for w in group["word"]]
                    if not asking:
                        words.update(zip(group_words, group["n"]))
                        continue
                    if not words:
                        continue
                    if index is None:
                        index = VocabularyIndex(list(words))
                    found = []
                    for q, w in zip(*(x.tolist() for x in index.near(group_words))):
                        query, near = group_words[q][::turn], index.words[w][::turn]
                        # What the intact first half finds as well is left to it.
                        if not (backwards and near.startswith(query[: len(query) // 2])):
                            found.append((query, near, int(words[index.words[w]])))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["word", "near", "near_n"])

    return rows.mapInArrow(search, "word string, near string, near_n long")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of the texts.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them (the
    first in code-point order of equally frequent ones) if it occurs at least
    ``ratio`` times as often as the word, else null.  ``root`` is where the forms
    lead to in the end, the word itself if it has none.  Words have at least
    ``min_length`` letters and ``min_count`` occurrences.  Repeated rows count
    each time, null and empty texts have no words.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be at least 2")
    spark = docs.sparkSession
    path = fresh_path(spark, "vocabulary")
    word_counts(docs, text_col, min_length, min_count).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    most = counts.agg(F.max("n")).first()[0]
    if most is None:
        return counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"), F.col("word").alias("root"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = _near_pairs(counts, min(3, min_length // 2), block_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    # Every form is at least ``ratio`` times as frequent, which bounds the steps to a root; each pass doubles them.
    steps = log10(most / min_count) / log10(ratio) if most > min_count else 0
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
