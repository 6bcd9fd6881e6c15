"""Spelling variants, centroid clusters and the shingle join against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import centroid_clusters, shingle_join, spelling_variants


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def variants_by_comparing_all(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        found[word] = [n, len(near), form, counts.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return {w: tuple(r) for w, r in found.items()}


@pytest.mark.parametrize("block_words", [50_000, 7])
def test_variants_equal_comparing_all_words(docs_of, odd_rows, block_words):
    rng = random.Random(3)
    texts = [t for _, t in odd_rows]
    if odd_rows:
        words = ["".join(rng.choice("abcé") for _ in range(rng.randint(6, 9))) for _ in range(80)]
        # Made up: one word spelt ever more rarely in ever odder ways.
        texts += ["Harbours " * 900, "harbourz " * 60 + "harboxrz " * 5 + "harboxrİz harboxrzz× " * 2, " ".join(words * 2), " ".join(rng.choices(words, k=900))]
    found = spelling_variants.spelling_variants(docs_of(list(enumerate(texts))), block_words=block_words).collect()
    want = variants_by_comparing_all(texts)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == want
    assert len(found) == len(want)
    if odd_rows:
        assert want["harboxrz"][2:] == ("harbourz", 60, "harbours")


@pytest.mark.parametrize("size, largest", [(1, 9), (8, 3), (64, 20), (64, 1 << 26)])
def test_progressive_search_finds_the_nearest_centroid(size, largest):
    rng = np.random.default_rng(size)
    rows, centroids = rng.integers(-largest, largest, (200, size)), rng.integers(-largest, largest, (9, size))
    centroids = np.concatenate([centroids, rows[:3], rows[:2]])  # ties
    all_ = ((rows.astype(object)[:, None] - centroids.astype(object)[None]) ** 2).sum(axis=2)
    best, distance = centroid_clusters.nearest(rows, centroids)
    assert (best == all_.argmin(axis=1)).all() and (distance == all_.min(axis=1)).all()


def clusters_directly(vectors, k, rounds):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centroids


@pytest.mark.parametrize("count", [0, 3, 90])
def test_clusters_equal_a_direct_computation(spark, count):
    rng = random.Random(count)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(count)]
    vectors += vectors[:2] + [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 0.0, 0.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    table = spark.createDataFrame([(i, v, i, "x") for i, v in vectors], "vec_id long, embedding array<double>, cluster long, id string")
    assigned, centers = centroid_clusters.cluster_vectors(table, size=4, clusters=6)
    want, centroids = clusters_directly(vectors, 6, 3)
    assert Counter(map(tuple, assigned.collect())) == want
    inertia = Counter()
    for (_, n, distance), times in want.items():
        inertia[n] += distance * times
    found = centers.collect()
    assert {r["cluster"]: (r["centroid"], r["inertia"]) for r in found} == {n: (centroids[n], inertia[n]) for n in {n for _, n, _ in want}}


def groups_by_comparing_all(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if width else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, (i, _) in zip(group, rows):
        ids.setdefault(g, []).append(i)
    smallest = {g: min((i for i in members if i is not None), default=None) for g, members in ids.items()}
    return Counter((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block_rows", [20_000, 5])
def test_shingle_groups_equal_comparing_all_texts(docs_of, odd_rows, monkeypatch, block_rows):
    monkeypatch.setattr(shingle_join, "_BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = list(odd_rows)
    if rows:
        bases = [[word() for _ in range(rng.randint(30, 90))] for _ in range(4)]
        shared = [word() for _ in range(60)]  # a passage of many texts that are otherwise different
        for n in range(90):
            words = list(bases[n % 4]) if n % 3 else shared + [word() for _ in range(rng.randint(5, 40))]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
            rows.append((100 + n, " ".join(words[: rng.randint(25, 200)]).title()))
    found = shingle_join.shingle_groups(docs_of(rows)).collect()
    assert Counter(map(tuple, found)) == groups_by_comparing_all(rows)
