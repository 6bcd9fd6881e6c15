"""Each operator against a brute-force version, on small rows and on odd ones."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import packing, paragraph_sketch, private_data, quality_lines, sentence_pieces, sharding, simhash, suffix_repeats
from sluice.llm import license_scan, secret_forest
from sluice.llm.components import components
from tests.llm.conftest import PROSE

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def test_quality_measures_equal_a_direct_count(docs_of, odd_rows):
    found = quality_lines.judge_documents(docs_of(odd_rows)).select("text", "quality.*").collect()
    assert len(found) == len(odd_rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_lines_of_unusual_breaks_are_counted(docs_of):
    """A next-line character is a word here, so such a line is not blank."""
    texts = ["\x85\n\x85", "a\u2028\na\u2028\n\n", " \n \n", "x # $\ny <|>\nx # $"]
    found = {r["text"]: r["quality"] for r in quality_lines.judge_documents(docs_of(list(enumerate(texts)))).collect()}
    assert [found[t]["n_dup_lines"] for t in texts] == [1, 1, 0, 1]
    assert [found[t]["n_symbols"] for t in texts] == [0, 0, 0, 7]


def test_quality_rules_keep_prose_and_reject_noise(docs_of):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    prose = "\n".join("The " + " ".join(word() for _ in range(11)) + "." for _ in range(8))
    menu = "\n".join(f"Home {i} | News {i} | Shop {i} | Contact {i} | About {i}" for i in range(12))
    noise = " ".join(f"word{i}### other{i}$$$" for i in range(60)) + "."
    found = {r["doc_id"]: r["quality"] for r in quality_lines.judge_documents(docs_of([(1, prose), (2, menu), (3, noise), (4, prose + "\nWE USE COOKIES HERE")])).collect()}
    assert [found[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, True]
    assert found[1]["clean_text"] == found[4]["clean_text"] == prose


def test_repeats_equal_brute_force(docs_of, odd_rows):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abc dé") for _ in range(n))
    shared = [text(230), text(420)]
    rows = odd_rows[:5] + [(10 + i, text(rng.randint(0, 200)) + shared[i % 2][i : 240 + 9 * i] + text(90)) for i in range(12)]
    data = [(t or "").encode() for _, t in rows]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if count[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[len(d), int(gone.sum()), bytes(b for b, g in zip(d, gone) if not g)] += 1
    found = suffix_repeats.remove_repeats(docs_of(rows)).collect()
    assert Counter((r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found) == want


def test_packing_returns_every_id_once(docs_of, odd_rows):
    from tokenizers import Tokenizer

    rows = [(i, t) for i, (_, t) in enumerate(odd_rows)]
    pieces = packing.pack_documents(docs_of(rows), BYTES, window=64, open_windows=3).collect()
    sequences = Counter()
    for r in pieces:
        sequences[r["sequence_id"]] += r["length"]
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())
    tokenizer = Tokenizer.from_file(BYTES)
    for i, text in rows:
        mine = sorted((r["start"], bytes(r["ids"])) for r in pieces if r["doc_id"] == i)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(x for _, x in mine), "<u4").tolist() == ids


def test_pieces_equal_the_library(docs_of, odd_rows):
    encoder = sentence_pieces.PieceEncoder(open(PIECES, "rb").read())
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabeit  \n\t.,▁é漢😀\x00<>") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for t in texts + [t or "" for _, t in odd_rows]:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == encoder.library.encode(t, add_bos=True, add_eos=True)
    encoded = sentence_pieces.encode_documents(docs_of(odd_rows), PIECES)
    back = sentence_pieces.decode_documents(encoded, PIECES).collect()
    assert Counter(r["text"] for r in back) == Counter(t or "" for _, t in odd_rows)


def test_near_fingerprints_share_a_key():
    rng = np.random.default_rng(6)
    a = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    keys = [[set() for _ in a] for _ in range(2)]
    for side, fps in zip(keys, (a, b)):
        for key, owner in zip(*(x.tolist() for x in simhash._keys(fps))):
            side[owner].add(key)
    assert all(x & y for x, y in zip(*keys))


def test_near_duplicates_form_groups(docs_of, odd_rows):
    found = simhash.near_duplicates(docs_of(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        alike = [s["id"] for s in found if bin((r["fp"] ^ s["fp"]) & (2**64 - 1)).count("1") <= 4 and s["id"] is not None]
        assert r["component_id"] is None or r["component_id"] <= min(alike)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_private_data_by_form_and_by_context(docs_of, odd_rows):
    # Invented people, numbers and badge codes.
    taught = [(20 + i, f"Call home at +1 (555) 010-{1000 + i} after work. Mail me{i}@mail.example") for i in range(5)]
    rows = odd_rows + taught + [(40, "Call home at 555-0199-77 today."), (41, "Version 12345-678 is out.")]
    found = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in private_data.find_private_data(docs_of(rows)).collect()}
    assert found[40] == [("phone", 13, 24)] and found[41] == []
    masked = private_data.mask_private_data(docs_of(rows))
    assert masked.count() == len(rows)
    assert masked.where("doc_id = 22").first()["text"] == "Call home at [phone] after work. Mail [email]"


def test_shards_fit_their_limit(docs_of, odd_rows):
    rows = odd_rows + [(100 + i, "y" * 100) for i in range(200)]
    found = sharding.assign_shards(docs_of(rows), limit=1500).collect()
    assert len(found) == len(rows)
    sizes, members = Counter(), {}
    for r in found:
        sizes[r["shard"]] += r["bytes"]
        members.setdefault(r["shard"], []).append(r["id"])
        assert len(r["shard"]) == r["depth"]
    assert all(sizes[r["shard"]] == r["shard_bytes"] for r in found)
    assert all(sizes[s] <= 1500 or len(m) == 1 for s, m in members.items())


def test_shards_are_written_with_their_directory(spark, tmp_path):
    # One id and the missing id hold more than a shard can take.
    rows = [(7, "a" * 100, "x")] * 40 + [(None, "b" * 100, "y")] * 40 + [(i, "c" * 50, None) for i in range(100, 140)] + [(1, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, limit=1000)
    written = spark.read.parquet(path).collect()
    assert Counter((r["doc_id"], r["text"], r["shard"]) for r in written) == Counter(rows)
    sizes = Counter()
    for r in written:
        sizes[r["shard_"][1:]] += len(r["text"] or "")
    assert max(sizes.values()) <= 1000
    entries = {r["shard"]: r for r in spark.read.parquet(f"{path}/_directory").collect()}
    assert {s: r["shard_bytes"] for s, r in entries.items()} == dict(sizes)
    assert sum(r["n_rows"] for r in entries.values()) == len(rows)
    assert not any(a != b and a.startswith(b) for a in entries for b in entries)


def test_every_row_meets_the_next_one(docs_of, odd_rows):
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows)] + [(50, "a"), (49, "b")]
    pairs = paragraph_sketch.with_next(docs_of(rows), partitions=3).collect()
    ordered = sorted(rows, key=lambda r: -r[0])
    after = {i: ordered[(k + 1) % len(ordered)][1] or "" for k, (i, _) in enumerate(ordered)}
    assert {r["id"]: r["next"] for r in pairs} == after


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.txt", "text"),
             ("a/b/c/y.txt", None), ("z.txt", "text"), (None, "text"), ("a/b/own.txt", "Licensed under CC BY-NC 4.0.\ntext")]
    found = {r["path"]: (r["license"], r["license_from"]) for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.txt"] == ("MIT", "a") and found["a/b/c/y.txt"] == ("Apache-2.0", "a/b")
    assert found["a/b/own.txt"] == ("CC-BY-NC-4.0", "own") and found["z.txt"] == found[None] == (None, None)


def test_forest_tells_unseen_secrets_from_words(spark):
    rng = random.Random(7)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # invented credentials
    word = lambda: "".join(rng.choice(["the", "and", "ing", "tion"]) for _ in range(7))
    rows = [(i, f'my token = "{secret()}" here and {word()} there', "src") for i in range(80)] + [(None, None, None), (90, "", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_forest.candidates(docs, ["the", "and", "ing", "tion"])
    label = secret_forest.F.col("candidate").rlike("^[0-9a-f]{40}$").cast("int")
    model = secret_forest.train(found.where("id < 40").withColumn("label", label), trees=5)
    held_out = secret_forest.classify(found.where("id >= 40").withColumn("truth", label), model).collect()
    assert len(held_out) == 80 and all(r["is_secret"] == bool(r["truth"]) for r in held_out)


def test_rows_that_share_an_id_are_told_apart(docs_of):
    # Invented texts and addresses.
    other = "\n".join(f"Quite another story, the {i}th of {i * i} that nobody here has told before." for i in range(9))
    rows = [(1, PROSE), (1, PROSE), (None, PROSE), (2, PROSE), (2, other), (None, other), (None, "alone with no id at all"), (3, None)]
    kept = simhash.keep_one_per_group(docs_of(rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, PROSE), (2, other), (None, "alone with no id at all"), (3, None)])
    rows = [(1, "Write to ann@mail.example now"), (1, "Nothing to hide in this line"), (1, None), (None, "bob@mail.example"), (None, "plain")]
    masked = private_data.mask_private_data(docs_of(rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in masked) == Counter([(1, "Write to [email] now"), *rows[1:3], (None, "[email]"), rows[4]])


def test_copies_do_not_unteach_a_context(docs_of):
    # Invented numbers.
    line = "Call home at +1 (555) 010-{} after work."
    rows = [(i, line.format(1000 + i % 5)) for i in range(30)]  # whole texts again and again
    rows += [(100 + i, f"Day {i} is over. " + line.format(1000)) for i in range(30)]  # one line in many texts
    found = private_data.find_private_data(docs_of([*rows, (40, "Call home at 555-0199-77 today.")]))
    assert [tuple(s) for s in found.where("id = 40").first()["spans"]] == [("phone", 13, 24)]


def test_a_stuttering_line_goes_from_a_long_text_too(docs_of):
    prose = "\n".join(f"Line{i} tells{i} of{i} river{i} and{i} its{i} boats{i}." for i in range(60))
    quality = quality_lines.judge_documents(docs_of([(1, prose + "\nIt was very very very very very long.")])).first()["quality"]
    assert quality["n_repeat_words"] == 5 and quality["clean_text"] == prose


def test_unabridged_licenses_are_recognised(spark):
    texts = {p.stem: p.read_text("utf-8") for p in (license_scan.Path(license_scan.__file__).parent / "licenses").glob("*.txt")}
    # Invented holders and code.
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Ann Example\n\n" + text) for name, text in texts.items()] + [(f"{name}/code.c", "int x;") for name in texts]
    header = "\n".join("# " + line for line in dict(license_scan.HEADERS)["Apache-2.0"].split(". "))
    granted = "// Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
    files += [("src/a.py", header + "\nimport os\nprint(os.name)"), ("src/b.c", granted + "\nint y;"), ("src/c.c", "// SPDX-License-Identifier: GPL-2.0-only\nint z;")]
    found = {r["path"]: r["license"] for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(texts) > 10 and all(found[f"{name}/{f}"] == name for name in texts for f in ("LICENSE", "code.c"))
    assert [found[f"src/{f}"] for f in ("a.py", "b.c", "c.c")] == ["Apache-2.0", "MIT", "GPL-2.0"]


def test_secrets_are_found_in_code_and_settings(spark):
    # Invented credentials.
    long = "9f" * 20
    texts = [f"api_key={long}", f'{{"user": "ann", "token":"{long}"}}', f"password: '{long}'", 'password="hunter2!"', "see https://host.example/a/long/path/of/words"]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["id"]: (r["candidate"], r["quoted"], r["cue"], r["assigned"]) for r in secret_forest.candidates(docs, []).collect()}
    assert found[0] == (long, 0, 1, 1) and found[1] == found[2] == (long, 1, 1, 1) and found[3] == ("hunter2!", 1, 1, 1)
    assert found[4] == ("//host.example/a/long/path/of/words", 0, 0, 0)


def test_license_cosines_equal_a_direct_computation(spark):
    mit = dict(license_scan.templates())["MIT"]
    texts = {
        "a/x.py": "# Released under the MIT License.\n\nx = 1", "a/y.py": "# Licensed under the Apache License, maybe.", "b/LICENSE": mit,
        "b/z.py": "# Copyright holders of boats and harbours speak here.", "c.py": "no word of it", "d.py": None, "e.py": "# Released under the MIT License.\n\ny = 2",
    }
    files = spark.createDataFrame(list(texts.items()), "path string, text string")
    notices = {}
    for r in license_scan._notices(files, "path", "text").collect():
        notices.setdefault(r["path"], []).append(r["notice"])
    split = lambda t: Counter(re.findall(r"[^\W_][\w.\-]*[^\W_]|[^\W_]", t.lower()))
    known = [(name, split(text)) for name, text in license_scan.templates()]
    distinct = {n: split(n) for of in notices.values() for n in of}
    vectors = [v for _, v in known] + list(distinct.values())
    held = Counter(t for v in vectors for t in v)
    weigh = lambda v: {t: n * (np.log((len(vectors) + 1) / held[t]) + 0.1) for t, n in v.items()}
    length = lambda v: sum(x * x for x in v.values()) ** 0.5

    def cosine(a, b):
        a, b = weigh(a), weigh(b)
        return sum(a[t] * b.get(t, 0) for t in a) / length(a) / length(b)

    want = {path: max((cosine(distinct[n], v), name) for n in of for name, v in known) for path, of in notices.items()}
    found = {r["path"]: (r["cosine"], r["license"]) for r in license_scan.own_licenses(files).collect()}
    assert found.keys() == {p for p, (c, _) in want.items() if c >= license_scan.MIN_COSINE} and len(found) >= 3
    assert all(found[p] == (pytest.approx(want[p][0]), want[p][1]) for p in found)


def test_license_scan_of_no_files(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).collect() == []


def test_terms_of_a_notice_are_counted_without_a_shuffle(spark, monkeypatch):
    """What goes with every term of every notice is short, and only notices are dealt out to count them."""
    from pyspark.sql import DataFrameWriter

    plans, write = {}, DataFrameWriter.parquet

    def kept(self, path, *args, **kwargs):
        plans[os.path.basename(path)] = self._df
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", kept)
    files = spark.createDataFrame([("a/x.py", "# Released under the MIT License.")], "path string, text string")
    assert license_scan.own_licenses(files).first()["license"] == "MIT"
    assert len(plans["notices"].first()["key"]) == 16
    plan = plans["terms"]._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and not re.search(r"hashpartitioning\(key#\d+, term", plan)


def test_blocks_are_counted_where_they_are_dealt_by_gram(docs_of):
    """No shuffle of the grams alone, before that of the blocks."""
    plan = suffix_repeats.remove_repeats(docs_of([(1, "a" * 300), (2, "b" * 300)]))._jdf.queryExecution().toString()
    assert "start:bigint" in plan and "ReadSchema: struct<gram:bigint>" not in plan
