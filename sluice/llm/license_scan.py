"""Find the licence of every file: by its own notice, else by the nearest directory above.

Notices are compared with templates as sparse TF-IDF vectors.  Templates are the
full licence texts in ``licenses``, the standard headers and short forms.  Each
line that speaks of a licence, each block of lines around one and each whole
licence file is a notice of its own, and the closest one counts.  Document
frequencies come from all notices and the templates.  A file without a notice
takes over the licence of the closest directory above it that holds a licence
file.  Directories are joined, not files, so a directory with very many files
costs one row.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from sluice.session import fresh_path

_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Notices as they stand at the top of files; the full texts lie in ``licenses``.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed"
        ' to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF'
        " ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
        " with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("AGPL-3.0", _GNU.format("program", "Affero", "3")),
    ("GPL-2.0", _GNU.format("program", "", "2")),
    ("GPL-3.0", _GNU.format("program", "", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser", "3")),
]
MIN_COSINE = 0.5
_NOTICE = r"(?i)licen[cs]e|copyright|spdx-|redistribution and use|hereby granted|is free software"
_COMMENT = r"^\s*(#|//|--|;|%|\*|/\*)"
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def _terms(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.\-]*[\p{L}\p{N}]|[\p{L}\p{N}]"), F.lit(0))
    return F.filter(words, lambda w: w != "")


def _directory(path: Column) -> Column:
    return F.when(F.contains(path, F.lit("/")), F.regexp_replace(path, "/[^/]*$", "")).otherwise("")


def templates() -> list[tuple[str, str]]:
    """``(license, text)`` of all full texts, headers and SPDX tags."""
    full = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
    names = sorted({name for name, _ in full + HEADERS})
    tags = [(n, f"SPDX-License-Identifier: {n}{end}") for n in names for end in (("", "-only", "-or-later") if "GPL" in n else ("",))]
    return full + HEADERS + tags


def _notices(files: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """``(path, notice)``: the lines and blocks that speak of a licence, and whole licence files."""
    path = F.col(f"`{path_col}`")
    read = files.select(path.alias("path"), F.col(f"`{text_col}`").alias("text")).where(F.col("text").rlike(_NOTICE))
    lines = F.col("lines")
    # Code may follow a comment without a blank line between them.
    turns = lambda x, i: (i > 0) & (x.rlike(_COMMENT) != F.coalesce(F.get(lines, i - 1), F.lit("")).rlike(_COMMENT))
    parted = F.array_join(F.transform(lines, lambda x, i: F.when(turns(x, i), F.concat(F.lit("\n"), x)).otherwise(x)), "\n")
    whole = F.when(F.col("path").rlike(_LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.filter(F.concat(lines, F.split(parted, r"\n\s*\n")), lambda x: x.rlike(_NOTICE))
    return read.withColumn("lines", F.split("text", "\n")).select("path", F.explode(F.array_distinct(F.concat(parts, whole))).alias("notice"))


def own_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(path, license, cosine)`` of the files with a notice that is close enough to a template.

    Texts are read once.  Notices, the term counts of distinct ones and the result are
    written to the session's shared folder.
    """
    spark = files.sparkSession
    folder = fresh_path(spark, "license-scan")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = [(n, name, text) for n, (name, text) in enumerate(templates())]
    given = spark.createDataFrame(known, "template int, license string, notice string")
    # Half of the digest tells notices apart, and goes with each of their terms.
    digest = F.unhex(F.substring(F.sha2("notice", 256), 1, 32))
    notices = stored(_notices(files, path_col, text_col).withColumn("key", digest), "notices")
    # Equal notices weigh once: a notice copied into a million files is no commoner language for that.
    distinct = notices.groupBy("key").agg(F.first("notice").alias("notice"))

    def counted(texts: DataFrame, *by: str) -> DataFrame:
        return texts.select(*by, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(*by, "term").agg(F.count("*").alias("tf"))

    # Counted apart from the templates, the terms of a notice stay in the task that has the notice.
    own = counted(distinct, "key").withColumn("template", F.lit(None).cast("int"))
    terms = stored(own.unionByName(counted(given, "template").withColumn("key", F.col("template").cast("string").cast("binary"))), "terms")
    total = terms.agg(F.count_distinct("key")).first()[0]
    idf = terms.groupBy("term").agg((F.log(F.lit(total + 1.0) / F.count("*")) + 0.1).alias("idf"))
    weights = terms.join(idf, "term").select("template", "key", "term", (F.col("tf") * F.col("idf")).alias("w"))

    template = weights.where("template IS NOT NULL")
    norms = template.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = template.join(F.broadcast(norms), "template").groupBy("term").agg(F.collect_list(F.struct("template", (F.col("w") / F.col("norm")).alias("v"))).alias("held"))
    # Each term meets the templates that hold it, and itself for the length of the notice; both are
    # summed for each notice in the task that reads it.
    met = weights.where("template IS NULL").join(F.broadcast(unit), "term", "left")  # a fixed number of templates
    itself = F.array(F.struct(F.lit(None).cast("int").alias("template"), F.col("w").alias("v")))
    products = met.select("key", "w", F.inline(F.concat(itself, F.coalesce("held", F.array().cast("array<struct<template:int,v:double>>")))))
    dots = products.groupBy("key", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot")).join(F.broadcast(given.drop("notice")), "template", "left")
    best = dots.groupBy("key").agg(
        F.max(F.when(F.col("template").isNull(), F.col("dot"))).alias("square"), F.max(F.when(F.col("template").isNotNull(), F.struct("dot", "license"))).alias("best")
    )
    scores = best.select("key", F.struct((F.col("best.dot") / F.sqrt("square")).alias("cosine"), "best.license").alias("best")).where(F.col("best.cosine") >= min_cosine)
    found = notices.select("path", "key").join(scores, "key").groupBy("path").agg(F.max("best").alias("best"))
    return stored(found.select("path", "best.license", "best.cosine"), "own")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``files`` without the text, with ``license``, ``cosine`` and ``license_from``.

    ``license_from`` is ``own``, the directory it was taken over from, or null where
    no licence was found.  A null path has neither a notice nor directories.  Files
    that repeat a path share their best notice.  Of several licences in a directory
    the best match counts, ties go to the later name.
    """
    own = own_licenses(files, path_col, text_col).where("path is not null")
    granted = (
        own.where(F.col("path").rlike(_LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
        .agg(F.max(F.struct("cosine", "license")).alias("grant"))
    )
    rows = files.drop(text_col).withColumn("__dir", _directory(F.col(f"`{path_col}`")))
    parts = F.split("__dir", "/")
    above = F.when(F.col("__dir") == "", F.array(F.lit(""))).otherwise(
        F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    )
    inherited = (
        rows.select("__dir").where("__dir is not null").distinct().select("__dir", F.explode(above).alias("above")).join(granted, "above")
        .groupBy("__dir").agg(F.max_by(F.struct("grant", "above"), F.length("above")).alias("__from"))
    )
    found = own.select(F.col("path").alias("__path"), F.struct("license", "cosine").alias("__own"))
    return (
        rows.join(found, F.col(f"`{path_col}`") == F.col("__path"), "left").join(inherited, "__dir", "left")
        .withColumns({
            "license": F.coalesce("__own.license", "__from.grant.license"),
            "cosine": F.coalesce("__own.cosine", "__from.grant.cosine"),
            "license_from": F.when(F.col("__own").isNotNull(), "own").otherwise(F.col("__from.above")),
        })
        .drop("__dir", "__path", "__own", "__from")
    )
