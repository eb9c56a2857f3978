"""Which licence each file of a source tree is under.

Notices inside files and whole licence files are compared with templates by the cosine of their TF-IDF vectors.  A
file without a notice inherits the licence file of the nearest folder above it.  All steps are DataFrame operations.

Most passages hold common words only and cannot reach the similarity that is asked for: by the Cauchy-Schwarz inequality
a passage must share one of the heavier words of a template.  Only such passages are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironwatch.llm.storage import stored

LEAST_SIMILARITY = 0.7
#: Names, without extension and in lower case, of files that hold the licence of their folder.
LICENCE_FILES = r"(?i)^(licen[cs]es?|copying|unlicense)([._-].*)?$"
#: Usual notices by SPDX identifier.  Several may stand for one licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright, CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: How the header of a source file puts it under a licence of the Free Software Foundation.
TEMPLATES += [
    (license, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
              f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
              "any later version.")
    for license, work, name, version in [
        ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
        ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "library", "Lesser General Public License", "3"),
        ("AGPL-3.0", "program", "Affero General Public License", "3")]]


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def template_weights(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``template``, ``license``, ``word``, ``idf`` and ``weight`` (a unit vector for each template).  Document
    frequencies are those of template words in all ``files``; a template has some dozens of words, so this frame and
    the list of words are small."""
    terms = templates.withColumn("template", F.xxhash64("license", "notice")) \
        .select("template", "license", F.explode(words(F.col("notice"))).alias("word")) \
        .groupBy("template", "license", "word").agg(F.count("*").alias("tf"))
    vocabulary = F.array(*[F.lit(r.word) for r in terms.select("word").distinct().collect()])
    seen = files.select(F.explode(F.array_intersect(words(F.coalesce("text", F.lit(""))), vocabulary)).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("df"))
    total = files.groupBy().agg(F.count("*").alias("files"))
    idf = (F.log((F.col("files") + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1).alias("idf")
    rows = terms.join(seen, "word", "left").crossJoin(F.broadcast(total)).select("template", "license", "word", "tf", idf)
    norms = rows.groupBy("template").agg(F.sqrt(F.sum((F.col("tf") * F.col("idf")) ** 2)).alias("norm"))
    return rows.join(norms, "template").select("template", "license", "word", "idf",
                                               (F.col("tf") * F.col("idf") / F.col("norm")).alias("weight"))


def telling_words(weights: list[tuple[int, str, float]], least: float) -> list[str]:
    """Words without any of which a text cannot reach the similarity ``least`` to any template: for each template,
    all but the lightest words whose joint length stays below it."""
    found: set[str] = set()
    for template in {t for t, _, _ in weights}:
        room = least ** 2 * (1 - 1e-9)
        for weight, word in sorted((x, w) for t, w, x in weights if t == template):
            room -= weight ** 2
            if room <= 0:
                found.add(word)
    return sorted(found)


def find_notices(files: DataFrame, templates: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of files with a notice: the best match among their lines, their
    paragraphs (lines between such without words, as in a header comment) and, for licence files, their whole text.
    Words that no template holds weigh as little as the commonest word."""
    weights = stored(template_weights(files, templates))
    local = [(r.template, r.word, r.weight) for r in weights.collect()]  # as small as the templates
    telling = F.array(*[F.lit(w) for w in telling_words(local, least)]) if local else F.array(F.lit(""))
    lines = F.split(F.coalesce("text", F.lit("")), r"\R")
    whole = F.when(_name("path").rlike(LICENCE_FILES), F.array(F.col("text"))).otherwise(F.array().cast("array<string>"))
    paragraphs = F.filter(F.split(F.coalesce("text", F.lit("")), r"\R[^A-Za-z0-9]*\R"), lambda p: p.rlike(r"\R"))
    passages = files.select("path", F.posexplode(F.concat(lines, paragraphs, whole)).alias("at", "line")) \
        .select("path", F.xxhash64("line").alias("passage"), words(F.col("line")).alias("words")) \
        .where(F.arrays_overlap("words", telling))
    counts = passages.select("path", "passage", F.size("words").alias("n"), F.explode("words").alias("word")) \
        .groupBy("path", "passage", "n", "word").agg(F.count("*").alias("tf"))
    known = weights.select("word", "idf").distinct()
    own = counts.join(F.broadcast(known), "word", "left").groupBy("path", "passage") \
        .agg(F.sqrt(F.sum((F.col("tf") * F.coalesce("idf", F.lit(1.0))) ** 2)).alias("norm"))
    shared = counts.join(F.broadcast(weights), "word").groupBy("path", "passage", "template", "license") \
        .agg(F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("product"))
    found = shared.join(own, ["path", "passage"]).select("path", "license", (F.col("product") / F.col("norm")).alias("s"))
    best = F.max(F.struct(F.round("s", 9).alias("similarity"), F.col("license"))).alias("best")
    return found.where(F.col("s") >= least).groupBy("path").agg(best).select("path", "best.license", "best.similarity")


def _name(path: str) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _folder(path: str) -> Column:
    """The folder of a path without a slash at its end; the top folder is the empty string."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row for each ``path`` of ``files`` (``path``, ``text``): ``license``, ``similarity``, and ``decided_by``,
    the file whose notice it is: the file itself or the licence file of the nearest folder above.

    Files without either have nulls there.  A null text has no notice and a null path no row; of rows that repeat a
    path the best notice counts.  Where a folder has several licence files, the closest match to a template wins."""
    spark = files.sparkSession
    templates = templates or spark.createDataFrame(TEMPLATES, "license string, notice string")
    files = files.where("path IS NOT NULL").select("path", "text")
    notices = stored(find_notices(files, templates, least))
    of_folder = notices.where(_name("path").rlike(LICENCE_FILES)).groupBy(_folder("path").alias("above")) \
        .agg(F.max(F.struct("similarity", "license", "path")).alias("licence"))
    # folders, not files, look upwards: there are fewer, and a large folder does so once
    folders = files.select(_folder("path").alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(of_folder, "above") \
        .groupBy("folder").agg(F.max_by("licence", F.length("above")).alias("licence"))
    return files.select("path", _folder("path").alias("folder")).distinct().join(notices, "path", "left") \
        .join(inherited, "folder", "left").select(
            "path", F.coalesce("license", F.col("licence.license")).alias("license"),
            F.coalesce("similarity", F.col("licence.similarity")).alias("similarity"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("licence.path")).alias("decided_by"))
