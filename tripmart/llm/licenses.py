"""Find license texts in documents: MinHash bands retrieve templates, exact shingles confirm them.

Documents and templates are read as overlapping windows of a few five-word shingles.
``BANDS`` hash functions each keep the smallest shingle hash of a window, and a
document window meets a template window if any band agrees. A band agrees with a
probability equal to the share of shingles the windows have in common. A template of
a single shingle still makes up a quarter of the two windows that hold it, and either
meets it with a probability of 1 - (3/4) ** 16, so one of them does in over 99.9% of
cases; longer templates share more. A match counts if the stretch of the document around it
holds at least ``min_share`` of the template's distinct shingles. Related licenses
share most of their words, so where matches overlap, only the one with the highest
share counts, and of equal ones the longest.

Only band values meet the templates' bands, which are broadcast in tables of at most
``BANDS_PER_PASS`` rows; a larger collection takes several passes. The texts of
documents with a hit are read once more for the exact check.

Defined cases: words are runs of letters and digits in any case; null texts, and
documents and templates under five words, match nothing; repeated rows and documents
with the same id give one match per license; empty tables give no matches.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.words import broadcast_if_small, word_hashes
from tripmart.plans.workspace import materialize, new_work_folder

SHINGLE_WORDS = 5
WINDOW = 4  # shingles
STRIDE = 2
BANDS = 16
BANDS_PER_PASS = 1_000_000

#: Notices by which texts commonly state their license, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def common_notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: license_id, text."""
    return spark.createDataFrame(NOTICES, "license_id string, text string")


def _shingles(words: str) -> Column:
    last = F.size(words) - SHINGLE_WORDS
    parts = lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), parts))


def _bands(texts: DataFrame, key: str, first: int, stride: int, windows: Column) -> DataFrame:
    """Rows (key, at, band): the smallest shingle hash of every window in each band's order.

    ``at`` is the window's first shingle. Places outside the text are left out of the minimum.
    """
    parts = [f"h{k}" for k in range(WINDOW)]
    window = lambda i: F.struct(*[F.get("shingles", i * stride + first + k).alias(h) for k, h in enumerate(parts)])
    return (
        texts.select(key, F.transform(F.sequence(F.lit(0), windows.cast("int") - 1), window).alias("windows"))
        # The outer form keeps Spark from computing the array twice; texts without windows give a null band.
        .select(key, F.posexplode_outer("windows").alias("number", "window"))
        .select(key, (F.col("number") * stride + first).alias("at"), "window.*")
        .select("*", F.explode(F.array(*[F.lit(n * 64 // BANDS) for n in range(BANDS)])).alias("turn"))
        # Turning the bits of all hashes by a band's own amount puts them in a new order.
        .select(key, "at", F.least(*[F.expr(f"shiftleft({h}, turn) | shiftrightunsigned({h}, 64 - turn)") for h in parts]).alias("band"))
    )


def find_licenses(docs: DataFrame, templates: DataFrame, min_share: float = 0.8) -> DataFrame:
    """The best match of each document and license: doc_id, license_id, share of shingles, first_word."""
    folder = new_work_folder(docs.sparkSession, "licenses")
    notices = materialize(
        templates.select("license_id", word_hashes(F.col("text")).alias("w"))
        .select("license_id", _shingles("w").alias("shingles"))
        .where(F.col("shingles").isNotNull())
        .select(F.xxhash64("license_id", "shingles").alias("notice"), "license_id", "shingles")
        .distinct(),
        f"{folder}/notices",
    )
    own = _bands(notices, "notice", 0, 1, F.greatest(F.size("shingles") - WINDOW + 1, F.lit(1)))
    bands = materialize(own.withColumnRenamed("at", "notice_at").distinct(), f"{folder}/bands")
    passes = max(1, math.ceil(bands.count() / BANDS_PER_PASS))
    parts = [bands.where(F.pmod(F.xxhash64("band"), F.lit(passes)) == n) for n in range(passes)] if passes > 1 else [bands]
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("w")).select("doc_id", _shingles("w").alias("shingles"))
    # From one stride before the text, so its first and last shingles lie in two windows like all others.
    windows = _bands(texts, "doc_id", -STRIDE, STRIDE, F.ceil(F.size("shingles") / STRIDE) + 1)
    hits = materialize(
        reduce(DataFrame.unionAll, [windows.join(F.broadcast(part), "band") for part in parts])
        .select(F.col("doc_id").alias("hit_doc"), F.col("notice").alias("hit_notice"),
                F.greatest(F.col("at") - F.col("notice_at"), F.lit(0)).alias("begin"))
        .distinct(),
        f"{folder}/hits",
    )
    known = notices.withColumnRenamed("shingles", "template")
    before = F.greatest(F.col("begin") - WINDOW, F.lit(0))
    stretch = F.slice("shingles", before + 1, F.size("template") + 2 * WINDOW)
    common = F.size(F.array_intersect("template", stretch))
    places = F.transform(stretch, lambda s, i: F.when(F.array_contains("template", s), before + i))
    matches = (
        texts.join(broadcast_if_small(hits), F.col("doc_id").eqNullSafe(F.col("hit_doc")))
        .join(known, F.col("hit_notice") == F.col("notice"))
        .where(common / F.size(F.array_distinct("template")) >= min_share)
        .select(
            "doc_id",
            F.xxhash64("shingles").alias("of_text"),
            "license_id",
            "begin",
            F.struct((common / F.size(F.array_distinct("template"))).alias("share"), common.alias("common")).alias("rank"),
            F.explode(F.array_compact(places)).alias("place"),
        )
    )
    highest = F.max("rank").over(Window.partitionBy("doc_id", "of_text", "place"))
    return (
        matches.withColumn("leads", F.col("rank") == highest)
        .groupBy("doc_id", "of_text", "license_id", "begin", "rank")
        .agg(F.min("leads").alias("leads"))
        .where("leads")
        .groupBy("doc_id", "license_id")
        .agg(F.max(F.struct("rank.share", (-F.col("begin")).alias("minus_begin"))).alias("best"))
        .select("doc_id", "license_id", "best.share", (-F.col("best.minus_begin")).alias("first_word"))
    )
