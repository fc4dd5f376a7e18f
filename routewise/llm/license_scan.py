"""Finding licence notices inside documents.

Texts are cut into overlapping windows, and MinHash bands retrieve the notices
that a window may hold.  Every notice is looked for in windows of at most four
times its own length that overlap by half, so it lies wholly in one of them and
makes up a known share of it; the number of bands follows from that share
(``bands_needed``).  What the bands retrieve is verified on exact shingles: the
share of the notice's word trigrams that the window holds.  Where several
notices match the same place, the one with the most trigrams there counts.

All steps are built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.quality_rules import let
from routewise.llm.storage import read_table, stored

SHINGLE_WORDS = 3
CONTAINMENT = 0.8
COLLISION = 0.99

# Notices as their licences word them, by name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-4.0 sentence": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0 short": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0 short": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0 short": "Licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC0-1.0 short": "Licensed under CC0 1.0 Universal.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "All rights reserved": "All rights reserved.",
}


def bands_needed(share: float, collision: float = COLLISION) -> int:
    """Bands of one hash each at which sets with this Jaccard similarity collide with probability ``collision``."""
    return math.ceil(math.log(1 - collision) / math.log(1 - share))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Hash of the word trigram that begins at each word; none for fewer than three words."""

    def at_each(words: Column) -> Column:
        places = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))
        return F.transform(places, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))

    return let(words, at_each)


def _bands(shingles: Column, count: int) -> Column:
    """The least value of each of ``count`` hash functions, tagged with the function's number."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(count)),
        lambda band: F.xxhash64(band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))),
    )


def _offset(window: str, notice: str) -> Column:
    """Where in the window the notice begins, by most of the trigrams that they share."""

    def commonest(offsets: Column) -> Column:
        votes = F.transform(F.array_distinct(offsets), lambda x: F.struct(F.size(F.filter(offsets, lambda y: y == x)).alias("n"), (-x).alias("back")))
        return -F.array_max(votes)["back"]

    places = F.transform(window, lambda s, i: F.when(F.array_contains(notice, s), i + 1 - F.array_position(notice, s)))
    return let(F.array_compact(places), commonest)


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find licence notices in the whole texts of documents.

    Returns one row for each document and notice found in it: ``doc_id``,
    ``notice``, ``n_places`` (windows that hold it, which overlap), ``word``
    (where the first such window begins) and ``containment``, the largest share
    of the notice's trigrams found together.  A notice that resembles another
    one found at the same place less well is left out.  Null, empty and shorter texts
    hold no notice; rows that share a ``doc_id`` count as one document.
    Notices under three words can't be looked for and are refused.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([*notices.items()], "notice string, text string")
    wanted = {r.notice: r.shingles for r in table.select("notice", F.array_distinct(_shingles(_words(F.col("text")))).alias("shingles")).collect()}
    if not wanted or not all(wanted.values()):
        raise ValueError(f"each notice needs {SHINGLE_WORDS} words at least")

    # A document that shares no trigram with any notice holds none of them.
    known = F.array(*(F.lit(s) for s in sorted({s for found in wanted.values() for s in found})))
    shingled = docs.select("doc_id", _shingles(_words(F.col("text"))).alias("shingles"))
    candidates = shingled.where(F.arrays_overlap("shingles", known))
    texts = stored(candidates.withColumn("row", F.monotonically_increasing_id()), "notice-candidates")

    matches = None
    sizes = {name: 1 << math.ceil(math.log2(len(found))) for name, found in wanted.items()}
    for size in sorted({*sizes.values()}):
        # More than size / 2 trigrams, of which a match has CONTAINMENT, in a window of 2 * size.
        count = bands_needed(CONTAINMENT * (size // 2 + 1) / (2 * size + 1))
        rows = [(name, wanted[name]) for name in wanted if sizes[name] == size]
        own = spark.createDataFrame(rows, "notice string, of_notice array<bigint>")
        own = own.select("notice", "of_notice", F.explode(_bands(F.col("of_notice"), count)).alias("band"))
        # Only windows that hold a trigram of some notice can match; each place lies in two.
        some = sorted({s for _, found in rows for s in found})
        hits = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1), lambda i: F.get("shingles", i).isin(some))
        starts = F.array_distinct(F.flatten(F.transform(hits, lambda i: F.array(i - i % size, i - i % size - size))))
        starts = F.explode(F.filter(starts, lambda i: i >= 0)).alias("word")
        windows = texts.select("row", "doc_id", "shingles", starts).select("row", "doc_id", "word", F.slice("shingles", F.col("word") + 1, 2 * size).alias("window"))
        banded = windows.select("row", "doc_id", "word", "window", F.explode(_bands(F.col("window"), count)).alias("band"))
        # A few dozen notices with a few dozen bands each.
        met = banded.join(F.broadcast(own), "band")
        common = F.size(F.array_intersect("window", "of_notice"))
        met = met.withColumn("common", common).where(F.col("common") >= CONTAINMENT * F.size("of_notice"))
        met = met.select("row", "doc_id", "notice", "word", "common", F.size("of_notice").alias("size"), (F.col("word") + _offset("window", "of_notice")).alias("start"))
        matches = met if matches is None else matches.union(met)
    matches = stored(matches.distinct(), "notice-matches")
    better = matches.select("row", *(F.col(x).alias(f"other_{x}") for x in ("notice", "common", "size", "start")))
    middle = F.col("start") + F.col("size") / 2
    beaten = (
        (matches["row"] == better["row"])
        & (F.col("notice") != F.col("other_notice"))
        & (middle >= F.col("other_start"))
        & (middle < F.col("other_start") + F.col("other_size"))
        & ((F.col("other_common") > F.col("common")) | ((F.col("other_common") == F.col("common")) & (F.col("other_size") < F.col("size"))))
    )
    matches = matches.join(better, beaten, "left_anti").withColumn("containment", F.col("common") / F.col("size"))
    return matches.groupBy("doc_id", "notice").agg(
        F.count_distinct("word").alias("n_places"),
        F.min("word").alias("word"),
        F.max("containment").alias("containment"),
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_table(spark, data_dir, "documents"))
