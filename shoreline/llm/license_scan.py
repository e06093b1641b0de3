"""Find licence notices in documents, with DataFrame functions only.

Templates and texts are compared by their five-word shingles; a shorter template is one
shingle of its own length, compared with the texts' runs of that length. Shingles that no
template has cannot make a match, so a join with the few template shingles drops them first. What is left
of each text is cut into overlapping windows, twice as long as the templates of their size
class and starting every template length, so a notice always lies whole in one window. 32
MinHash values per window retrieve templates: a window in which the notice makes up half of
the shingles misses all of them with a probability below 0.000000001. The share of the
template's shingles in the window then confirms the match exactly. Versions of a licence can
differ in a single word, so a shingle with the whole version must be among those found.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.session import load_table

#: Notices as the licences' publishers word them.
LICENSE_TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("All-rights-reserved", "All rights reserved"),
]

SHINGLE_WORDS = 5
HASHES = 32
#: Templates are broadcast; more of them than this are refused.
MOST_TEMPLATES = 10_000


def _runs(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words in order; NULL when there are fewer."""
    last = F.size(words) - length
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(length))))
    return F.when(last >= 0, hashes)


def _words() -> Column:
    return F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingled(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """A row per document and length, with the hashes of the text's runs of so many words."""

    def runs(words: Column) -> Column:
        return F.array(*(F.struct(F.lit(n).alias("length"), _runs(words, n).alias("shingles")) for n in lengths))

    # Inside a function over a one-element array, the words are computed once for all runs.
    return documents.select("doc_id", F.inline(F.get(F.transform(F.array(_words()), runs), F.lit(0))))


def _smallest(shingles: str, mask: int) -> Column:
    return F.array_min(F.transform(shingles, lambda value: value.bitwiseXOR(F.lit(mask))))


def _samples(shingles: str) -> Column:
    """The set's smallest hash under each of 32 orders, an order being an exclusive-or mask."""
    rng = random.Random(5)
    return F.array(*(_smallest(shingles, rng.getrandbits(63)) for _ in range(HASHES)))


def _banded(rows: DataFrame, shingles: str) -> DataFrame:
    return rows.select("*", F.posexplode(_samples(shingles)).alias("band", "sample"))


def _holds(words: Column, version: Column) -> Column:
    return (version != "") & F.contains(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), F.concat(F.lit(" "), version, F.lit(" ")))


def _version() -> Column:
    """The version in a licence's name, as the template's words give it: "3" or "3 0" for GPL-3.0.

    Empty when the name has no version, or the template does not give it.
    """
    named = F.translate(F.regexp_extract("license", r"\d+(?:\.\d+)+|\d+$", 0), ".", " ")
    short = F.regexp_replace(named, "( 0)+$", "")
    return F.when(_holds(F.col("words"), named), named).when(_holds(F.col("words"), short), short).otherwise("")


def _templates(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    if len(templates) > MOST_TEMPLATES:
        raise ValueError(f"{len(templates)} templates; at most {MOST_TEMPLATES} can be broadcast")
    rows = spark.createDataFrame(templates, "license string, text string")
    rows = rows.withColumn("words", _words()).withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    longest = F.coalesce(*(_runs(F.col("words"), n) for n in range(SHINGLE_WORDS, 0, -1)))
    rows = rows.withColumn("shingles", longest).withColumn("version", _version())
    versioned = F.filter("shingles", lambda _, i: _holds(F.slice("words", i + 1, F.col("length")), F.col("version")))
    rows = rows.select("license", "length", F.array_distinct("shingles").alias("shingles"), versioned.alias("versioned"))
    # Size classes are powers of two, so there are few kinds of windows.
    return rows.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("long"))


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] = LICENSE_TEMPLATES, percent: int = 80) -> DataFrame:
    """Licences whose notice a text holds to ``percent`` or more of its shingles.

    Returns a row per document and licence: ``doc_id``, ``license``, ``containment`` (the
    best share found) and ``first_word`` (about where the first window with it begins).
    Case and marks do not matter. If a licence's name has a version that its template gives too,
    the text must give the same version there. A template of fewer than five words must be there in full;
    one without words is refused. NULL texts hold no notice. Rows that share a doc_id, or have
    none, are scanned as one document.
    """
    known = _templates(documents.sparkSession, templates)
    lengths = sorted({row.length or 0 for row in known.select("length").collect()})
    if lengths and lengths[0] < 1:
        raise ValueError("a licence template has no words")
    shingles = known.select("length", "span", F.explode("shingles").alias("hash")).distinct()
    texts = _shingled(documents.select("doc_id", "text"), lengths or [SHINGLE_WORDS])
    hits = texts.select("doc_id", "length", F.posexplode("shingles").alias("place", "hash")).join(F.broadcast(shingles), ["length", "hash"])
    window = F.floor(F.col("place") / F.col("span"))
    windows = hits.select("doc_id", "length", "span", "hash", F.explode(F.array(window, window - 1)).alias("window"))
    windows = windows.groupBy("doc_id", "length", "span", "window").agg(F.collect_set("hash").alias("found"))

    keys = _banded(known, "shingles").select("license", "shingles", "versioned", "length", "span", "band", "sample")
    retrieved = _banded(windows, "found").join(F.broadcast(keys), ["length", "span", "band", "sample"])
    share = F.size(F.array_intersect("found", "shingles")) / F.size("shingles")
    same_version = (F.size("versioned") == 0) | F.arrays_overlap("found", "versioned")
    begin = F.greatest(F.col("window") * F.col("span"), F.lit(0)).cast("long")
    return (
        retrieved.where(same_version).select("doc_id", "license", share.alias("containment"), begin.alias("first_word"))
        .where(F.col("containment") * 100 >= percent)
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )


def license_notices_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return license_notices(load_table(spark, tables_dir, "documents"))
