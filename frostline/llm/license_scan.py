"""Find licence notices in documents with MinHash bands and exact containment.

Documents are read through overlapping windows of eight words, one starting
every four. A window's sketch holds the smallest of its word-pair hashes under
each of ten masks, and every value is a band of its own. Any window that holds
a notice, or all it can of a longer one, shares at least half its pairs with a
window of the template, so one of ten bands agrees with a probability above
0.999. A template under five words has too few pairs for that; its first pair
is a band value as it is, so that it is met wherever it stands. Templates found
this way are then checked word for word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frostline.llm.text import load

WINDOW, STRIDE, SHINGLE = 8, 4, 5
MASKS = tuple((0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**63 for i in range(10))

# Wording of common licence notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("All-Rights-Reserved", "All rights reserved."),
)


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def windows(frame: DataFrame, stride: int, pairs: Sequence[int] | None = None, around: int = 0,
            exact: Sequence[int] = ()) -> DataFrame:
    """A row for each band of each window of ``frame``'s ``words``.

    Adds the window's start ``at``, ``band``, ``value`` and ``near``, the words
    up to ``around`` before and after it. ``pairs`` are the pair hashes that are
    smallest somewhere in a template: windows without any of them cannot agree
    in a band and are left out before they are sketched. Pairs whose hashes are
    in ``exact`` are values of one more band.
    """
    kept = [c for c in frame.columns if c != "words"]
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))
    frame = frame.select(*kept, "words", hashes.alias("_pairs"))
    starts = F.sequence(F.lit(0), F.size("_pairs") - 1, F.lit(stride))
    if pairs is not None:
        hits = F.filter(F.transform("_pairs", lambda h, i: F.when(h.isin(list(pairs)), i)), lambda i: i.isNotNull())
        frame = frame.select(*kept, "words", "_pairs", hits.alias("_hits"))
        # The windows over pair i start at the last multiple of the stride and the ones before it.
        over = lambda i: F.array(*[i - i % stride - back for back in range(0, WINDOW - 1, stride)])
        starts = F.filter(F.array_distinct(F.flatten(F.transform("_hits", over))), lambda at: at >= 0)
    first = lambda at: F.greatest(at + 1 - around, F.lit(1))
    cut = lambda at: F.struct(at.alias("at"), F.slice("_pairs", at + 1, F.lit(WINDOW - 1)).alias("pairs"),
                              F.slice("words", first(at), at + 1 + WINDOW + around - first(at)).alias("near"))
    # An outer explode keeps Spark from filtering on the array before it, which
    # would split each text again for every word. Its null rows meet no band.
    frame = frame.select(*kept, F.explode_outer(F.transform(starts, cut)).alias("_window"))
    bands = [F.least(*[F.get("_window.pairs", F.lit(i)).bitwiseXOR(F.lit(mask)) for i in range(WINDOW - 1)]) for mask in MASKS]
    values = F.concat(F.array(*bands), F.filter("_window.pairs", lambda h: h.isin(list(exact)))) if exact else F.array(*bands)
    return (frame.select(*kept, F.col("_window.at").alias("at"), F.col("_window.near").alias("near"),
                         F.posexplode_outer(values).alias("band", "value"))
            .withColumn("band", F.least("band", F.lit(len(MASKS)))))


def shingles(words: Column, length: Column) -> Column:
    """Distinct runs of ``length`` words; the whole text where it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " ")))


def scan(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, key: str = "doc_id", text: str = "text",
         least: float = 0.8) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license``, ``containment``, ``first_word``.

    ``containment`` is the share of the best template's five-word shingles that
    stand together in the text, at least ``least``; a template of two to four
    words is one shingle. ``first_word`` counts the
    words before the window it was found in. Null and empty texts give no row,
    and repeated rows of a document give the rows of one.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(n, license, body) for n, (license, body) in enumerate(templates)],
                                  "template int, license string, body string").withColumn("words", plain_words(F.col("body")))
    known = known.withColumn("run", F.least(F.size("words"), F.lit(SHINGLE)))
    known = known.withColumn("wanted", shingles(F.col("words"), F.col("run")))
    about = ["template", "license", "wanted", "run"]
    bands = windows(known.select(*about, "words"), 1).select(*about, "band", "value")
    first_pair = F.xxhash64(F.get("words", F.lit(0)), F.get("words", F.lit(1)))
    short = known.filter(F.col("run") < SHINGLE).select(*about, F.lit(len(MASKS)).alias("band"), first_pair.alias("value"))
    bands = bands.union(short).distinct()
    values = [(r["band"], r["value"]) for r in bands.select("band", "value").collect()]
    exact = {value for band, value in values if band == len(MASKS)}
    pairs = exact | {value ^ MASKS[band] for band, value in values if band < len(MASKS)}
    longest = max((len(body.split()) for _, body in templates), default=0)
    seen = windows(docs.select(F.col(key).alias("doc_id"), plain_words(F.col(text)).alias("words")), STRIDE, pairs, longest, exact)
    # The templates are a fixed list, so their bands are broadcast and no text is shuffled.
    met = seen.join(F.broadcast(bands), ["band", "value"])
    share = F.size(F.array_intersect("wanted", shingles(F.col("near"), F.col("run")))) / F.size("wanted")
    return (met.withColumn("containment", share).filter(F.col("containment") >= least)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("at").alias("first_word")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return scan(load(spark, data_dir, "documents"))
