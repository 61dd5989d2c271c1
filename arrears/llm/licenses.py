"""Find licence statements in documents by MinHash bands over overlapping windows.

Documents are cut into words, lower-cased and without surrounding
punctuation, and their five-word shingles are hashed. A template of fewer words
is a single shingle, looked for among the documents' shingles of its own width.
Shingles that no template has can't add to a match and are dropped where the
text is read.

Templates of one shingle width whose lengths have as many binary digits are of
one kind. Each kind
looks only at its own shingles, in windows twice its longest template's length
that overlap by half, so every occurrence lies whole in one window and no much
longer statement beside it can hide it. Templates that share a MinHash band
with a window are its candidates, and the exact share of the template's
shingles found in the window decides.

Bands have one row each, so a window of similarity ``s`` to a template misses
it with probability (1 - s)**bands. Each kind has as many bands as keep this
under ``MISSED`` for the least similarity that its windows can have to a
template they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved

SHINGLE = 5
CONTAINMENT = 0.8
MISSED = 1e-9  # bound on the probability that a window that holds a template shares no band with it
MAX_SHINGLES = 100_000  # distinct template shingles that may be sent to every task

# Statements by which texts declare common licences, as their authors publish them.
STATEMENTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("proprietary", "All rights reserved."),
)


_MARK = r"[^\p{L}\p{N}\s]"
# White space with the marks around it, and marks at either end. No run of marks is scanned twice, however long.
_GAP = rf"\s++{_MARK}*+|(?<!{_MARK}){_MARK}++(?:\s++{_MARK}*+|$)|^{_MARK}++"


def words(text: Column) -> Column:
    """Lower-case words without surrounding punctuation; NULL for NULL."""
    bare = F.regexp_replace(F.lower(text), _GAP, " ")
    return F.filter(F.split(F.trim(bare), " +"), lambda w: w != "")


def _runs(ws: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; none for a shorter text."""
    starts = F.sequence(F.lit(0), F.size(ws) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(ws, i + j) for j in range(width)]))
    return F.when(F.size(ws) >= width, hashes).otherwise(F.array().cast("array<bigint>"))


def _template_shingles(ws: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words; one of all words for a shorter text, none for an empty one."""
    whole = F.array(F.xxhash64(*[F.get(ws, F.lit(j)) for j in range(SHINGLE)]))  # NULLs don't change a hash
    return F.when(F.size(ws).between(1, SHINGLE - 1), whole).otherwise(_runs(ws, SHINGLE))


def _known_shingles(text: Column, vocabulary: dict[int, list[int]]) -> Column:
    """(at, shingle) for each shingle of a text that ``vocabulary`` lists under its width."""

    def known(ws: Column, width: int) -> Column:
        placed = F.transform(_runs(ws, width), lambda h, i: F.struct(i.alias("at"), h.alias("shingle")))
        return F.filter(placed, lambda p: p["shingle"].isin(vocabulary[width]))

    # Wrapped in an array so that the words are split once, not once for each shingle.
    return F.flatten(F.transform(F.array(words(text)), lambda ws: F.concat(*[known(ws, width) for width in vocabulary])))


def _bands_needed(fewest: Column, step: Column, containment: float) -> Column:
    """Bands for windows of ``2 * step`` shingles and templates of at least ``fewest``."""
    held = F.greatest(fewest * containment, F.lit(1.0))
    return F.ceil(F.log(F.lit(MISSED)) / F.log1p(-held / (2 * step + fewest - held))).cast("int")


def _band_rows(df: DataFrame, *keys: str) -> DataFrame:
    """A row for each of a set's ``bands``, with the lowest hash of its ``parts`` in that band."""

    def lowest(band: Column) -> Column:
        return F.array_min(F.transform("parts", lambda shingle: F.xxhash64(shingle, band)))

    numbers = F.sequence(F.lit(0), F.col("bands") - 1)
    return df.select(*keys, F.inline(F.transform(numbers, lambda b: F.struct(b.alias("band"), lowest(b).alias("low")))))


def license_matches(
    docs: DataFrame, templates: DataFrame, *, containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, license, template, first_word, containment) for each template found in a document.

    ``templates`` has ``license`` and ``text``; templates without words match
    nothing. ``first_word`` counts from 0 and is where the earliest window
    with the highest containment has its first shingle of the template. NULL
    and empty texts match nothing, and repeated rows give repeated matches.
    """
    ws = words(F.col("text"))
    hashes = _template_shingles(ws)
    sized = (
        templates.distinct()
        .select("license", F.col("text").alias("template"), F.least(F.size(ws), F.lit(SHINGLE)).alias("width"), hashes.alias("hashes"))
        .where(F.size("hashes") > 0)
        .select("license", "template", "width", F.size("hashes").alias("length"), F.array_distinct("hashes").alias("parts"))
        .select("*", F.size("parts").alias("n_parts"), F.struct("width", F.length(F.bin("length"))).alias("kind"))
    )
    kinds = sized.groupBy("kind").agg(F.max("length").alias("step"), F.min("n_parts").alias("fewest"))
    kinds = kinds.select("kind", "step", _bands_needed(F.col("fewest"), F.col("step"), containment).alias("bands"))
    known = saved(sized.join(kinds, "kind"), "license-templates")
    parts = known.select("license", "template", "width", "n_parts", "kind", "step", "bands", F.explode("parts").alias("shingle"))
    listed = parts.select("width", "shingle").distinct().limit(MAX_SHINGLES + 1).collect()
    if len(listed) > MAX_SHINGLES:
        raise ValueError(f"templates have more than {MAX_SHINGLES} distinct shingles; scan for them in several runs")

    vocabulary: dict[int, list[int]] = {SHINGLE: []}
    for width, shingle in listed:
        vocabulary.setdefault(width, []).append(shingle)

    found = _known_shingles(F.col(text_col), vocabulary)
    held = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), found.alias("found"))
    # The outer form keeps Spark from hashing every text once more to filter empty arrays.
    rows = saved(held.select("row", "id", F.inline_outer("found")).where(F.col("shingle").isNotNull()), "license-shingles")

    window = F.floor(F.col("at") / F.col("step"))
    of_kind = rows.join(F.broadcast(parts.select("kind", "step", "bands", "shingle").distinct()), "shingle")
    windowed = of_kind.select("row", "id", "at", "shingle", "kind", "bands", F.explode(F.array(window, window - 1)).alias("window"))
    held_parts = windowed.groupBy("row", "kind", "bands", "window").agg(F.collect_set("shingle").alias("parts"))
    template_bands = _band_rows(known, "license", "template", "kind")
    candidates = (
        _band_rows(held_parts, "row", "kind", "window")
        .join(F.broadcast(template_bands), ["kind", "band", "low"])
        .select("row", "kind", "window", "license", "template")
        .distinct()
    )
    shared = (
        windowed.join(candidates, ["row", "kind", "window"])
        .join(F.broadcast(parts.select("license", "template", "n_parts", "shingle")), ["license", "template", "shingle"])
        .groupBy("row", "id", "license", "template", "n_parts", "window")
        .agg(F.countDistinct("shingle").alias("n"), F.min("at").alias("at"))
        .withColumn("containment", F.col("n") / F.col("n_parts"))
        .where(F.col("containment") >= containment)
    )
    best = F.max_by(F.struct("at", "containment"), F.struct("containment", -F.col("at")))
    return (
        shared.groupBy("row", "id", "license", "template")
        .agg(best.alias("best"))
        .select(F.col("id").alias(id_col), "license", "template", F.col("best.at").alias("first_word"), "best.containment")
    )


def statement_templates(like: DataFrame) -> DataFrame:
    """``STATEMENTS`` as a DataFrame in the session of ``like``."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in STATEMENTS])
    return like.sparkSession.range(1).select(F.inline(rows))
