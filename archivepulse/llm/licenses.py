"""Finds licence notices in texts: named licences, and word windows that contain a known notice.

Notices are matched by an exact set-similarity join.  Tokens are ordered from rare to
frequent over the whole corpus.  A block of words that holds enough of a notice's tokens
must hold one of the few rarest, so only blocks with such a token are compared; length and
position filters drop most of those before the block's windows are compared one by one.
Blocks overlap, so every window lies in one.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import ready, table

#: Consecutive words that name a licence, and its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Licence tags of source files by label: the tag, and the words of other tags that hold all of its own.
TAGS = (
    ("agpl", "AGPL-3.0", ""),
    ("apache", "Apache-2.0", ""),
    ("boost", "BSL-1.0", ""),
    ("bsd", "BSD-3-Clause", ""),
    ("cc-by", "CC-BY-4.0", "nc nd sa"),
    ("cc-by-nc", "CC-BY-NC-4.0", ""),
    ("cc-by-sa", "CC-BY-SA-4.0", "nc"),
    ("cc0", "CC0-1.0", ""),
    ("epl", "EPL-2.0", ""),
    ("gpl", "GPL-3.0", ""),
    ("isc", "ISC", ""),
    ("lgpl", "LGPL-3.0", ""),
    ("mit", "MIT", ""),
    ("mpl", "MPL-2.0", ""),
    ("unlicense", "Unlicense", ""),
)
#: Notices that projects and works commonly carry: label, notice, words that a window must hold
#: to tell the licence from others with like notices, and words that it must not hold.
NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License", "affero", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache", ""),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "boost", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "", ""),
    ("bsd", "Licensed under the BSD 3-Clause License", "bsd", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative", "noncommercial noderivatives sharealike"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "nc", ""),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "creative noncommercial", ""),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "sa", "nc"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "creative sharealike", "noncommercial"),
    ("epl", "made available under the terms of the Eclipse Public License", "eclipse", ""),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu", ""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "", ""),
    ("isc", "Released under the ISC License", "isc", ""),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "", ""),
    ("mit", "Released under the MIT License", "mit", ""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla", ""),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered", ""),
    *(
        (label, f"SPDX-License-Identifier: {tag}", "spdx " + " ".join(re.findall("[a-z]+[0-9]*", tag.lower().replace("clause", ""))), barred)
        for label, tag, barred in TAGS
    ),
)
#: Share of a notice's tokens that a window must hold.  The window is longer than the notice by as much.
CONTAINMENT = 0.8

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaced(text: Column) -> Column:
    """The words of a lower-cased text with one space between them."""
    return F.trim(F.regexp_replace(text, _BREAKS, " "))


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part)))) / len(part)


def _phrase_places(wide: Column, n_words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in a text, and its first and last place in words.

    In ``wide`` every word has a space of its own on either side, so neighbouring phrases
    share none and spaces count words.
    """
    key = " " + phrase.replace(" ", "  ") + " "
    found = F.instr(wide, key)
    behind = F.instr(F.reverse(wide), key[::-1])
    first = _count(F.left(wide, found - 1), " ") / 2
    after = _count(F.left(F.reverse(wide), behind - 1), " ") / 2
    last = n_words - after - len(phrase.split())
    return _count(wide, key), F.when(found > 0, first), F.when(found > 0, last)


def window_words(notice: str, containment: float = CONTAINMENT) -> int:
    """How many words in a row are compared with a notice."""
    return math.ceil(len(re.sub(_BREAKS, " ", notice.lower()).split()) / containment - 1e-9)


def _ordered_vocabulary(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """The notices' tokens from rare to frequent, by the number of texts that hold them."""
    held = words.select(F.explode(F.array_intersect(F.split("spaced", " "), F.lit(vocabulary))).alias("token"))
    counts = {r["token"]: r["count"] for r in held.groupBy("token").count().collect()}
    return sorted(vocabulary, key=lambda t: (counts.get(t, 0), t))


def license_notices(
    docs: DataFrame, notices: tuple[tuple[str, str, str, str], ...] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (their
    first and last start, counted in words from 0; null without any), base_labels, labels
    (with those of notices found in a window) and score (the largest share of a notice held
    by a window, 1 where a phrase stands, else 0).  Labels are sorted arrays.  Null texts are
    empty.  Repeated rows and null ids come back as they came in; other columns are ignored.
    """
    ready(docs.sparkSession)
    low = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _LOWER)
    texts = docs.select(F.col("doc_id").cast("long"), low.alias("low")).withColumn("spaced", _spaced(F.col("low")))

    sets = [
        (label, sorted(set(re.sub(_BREAKS, " ", text.lower()).split())), telling.split(), barred.split(), window_words(text, containment))
        for label, text, telling, barred in notices
    ]
    order = _ordered_vocabulary(texts, sorted({t for _, tokens, *_ in sets for t in tokens}))
    place = {t: i for i, t in enumerate(order)}
    prefixes = []
    for label, tokens, telling, barred, window in sets:
        tokens = sorted(tokens, key=place.get)
        needed = math.ceil(containment * len(tokens) - 1e-9)
        for i, token in enumerate(tokens[: len(tokens) - needed + 1]):
            prefixes.append((token, label, i, needed, tokens, telling, barred, window))
    rare = sorted({p[0] for p in prefixes}, key=place.get)

    n_words = F.when(F.col("spaced") == "", 0).otherwise(_count(F.col("spaced"), " ") + 1)
    wide = F.concat(F.lit(" "), F.replace("spaced", F.lit(" "), F.lit("  ")), F.lit(" "))
    named = F.when(F.contains("spaced", F.lit("license")), wide)
    found = [_phrase_places(F.col("wide"), F.col("n_words"), phrase) for phrase, _ in PHRASES]
    base = [F.when(count > 0, F.lit(label)) for (count, _, _), (_, label) in zip(found, PHRASES, strict=True)]
    total = sum((F.coalesce(count, F.lit(0)) for count, _, _ in found), F.lit(0))
    # A block is two runs of words, the second of which begins the next block.
    run = max((window for *_, window in sets), default=1)
    runs = F.split(F.regexp_replace("spaced", f"((?:[^ ]++ ){{{run}}})", "$1\n"), "\n")
    blocks = F.flatten(
        F.transform(
            F.array(runs),
            lambda own: F.transform(own, lambda x, i: F.trim(F.concat(x, F.coalesce(F.get(own, i + 1), F.lit(""))))),
        )
    )
    blocks = F.filter(blocks, lambda b: F.arrays_overlap(F.split(b, " "), F.lit(rare)))
    rows = (
        texts.withColumn("n_words", n_words)
        .withColumn("wide", named)
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col("n_words").cast("long"),
            total.cast("long").alias("n_base"),
            F.least(*[first for _, first, _ in found]).cast("long").alias("first_word"),
            F.greatest(*[last for _, _, last in found]).cast("long").alias("last_word"),
            F.array_sort(F.array_compact(F.array(*base))).alias("base_labels"),
            F.when(F.arrays_overlap(F.split("spaced", " "), F.lit(rare)), blocks).alias("blocks"),
        )
        .checkpoint()
    )
    spark = docs.sparkSession
    kind = "token string, label string, i int, needed int, tokens array<string>, telling array<string>, barred array<string>, window int"
    # The notices are a fixed list, so their few prefix tokens fit every task.
    prefix = F.broadcast(spark.createDataFrame(prefixes, kind))
    # The notices' tokens in a block stand in corpus order.
    tokens = (
        rows.select("row", F.explode("blocks").alias("block"))
        .distinct()
        .select("row", F.split("block", " ").alias("words"))
        .withColumn("block", F.array_intersect(F.lit(order), "words"))
        .select("row", "words", "block", F.posexplode("block").alias("j", "token"))
    )
    rest = F.least(F.size("tokens") - F.col("i"), F.size("block") - F.col("j"))
    windows = F.transform(F.sequence(F.lit(1), F.size("words")), lambda k: F.slice("words", k, F.col("window")))
    windows = F.filter(windows, lambda w: (F.size(F.array_except("telling", w)) == 0) & ~F.arrays_overlap("barred", w))
    shared = F.array_max(F.transform(windows, lambda w: F.size(F.array_intersect(w, "tokens"))))
    matches = (
        tokens.join(prefix, "token")
        .where((F.size("block") >= F.col("needed")) & (rest >= F.col("needed")))
        .where(F.size(F.array_intersect("block", "tokens")) >= F.col("needed"))
        .select("row", "label", "words", "tokens", "telling", "barred", "window", "needed")
        .distinct()
        .withColumn("shared", shared)
        .where("shared >= needed")
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.size("tokens")).alias("share"))
    )
    none = F.array().cast("array<string>")
    return rows.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("found", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences found in the documents table, labels as comma-joined text."""
    found = license_notices(table(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
