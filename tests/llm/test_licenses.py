import math
import re

from archivepulse.llm.licenses import CONTAINMENT, NOTICES, PHRASES, license_notices, window_words

from .made_rows import EMPTY, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(doc_id, text):
    own = words(text)
    places = [(k, label) for phrase, label in PHRASES for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
    labels, share = {label for _, label in places}, 0.0
    base = sorted(labels)
    for label, notice, telling, barred in NOTICES:
        tokens, size = set(words(notice)), window_words(notice)
        for k in range(len(own)):
            window = set(own[k : k + size])
            held = len(tokens & window)
            if set(telling.split()) <= window and not set(barred.split()) & window and held >= math.ceil(CONTAINMENT * len(tokens) - 1e-9):
                labels, share = labels | {label}, max(share, held / len(tokens))
    starts = [k for k, _ in places]
    score = 1.0 if places else share
    return (doc_id, len(own), len(places), min(starts, default=None), max(starts, default=None), base, sorted(labels), score)


def test_equals_comparison_of_every_window_with_every_notice(spark):
    docs = odd_documents(spark, seed=8)
    texts = [
        "MIT License mit license\nMIT  license", "the general public license", "xmit license", "mit\nlicense apache-license.",
        "some text\nLicensed under CC BY-NC 4.0.\nmore", "Licensed under CC 4.0", "released, under the mit license!",
        "Permission is hereby granted free of charge to any person obtaining copy of the software",
        "redistribution and use in source\nand binary forms with or without modification are permitted", "license", "é license",
        " ".join(["word"] * 50_000) + " apache license",
    ] + [notice for _, notice, _, _ in NOTICES]
    rows = [(1000 + k, t, None, 1, "x") for k, t in enumerate(texts)]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    got = sorted(map(tuple, license_notices(docs).collect()), key=repr)
    assert got == sorted((by_hand(r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_runs_without_python_workers(spark):
    plan = license_notices(odd_documents(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], EMPTY)).count() == 0


def test_wrapped_notices_are_found_and_like_ones_told_apart(spark):
    texts = {
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided": ["bsd"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["mpl"],
        "Licensed under CC BY 4.0": [],
        "Licensed under CC\nBY-NC 4.0": ["cc-by-nc"],
        "Released under the Apache License": ["apache"],
        (" word" * 30).join("licensed under cc by nc 4 0".split()): [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_notices(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_notices_and_tags_give_their_own_licence_only(spark):
    texts = {
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["apache"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl"],
        "/* SPDX-License-Identifier: MIT */": ["mit"],
        "SPDX-License-Identifier: BSD-2-Clause": ["bsd"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["cc-by-sa"],
        "SPDX-License-Identifier: CC-BY-4.0": ["cc-by"],
        "Text licensed under CC BY-SA 4.0.": ["cc-by-sa"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa"],
        "Licensed under the BSD 3-Clause License": ["bsd"],
        "Released under the ISC License": ["isc"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": ["boost"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "are made available under the terms of the Eclipse Public License 2.0 which": ["epl"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_notices(docs).collect()}
    assert got == dict(enumerate(texts.values()))
