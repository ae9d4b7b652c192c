"""Small tables for the corpus tests.  All texts are made up for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ser tun ve ra dol pin esh gra vo né çu ßa 中文 по".split()


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def odd_documents(spark, seed: int = 1, n: int = 120):
    """Documents with copies, near copies, shared passages, nulls, blanks, a long text and clashing columns."""
    draw = random.Random(seed)
    texts: list[str | None] = [sentence(draw, draw.randint(1, 120)) for _ in range(n)]
    passage = sentence(draw, 40)
    for k in range(0, n, 7):
        texts[k] = f"{texts[k][: draw.randint(0, 60)]} {passage}\n{texts[k][60:200]}"
    texts += draw.choices(texts, k=20)
    for text in draw.choices(texts, k=20):
        words = text.split(" ")
        words[draw.randrange(len(words))] = "Changed"
        texts.append("  ".join(words))
    texts += ["", None, None, " \n\t", "a", "A", "123 456", "…!?", sentence(draw, 6000), texts[3].upper()]
    draw.shuffle(texts)
    rows = [(k * 3, t, f"s{k % 4}" if k % 9 else None, k, "x") for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[2], "s1", 1, "x"), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, fingerprint string")


EMPTY = "doc_id long, text string, source string, lang string"
