"""Language of code-switched text with a linear-chain conditional random field.

Every word gets a score per language from its affixes, its character n-grams and its entry
in a lexicon; learned transitions say how likely the language changes between neighbouring
words.  Forward-backward gives each word's language probabilities, and a text's language
is the one with the largest mean probability over all its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import byte_table, pieces, ready, run_hashes, table, texts, words_of

UNKNOWN = "und"
#: About this many labelled texts of each language are learned from, and this much of each, from any place in it.
ROWS_PER_LANGUAGE = 400
CHARACTERS_PER_ROW = 1500
#: A word enters the lexicon when the sample holds it this often.
LEXICON_COUNT = 3
#: Hashed weights of n-grams and affixes.
FEATURES = 1 << 17
TURNS = 40
STRETCH = 64
BATCH_BYTES = 8 << 20

_LETTERS = byte_table([(0x61, 0x7A), (0x80, 0xFF)])


@dataclass(frozen=True)
class Words:
    """The words of a text column and the features they have."""

    before: np.ndarray  # words before each row, and in all
    spans: np.ndarray  # start and end of each word's n-grams in ``grams``
    grams: np.ndarray  # feature of the three bytes from each position
    affixes: np.ndarray  # words x 2: features of the first and the last four bytes
    hashes: np.ndarray  # the whole word


def read_words(column: pa.Array) -> Words:
    """Splits lower-cased texts into runs of letters; digits, marks and spaces only separate."""
    data, rows = texts(column)
    data = np.insert(data, rows, 32)
    rows = rows + np.arange(len(rows))
    clean = np.where(_LETTERS[data], data, 32).astype(np.uint32)
    starts, ends = words_of(data, _LETTERS)
    tail = np.r_[clean, 32, 32, 32]
    n = len(clean)
    mixed = (tail[:n] | tail[1 : n + 1] << 8 | tail[2 : n + 2] << 16) * np.uint32(2654435761)
    head = tail[starts] | tail[starts + 1] << 8 | tail[starts + 2] << 16 | tail[starts + 3] << 24
    last = np.maximum(ends - 4, starts - 1)
    foot = tail[last] | tail[last + 1] << 8 | tail[last + 2] << 16 | tail[last + 3] << 24
    affixes = np.stack([head * np.uint32(2246822519), foot * np.uint32(3266489917)], axis=1)
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    spans = np.stack([starts - 1, ends - 1], axis=1).ravel()
    before = np.searchsorted(starts, rows)
    return Words(before, spans, mixed >> shift, affixes >> shift, run_hashes(data, starts, ends))


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray  # sorted word hashes
    grams: np.ndarray  # features x languages
    affixes: np.ndarray
    entries: np.ndarray  # one row per lexicon word and one, of zeros, for all others
    change: np.ndarray  # log weight of going from one language to the next

    def entry(self, words: Words) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros(len(words.hashes), np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.hashes, at, len(self.lexicon))

    def scores(self, words: Words, entry: np.ndarray) -> np.ndarray:
        """Likelihood of each language for each word on its own, up to a factor per word."""
        if not len(entry):
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.add.reduceat(self.grams[words.grams], words.spans, axis=0)[::2]
        total += self.affixes[words.affixes].sum(axis=1) + self.entries[entry]
        return np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -30))


def forward_backward(
    scores: np.ndarray, before: np.ndarray, change: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected changes summed over all rows.

    Rows of any length go side by side, longest first, one word of each row per step.
    """
    lengths = np.diff(before)
    order = np.argsort(-lengths, kind="stable")
    lengths, begins = lengths[order], before[:-1][order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    step = np.exp(change).astype(np.float32)
    ahead = np.empty_like(scores)
    state = np.ones((len(lengths), scores.shape[1]), np.float32)
    for t in range(longest):
        at = begins[: active[t]] + t
        state = state[: active[t]]
        state = (state @ step if t else state) * scores[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    changes = np.zeros_like(change)
    back = np.ones((len(lengths), scores.shape[1]), np.float32)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begins[:n] + t
        found = scores[at] * back[:n]
        if t:
            pairs = ahead[at - 1][:, :, None] * step * found[:, None, :]
            changes += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        ahead[at] *= back[:n]
        passed = found @ step.T
        back[:n] = passed / passed.sum(axis=1, keepdims=True)
    return ahead / np.maximum(ahead.sum(axis=1, keepdims=True), 1e-30), changes


def _stretches(words: Words, label: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Word order and row limits of made code-switched rows: short runs of many texts in turn."""
    draw = np.random.default_rng(seed)
    cuts = np.unique(np.r_[words.before, np.cumsum(draw.integers(3, 60, len(label) // 3 + 1))])
    cuts = cuts[cuts <= len(label)]
    runs = np.stack([cuts[:-1], cuts[1:]], axis=1)
    draw.shuffle(runs)
    sizes = runs[:, 1] - runs[:, 0]
    order = np.arange(len(label)) + np.repeat(runs[:, 0] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    return order, np.r_[np.arange(0, len(label), STRETCH), len(label)]


def train(sample: list[tuple[str, str]], turns: int = TURNS, seed: int = 42) -> Model:
    """Fits the field to (lower-cased text, language) rows by gradient ascent on the likelihood."""
    languages = sorted({lang for _, lang in sample})
    words = read_words(pa.array([t for t, _ in sample], pa.string()))
    rows = np.array([languages.index(lang) for _, lang in sample], np.int64)
    label = np.repeat(rows, np.diff(words.before))
    seen, counts = np.unique(words.hashes, return_counts=True)
    k = len(languages)
    lexicon = seen[counts >= LEXICON_COUNT]
    tables = [np.zeros((n, k), np.float32) for n in (FEATURES, FEATURES, len(lexicon) + 1)]
    model = Model(languages, lexicon, *tables, np.zeros((k, k), np.float32))
    if not len(label):
        return model
    entry = model.entry(words)
    order, limits = _stretches(words, label, seed)
    wanted_changes = np.zeros((k, k), np.float32)
    inner = np.setdiff1d(np.arange(1, len(label)), limits)
    np.add.at(wanted_changes, (label[order][inner - 1], label[order][inner]), 1)
    lengths = words.spans[1::2] - words.spans[::2]
    inside = np.arange(lengths.sum()) + np.repeat(words.spans[::2] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
    grams = words.grams[inside]
    past = [np.full_like(x, 1e-6) for x in (*tables, model.change)]
    for _ in range(turns):
        scores = model.scores(words, entry)
        found = np.empty_like(scores)
        found[order], changes = forward_backward(scores[order], limits, model.change)
        wrong = -found
        wrong[np.arange(len(label)), label] += 1
        by_gram = np.repeat(wrong, lengths, axis=0)
        slopes = [
            np.stack([np.bincount(at, w[:, i], size) for i in range(k)], axis=1)
            for at, w, size in (
                (grams, by_gram, FEATURES),
                (words.affixes.ravel(), np.repeat(wrong, 2, axis=0), FEATURES),
                (entry, wrong, len(lexicon) + 1),
            )
        ]
        slopes[2][-1] = 0
        slopes.append(wanted_changes - changes)
        for weights, slope, sums in zip((*tables, model.change), slopes, past, strict=True):
            slope = slope - 0.1 * weights
            sums += slope * slope
            weights += 0.3 * slope / np.sqrt(sums)
    return model


def fit(
    labelled: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    seed: int = 42,
    characters: int = CHARACTERS_PER_ROW,
) -> Model:
    """Learns from a bounded random sample of (text, lang) rows, about as many texts of each language.

    Of each text up to ``characters`` are learned from, which begin at a random place in it.  Copies of a text count once.  Rows without text or language teach nothing.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null"
    )
    # The same texts and excerpts are drawn on every run, however the rows are dealt out.
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not counts:
        return train([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
    draw = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    places = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("draw"), places).cast("int") + 1
    excerpt = F.lower(F.substring("text", start, F.lit(characters)))
    sample = rows.where(draw < F.get(F.map_values(F.map_filter(share, lambda k, _: k == F.col("lang"))), F.lit(0)))
    found = sample.select(excerpt.alias("text"), "lang").distinct()
    # The share keeps to about the wanted number; the bound is cut in a fixed order.
    found = found.orderBy(F.xxhash64("text"), "text", "lang").limit(2 * rows_per_language * len(counts))
    return train(sorted((r["text"], r["lang"]) for r in found.collect()))


def _predict(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "low", BATCH_BYTES):
            words = read_words(batch.column("low"))
            n = np.diff(words.before)
            k = len(model.languages)
            mean = np.zeros((len(n), k), np.float64)
            if k and len(words.hashes):
                found, _ = forward_backward(model.scores(words, model.entry(words)), words.before, model.change)
                sums = np.r_[np.zeros((1, k)), np.cumsum(found, axis=0, dtype=np.float64)]
                mean = (sums[words.before[1:]] - sums[words.before[:-1]]) / np.maximum(n, 1)[:, None]
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (n > 0) & (k > 0)
            best = mean.argmax(axis=1) if k else np.zeros(len(n), np.int64)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)]
            score = np.where(known, mean.max(axis=1, initial=0).clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(score)], ["row", "lang_pred", "score"]
            )

    return run


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; a null text holds none."""
    return F.coalesce(F.regexp_like(text.cast("string"), F.lit(r"\p{L}")), F.lit(False))


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score``; only the text is looked at.

    A null text or one without a letter is ``und`` with score 0.  Columns that already bear
    the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    text = F.col("text").cast("string")
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.lower(text).alias("low"),
        has_letter(text).alias("letters"),
    )
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_predict(model), f"row {kind}, lang_pred string, score double")
    return found.select("row.*", "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training: a quarter of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(ready(spark), root, "documents")
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = fit(docs.where(~out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score"
    )
