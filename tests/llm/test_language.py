import random

import numpy as np
import pyarrow as pa

from archivepulse.llm.language import fit, forward_backward, read_words, train, with_language

SYLLABLES = {"xa": "ka to mu ri zen".split(), "yo": "ère çon lai vou mis".split(), "zu": "sch ung ver ktz ich".split()}


def text(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_on_made_up_languages(spark):
    draw = random.Random(1)
    rows = [(k, text(draw, lang, draw.randint(1, 60)), lang, "own", 0) for k in range(300) for lang in [draw.choice("xa yo zu".split())]]
    odd = [(None, None, None, None, None), (900, "", "xa", "own", 1), (901, "123 … !", "yo", "own", 1), (902, text(draw, "zu", 30_000), None, "own", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string, score int")
    model = fit(docs.where("doc_id % 4 != 2"))
    found = with_language(docs.drop("lang"), model)
    assert found.count() == docs.count()
    got = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    right = [got[r[0]][0] == r[2] for r in rows if r[0] % 4 == 2]
    assert np.mean(right) > 0.95
    assert got[None] == got[900] == got[901] == ("und", 0.0)
    assert got[902][0] == "zu"
    assert all(0 <= s <= 1 for _, s in got.values())


def test_forward_backward_equals_sum_over_all_paths():
    draw = np.random.default_rng(2)
    change, before = draw.normal(size=(2, 2)), np.array([0, 4, 4, 7])
    scores = draw.random((7, 2)).astype(np.float32) + 0.1
    found, _ = forward_backward(scores, before, change)
    for low, high in ((0, 4), (4, 7)):
        n, total = high - low, np.zeros((high - low, 2))
        for path in np.ndindex(*[2] * n):
            weight = np.prod([scores[low + t, path[t]] for t in range(n)]) * np.exp(sum(change[a, b] for a, b in zip(path, path[1:], strict=False)))
            total[np.arange(n), path] += weight
        assert np.allclose(found[low:high], total / total.sum(axis=1, keepdims=True), atol=1e-5)


def test_switches_inside_a_text_are_seen():
    draw = random.Random(3)
    model = train([(text(draw, lang, 60), lang) for lang in SYLLABLES for _ in range(30)])
    words = read_words(pa.array([text(draw, "xa", 12) + " " + text(draw, "zu", 12)]))
    found, _ = forward_backward(model.scores(words, model.entry(words)), words.before, model.change)
    assert [model.languages[k] for k in found.argmax(axis=1)] == ["xa"] * 12 + ["zu"] * 12


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert with_language(none, fit(none)).count() == 0
    one = spark.createDataFrame([(1, "abc", None)], none.schema)
    assert with_language(one, fit(one)).first().lang_pred == "und"


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    monkeypatch.setattr("archivepulse.llm.language.train", lambda sample: sample)
    rows = [("copy", "xa")] * 5000 + [(f"text {k}", "xa") for k in range(400)] + [(f"other {k}", "yo") for k in range(20)]
    sample = fit(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=100)
    assert 60 < sum(lang == "xa" for _, lang in sample) < 140
    assert sum(lang == "yo" for _, lang in sample) == 20


def test_every_part_of_a_text_can_be_learned_from(spark, monkeypatch):
    monkeypatch.setattr("archivepulse.llm.language.train", lambda sample: sample)
    rows = [(f"{k:03d}" + "a" * 3000 + "b" * 3000 + "end", "xa") for k in range(100)]
    sample = [t for t, _ in fit(spark.createDataFrame(rows, "text string, lang string"))]
    assert {len(t) for t in sample} == {1500}
    assert any("a" not in t for t in sample) and any("b" not in t for t in sample)
