"""Language identification, quality rules and toxicity on small texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stowage.llm import language_id, quality_rules, toxicity

SYLLABLES = {"aa": "ka to ri ne sho mi", "bb": "blen dorf stik grau welt pfad"}


def made_up(language: str, words: int, rng: np.random.Generator) -> str:
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def language_model():
    rng = np.random.default_rng(0)
    names = [("aa", "bb")[k % 2] for k in range(120)]
    return language_id.train_language_model([made_up(n, 60, rng) for n in names], names)


def test_language_of_unseen_texts(language_model):
    rng = np.random.default_rng(1)
    right = [language_model.predict(made_up(n, 12, rng))[0] == n for n in ("aa", "bb") * 50]
    assert np.mean(right) > 0.98


def test_language_of_odd_texts(spark, language_model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 34 !?", "x"), (4, "blendorf " * 40_000, "x"), (5, "Blendorf.", "x")]
    found = language_id.identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, language string"), language_model, "found")
    got = {r.doc_id: (r.found.lang_pred, r.language) for r in found.collect()}
    assert got == {1: ("und", "x"), 2: ("und", "x"), 3: ("und", "x"), 4: ("bb", "x"), 5: ("bb", "x")}


def test_texts_between_two_languages_are_rejected(language_model):
    rng = np.random.default_rng(4)
    mixed = [f"{made_up('aa', a, rng)} {made_up('bb', 12 - a, rng)}" for a in range(1, 12) for _ in range(20)]
    assert any(language_model.predict(text)[2] for text in mixed)
    assert not any(language_model.predict(made_up(n, 12, rng))[2] for n in ("aa", "bb") * 20)


def test_language_without_training_texts():
    assert language_id.train_language_model([], []).predict("word") == ("und", 0.0, True)


def statistics_of(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    return frame.select(quality_rules.statistics_struct(F.col("text")).alias("s")).select("s.*").toPandas()


def test_quality_rules_find_repetition_and_symbols(spark):
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for k in range(400):
        text = made_up("aa", 40, rng)
        if k % 4 == 0:
            text = text.replace(" ", " | ")
        elif k % 4 == 1:
            text = " ".join(w for w in text.split() for _ in range(6))
        texts.append(text)
        labels.append(int(k % 4 > 1))
    model = quality_rules.fit_rules(statistics_of(spark, texts[:300]), np.array(labels[:300]))
    rows = list(zip(texts[300:], labels[300:], strict=True))
    scored = quality_rules.score_quality(spark.createDataFrame(rows, "text string, label int"), model).toPandas()
    assert ((scored["quality"] >= 0.5) == (scored["label"] == 1)).mean() > 0.97
    assert model.rules and all(conditions for _, conditions in model.rules)


def test_rule_column_agrees_with_its_rules(spark):
    model = quality_rules.RuleModel(-1.0, [(2.0, (("chars", ">", 3.0), ("digits", "<=", 0.5))), (0.5, (("chars", "<=", 3.0),))])
    rows = spark.createDataFrame([("abcd",), ("1234",), ("",), (None,)], "text string")
    scores = [r.quality for r in quality_rules.score_quality(rows, model).collect()]
    assert scores == pytest.approx([1 / (1 + np.exp(-x)) for x in (1.0, -1.0, -0.5, -0.5)])


def test_one_label_gives_its_share():
    model = quality_rules.fit_rules(pd.DataFrame({"chars": [1.0, 2.0]}), np.array([1, 1]))
    assert model.rules == [] and model.intercept > 4


def test_toxicity_gradients_match_differences():
    model = toxicity.ToxicityModel.new({"a": 1, "b": 2}, 0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    windows, label = [["a", "b", "cd", "a"], ["b"], ["xyz", "a"]], np.array([1.0, 0.0, 1.0])
    found = toxicity.gradients(model, windows, label)

    def loss() -> float:
        scores = np.concatenate(model.window_scores(model.index(windows)))
        return float(np.logaddexp(0, np.where(label > 0, -scores, scores)).mean())

    for name, weights in model.weights.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), weights.shape)
        kept = weights[place]
        weights[place] = kept + 0.01
        above = loss()
        weights[place] = kept - 0.01
        below = loss()
        weights[place] = kept
        assert found[name][place] == pytest.approx((above - below) / 0.02, abs=2e-4)


def test_toxicity_finds_one_insult_in_a_long_text():
    # "grumblehead" is an insult made up for this test.
    rng = np.random.default_rng(3)
    texts = [made_up("aa", 80, rng) for _ in range(240)]
    labels = np.arange(240) % 3 == 0
    texts = [t.replace(" ", " grumblehead ", 2) if bad else t for t, bad in zip(texts, labels, strict=True)]
    model = toxicity.train_toxicity_model(texts, labels)
    long = made_up("aa", 5000, rng)
    scores = model.scores(pd.Series([long, f"{long} grumblehead {long}", "", None]))
    assert scores[0] < 0.5 < scores[1]
    assert scores[2] == scores[3] and 0 <= scores[2] <= 1


def test_windows_cover_every_word():
    for words in (0, 1, 31, 32, 33, 47, 48, 49, 1000):
        starts = toxicity.windows_of(words)
        assert starts[-1] + toxicity.WINDOW >= words and np.all(np.diff(starts) == toxicity.STRIDE)


def test_models_on_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language_id.fit_language_model(documents).languages == []
    assert quality_rules.fit_quality_rules(documents, labels).rules == []
    model = toxicity.fit_toxicity_model(documents, labels)
    assert toxicity.score_toxicity(documents, model).count() == 0
