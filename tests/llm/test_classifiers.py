"""Quality and language: accuracy on texts that were held out, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from regkit.llm import language, quality
from tests.llm.rows import ODD_ROWS, no_documents, odd_documents

WORDS = {
    "en": "the of and to in is that it was for on are with as his they at be this from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y los se del las un por con una su para es al lo como".split(),
}


def _text(rng: random.Random, language_name: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[language_name]) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, rng.randint(3, 60)), lang) for i in range(300) for lang in [rng.choice(list(WORDS))]]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(df.where("doc_id < 150"), per_language=40)
    out = language.add_languages(df.where("doc_id >= 150").select("doc_id", "text"), model).collect()
    truth = {i: lang for i, _, lang in rows}
    assert sum(r.lang_pred == truth[r.doc_id] for r in out) / len(out) > 0.97
    assert all(0 <= r.score <= 1 for r in out)


def test_codewords_differ_and_correct_errors():
    for n in (2, 3, 4, 7, 40):
        codes = language.codewords(n)
        distances = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert codes.shape[0] == n and min(distances) >= (1 if n == 2 else 2 if n == 3 else 4)


def test_language_of_odd_rows(spark):
    model = language.learn_languages(odd_documents(spark))
    out = language.add_languages(odd_documents(spark), model).collect()
    assert len(out) == len(ODD_ROWS)
    assert {r.lang_pred for r in out if not (r.text or "").strip()} == {"und"}
    empty = language.learn_languages(no_documents(spark))
    assert {r.lang_pred for r in language.add_languages(odd_documents(spark), empty).collect()} == {"und"}


def test_noisy_texts_score_low(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text, good = _text(rng, "en", rng.randint(20, 200)), rng.random() < 0.7
        rows.append((i, text if good else " | ".join(w.upper() + "!!" for w in text.split()), int(good)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.learn_quality(df, df.where("doc_id < 300"), per_class=80)
    out = quality.add_quality(df.where("doc_id >= 300"), model).collect()
    assert all(0 <= r.score <= 1 for r in out)
    assert sum((r.score >= 0.3) == bool(r.quality) for r in out) / len(out) > 0.97


def test_fits_of_separable_and_skewed_samples_settle():
    rng = np.random.default_rng(4)
    for seed in range(40):
        n = int(rng.integers(6, 400))
        y = (rng.random(n) < (0.02, 0.5, 0.98)[seed % 3]).astype(float)
        z = np.clip(np.column_stack([y * rng.choice([1, 30]) + rng.normal(0, 0.1, n), rng.normal(0, 3, n)]), -4, 4)
        x = np.column_stack([np.ones(n), z, z**2, z[:, :1] * z[:, 1:]])
        weights = quality._logistic(x, y)
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * np.append(0, weights[1:])
        assert np.abs(slope).max() < 0.01


def test_numerals_are_no_letters():
    model = language.LanguageModel([("the cat and the dog", "en"), ("der Hund und die Katze", "de")])
    assert {model.predict(text)[0] for text in ("½ ²", "Ⅷ 12_", "", None)} == {"und"} and model.predict("½ und")[0] != "und"


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(2, 1), (4, 0), (5, 1), (99, 0), (None, 1)], "doc_id bigint, quality int")
    for labelled in (labels, labels.limit(0)):
        model = quality.learn_quality(odd_documents(spark), labelled)
        out = quality.add_quality(odd_documents(spark), model, out_col="p").collect()
        assert len(out) == len(ODD_ROWS) and all(0 <= r.p <= 1 for r in out)
        assert {r.score for r in out} == {"x", None}
