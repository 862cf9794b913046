"""The byte network: slopes against finite differences, windows, and accuracy on
texts that it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from halftime.llm import language
from halftime.llm.language import LanguageModel, fit_languages, label_languages
from halftime.llm.words import text_buffer

SCHEMA = "doc_id long, text string, lang string, language string, score string"


def test_slopes_match_finite_differences(monkeypatch):
    monkeypatch.setattr(language, "MARGIN", 2)
    rng = np.random.default_rng(3)
    model = LanguageModel.draw(["a", "b", "c"], rng, hidden=3)
    for part in (model.forwards, model.backwards):
        part.symbols, part.state, part.inner = (a.astype(np.float64) for a in (part.symbols, part.state, part.inner + 0.1))
    model.output = rng.normal(size=model.output.shape)
    windows, sizes, labels = rng.integers(0, 257, (9, 4)), np.array([5, 3, 5, 1]), np.array([0, 2, 1, 1])
    slopes = model.loss_gradients(windows, sizes, labels)[1]
    for array, slope in zip(model.arrays(), slopes):
        places = np.argwhere(slope != 0)
        assert len(places)
        for place in map(tuple, places[rng.permutation(len(places))[:12]]):
            value, found = array[place], []
            for step in (1e-5, -1e-5):
                array[place] = value + step
                found.append(model.loss_gradients(windows, sizes, labels)[0])
            array[place] = value
            assert (found[0] - found[1]) / 2e-5 == pytest.approx(slope[place], abs=1e-7)


def test_windows_cover_every_byte_once():
    texts = ["", "é" * 100, "x", "y" * 128, "z" * 1000]
    data, offsets = text_buffer(pa.array(texts))
    text, start, sizes = language.text_windows(offsets)
    symbols = language.window_symbols(data, offsets, text, start)
    inner = symbols[language.MARGIN : -language.MARGIN]
    for i, expected in enumerate(texts):
        found = b"".join(bytes(inner[:n, at].tolist()) for at, n in enumerate(sizes) if text[at] == i)
        assert found == expected.encode()
    # Margins hold the neighbouring bytes, or the outside symbol.
    assert symbols[language.MARGIN - 1, text == 4].tolist() == [256] + [ord("z")] * 7


def test_languages_of_unseen_texts(spark):
    # Made-up languages: each has its own syllables, some of them shared.
    draw = random.Random(2)
    syllables = {"aa": ["lo", "mi", "ta", "ré"], "bb": ["sch", "ung", "ta", "kei"], "cc": ["ón", "lo", "ñu", "dad"]}
    word = lambda lang: "".join(draw.choice(syllables[lang]) for _ in range(draw.randint(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(draw.randint(5, 60))), lang, "x", None) for i in range(360) for lang in [list(syllables)[i % 3]]]
    odd = [(900, None, "aa", None, None), (901, "", None, None, None), (902, "12 34 !?", "bb", None, None), (903, rows[0][1] * 200, None, None, None), (904, rows[1][1].upper(), None, None, None)]
    frame = spark.createDataFrame(rows + odd + rows[:2], SCHEMA)
    model = fit_languages(frame.where("doc_id < 240 or doc_id > 899"), steps=120)
    got = label_languages(frame, model)
    assert got.columns == ["doc_id", "text", "lang", "language", "score", "language_score"]
    found = {r.doc_id: r for r in got.collect()}
    unseen = [found[i].language == found[i].lang for i in range(240, 360)]
    assert sum(unseen) >= 0.95 * len(unseen) and all(0 <= r.language_score <= 1 for r in found.values())
    assert [(found[i].language, found[i].language_score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903].language == "aa" and found[904].language == "bb"


def test_no_labels_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a text", None, None, None)], SCHEMA)
    assert fit_languages(frame) is None
    assert [r.language for r in label_languages(frame, None).collect()] == ["und"]
    only = fit_languages(spark.createDataFrame([(1, "a text", "xx", None, None)], SCHEMA), steps=2)
    assert label_languages(frame.limit(0), only).collect() == []
    assert [r.language for r in label_languages(frame, only).collect()] == ["xx"]
