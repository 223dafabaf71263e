"""Language identification: the sum over segmentations against brute force, and accuracy on unseen texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import languages

PIECES = [b" th", b"the", b" the", b"he", b"e", b"is", b" is", b"ab", b"abab", "é".encode(), " é".encode(), b" Big", b"x y"]


def all_ways(data, chance):
    """Probability of a byte string, summed over every way to cut it into pieces."""
    found = [1.0] + [0.0] * len(data)
    for end in range(1, len(data) + 1):
        found[end] = sum(found[start] * chance.get(data[start:end], 0) for start in range(end))
    return found[-1]


def test_words_are_scored_over_all_segmentations():
    vocabulary = languages.Pieces(PIECES)
    assert b" Big" not in vocabulary.all and b"x y" not in vocabulary.all
    chances = np.random.default_rng(3).dirichlet(np.ones(len(vocabulary.all)), 2).T
    model = languages.LanguageModel(["a", "b"], PIECES, np.array([0.5, 0.5]), chances)
    words = ["the", "x", "éthe", "abababab" * 20, "this"]
    for word, found in zip(words, model.scorer()(pa.array(words))):
        data = f" {word}".encode()
        parts = [data[i:i + languages.PART] for i in range(0, len(data), languages.PART)]
        for k in range(2):
            chance = dict(zip(vocabulary.all, chances[:, k]))
            assert found[k] == pytest.approx(sum(math.log(all_ways(p, chance)) for p in parts))


def invented(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_unseen_texts(spark):
    """The two languages are made up of syllables, some of which they share."""
    rng = random.Random(5)
    kinds = {"aa": ["the", "ing", "ab", "is"], "bb": ["éa", "ing", "os", "is"]}
    rows = [(i, invented(rng, kinds[lang], 30), lang, 1.0) for i in range(200) for lang in [rng.choice("ab") * 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    odd = spark.createDataFrame([(900, None, "aa", 0.0), (901, "", None, 0.0), (902, "12 + 3 = 15!", "bb", 0.0), (903, "THE" * 400_000, None, 0.0),
                                 (903, "THE" * 400_000, None, 0.0), (None, "Éaos éa", "aa", 0.0)], docs.schema)
    model = languages.learn_languages(docs.where("doc_id < 100").unionByName(odd.where("text is null")), PIECES)
    assert model.langs == ["aa", "bb"]
    found = languages.identify_languages(docs.where("doc_id >= 100"), model).collect()
    assert len(found) == 100 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    strange = [(r.doc_id, r.lang_pred) for r in languages.identify_languages(odd, model).collect()]
    assert strange == [(900, "und"), (901, "und"), (902, "und"), (903, "aa"), (903, "aa"), (None, "bb")]


def test_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs, PIECES)
    assert [(r.lang_pred, r.score) for r in languages.identify_languages(docs, model).collect()] == [("und", 0.0)] * 2
    assert languages.identify_languages(docs.limit(0), model).count() == 0
