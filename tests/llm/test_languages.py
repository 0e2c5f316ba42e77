"""Cross-parsing against a plain search in the sample, and languages of held-out texts.

All languages here are made up for the test: each has its own syllables.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from wardline.llm import languages

OWN = random.Random(6)
SYLLABLES = {"aa": ["ba", "lo", "mi", "té"], "bb": ["ba", "krs", "ont", "lo"], "cc": ["жи", "ло", "ма", "би"]}


def text(lang, words):
    return " ".join("".join(OWN.choice(SYLLABLES[lang]) for _ in range(OWN.randint(1, 4))) for _ in range(words))


def phrases(sample, given):
    """Longest substrings of the sample, one after the other; a symbol the sample lacks is one phrase."""
    count = at = 0
    while at < len(given):
        size = 1
        while at + size < len(given) and given[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_the_longest_matches():
    for seed in range(40):
        own = random.Random(seed)
        sample = bytes(own.choice([1, 2, 3]) for _ in range(own.randint(1, 60)))
        given = [bytes(own.choice([1, 2, 3, 4]) for _ in range(40)) for _ in range(5)]
        counter = languages.PhraseCounter(np.frombuffer(sample, np.uint8), 5)
        lanes = np.array([list(g) for g in given], np.uint8).T
        assert counter.count(lanes).tolist() == [phrases(sample, g) for g in given]


def test_languages_of_texts_not_learned(spark):
    rows = [(i, text(lang, 3 + i % 40), lang) for i in range(300) for lang in [OWN.choice("aabbcc"[::2]) * 2]]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, " 12 ²!\n", "cc"), (1003, text("cc", 30000), None), (1004, rows[0][1], None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, lang string, score int")
    samples = languages.learn(docs.where(F.col("doc_id") % 3 > 0))
    assert [name for name, _ in samples] == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in languages.identify(docs, samples).collect()}
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i].lang_pred == lang for i, _, lang in rows if i % 3 == 0) >= 95
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "cc"]
    assert got[1004].lang_pred == rows[0][2] and all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learned_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert languages.learn(docs) == ()
    assert [tuple(r) for r in languages.identify(docs, ()).collect()] == [(1, "und", 0.0)]
    assert languages.identify(docs.limit(0), ()).isEmpty()
