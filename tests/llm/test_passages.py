"""Passages repeated inside longer texts, against a search through all runs of words. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from wardline.llm import paragraphs, passages

WORDS = [f"w{i}" for i in range(3000)]


def words(count, seed):
    return random.Random(seed).choices(WORDS, k=count)


def corpus():
    shared = [words(n, 900 + n) for n in (50, 51, 60, 90, 200)]
    rows = [(i, " ".join(words(40 + i, i) + shared[i % 5] + words(70 - i, 100 + i))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "few words"), (None, rows[0][1]), (53, " ".join(words(20000, 53)))]
    # A short common phrase is no passage.
    rows += [(60 + i, " ".join(words(60, 200 + i) + shared[4][:20] + words(60, 300 + i))) for i in range(5)]
    return rows + [(70, " \n".join(shared[1])), (71, "again " * 400)]


def test_every_repeat_of_fifty_words_is_found_and_nothing_short(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, word int, key string")
    got = passages.repeated_runs(docs).collect()
    texts = {i: (t or "").split() for i, t in rows if i is not None}

    def later(size):
        """Documents that hold a run of ``size`` words of an earlier one."""
        seen, found = {}, set()
        for i in sorted(texts):
            runs = {tuple(texts[i][at : at + size]) for at in range(len(texts[i]) - size + 1)}
            found |= {i} if any(run in seen for run in runs) else set()
            seen |= dict.fromkeys(runs)
        return found

    found = {r.doc_id for r in got}
    assert later(passages.GUARANTEE) <= found <= later(passages.PIECE)
    for r in got:
        assert r.kept_doc_id < r.doc_id
        assert texts[r.doc_id][r.first_word : r.first_word + passages.PIECE] == texts[r.kept_doc_id][r.kept_word : r.kept_word + passages.PIECE]


def test_repeated_words_go_and_own_words_stay(spark):
    shared, own = words(80, 1), words(60, 2)
    rows = [(1, " ".join(words(70, 3) + shared)), (2, " ".join(own[:30] + shared + own[30:]) + "\nlast line"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs, paragraphs.all_repeats(docs)).collect()}
    assert set(left) == {2}
    kept = left[2].split()
    assert kept[:30] == own[:30] and kept[-32:] == [*own[30:], "last", "line"]
    assert len(kept) <= 62 + 2 * (passages.GUARANTEE - passages.PIECE)


def test_no_rows_without_repeats(spark):
    docs = spark.createDataFrame([(1, " ".join(words(300, 5)))], "doc_id long, text string")
    assert paragraphs.all_repeats(docs).isEmpty()
    assert passages.repeated_runs(docs.where(F.lit(False))).isEmpty()
