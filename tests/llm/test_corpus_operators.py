"""Each corpus operator against a library, a brute-force version or an exact round trip.

All texts and vectors are made up for the tests. They hold null, empty, repeated and very long
texts and columns with clashing names.
"""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import class_model, html_text, jaccard_join, line_runs, neighbours, packed_ids
from wardline.llm import paragraphs, pieces, quality, regions, tiling
from wardline.llm.regions import links

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choice("abcdeéßn") for _ in range(RANDOM.randint(1, 9))) for _ in range(900)]


def text(count, seed):
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(count))


def changed(base, places):
    words = base.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


BASE = text(200, 1)
TEXTS = [None, "", " \n\t", "one", "one two", "One TWO", BASE, BASE.upper().replace("É", "é").replace("SS", "ß"), changed(BASE, [3]),
         changed(BASE, [3, 90]), changed(BASE, range(0, 200, 9)), text(60, 2), text(60, 2), text(9000, 3), "x" * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "key", 1, "left") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n int, gone string")


def word_set(value, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(sets, percent):
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_linked_documents_are_those_of_all_pairs(docs, size, percent):
    sets = {i: word_set(t, size) for i, t in enumerate(TEXTS)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), g) for i, g in groups_of(sets, percent).items()}


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in groups_of({i: word_set(t, 5) for i, t in enumerate(TEXTS)}, 80).items() if i == g}


def test_links_inside_a_large_region_are_complete():
    own = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.where(own.random(100) < own.choice([0.0, 0.04, 0.2]), own.integers(1000, 10**6, 100), base)).astype(np.uint64) for _ in range(400)]
    want = groups_of({i: set(s.tolist()) for i, s in enumerate(sets)}, 80)
    got = {i: i for i in range(400)}
    for a, b in links(sets, 80):
        old, new = max(got[a], got[b]), min(got[a], got[b])
        got = {i: new if g == old else g for i, g in got.items()}
    assert got == want


def test_pieces_are_those_of_the_library(docs):
    import sentencepiece

    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.decode_texts(pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids)
    assert {tuple(r) for r in pieces.encode_and_decode(docs, model).collect()} == {tuple(r) for r in rows}


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = packed_ids.read_tokenizer()
    tokens = packed_ids.tokenize(docs, tokenizer, 2, f"{tmp_path}/plain")
    code = packed_ids.corpus_code(tokens)
    packed_ids.write_ids(tokens, code, f"{tmp_path}/packed")
    start, library = 0, Tokenizer.from_str(tokenizer)
    for row in packed_ids.read_ids(spark, f"{tmp_path}/packed", code).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_code_lengths_stay_within_the_limit():
    lengths = packed_ids.code_lengths(np.array([2**k for k in range(30)]), 8)
    assert lengths.max() == 8 and (0.5 ** lengths).sum() == 1


def test_benchmark_items_are_found_in_any_order(spark, docs):
    words = text(40, 8).split()
    moved = " ".join(["start", *words[20:], "between", *words[:20], "end"])
    more = spark.createDataFrame([(50, " ".join(words)), (51, moved), (52, " ".join(words[:20])), (None, moved)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "")], "item_id long, text string")
    all_docs = docs.select("doc_id", "text").unionAll(more)
    found = {(r.doc_id, r.item_id) for r in tiling.contaminated(all_docs, items).collect()}
    assert found == {(50, 7), (51, 7), (None, 7)}
    assert tiling.without_benchmark(docs, items).count() == len(TEXTS)


def test_later_runs_of_lines_go(spark):
    run = "\n".join(f"line {i} of a run" for i in range(6))
    rows = [(1, f"first\n{run}\nend"), (2, f"second\n\n{run}\nother"), (3, run), (4, None), (5, ""), (6, "first\nalone"), (None, run)]
    kept = line_runs.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("gone", F.lit(1)))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (1, rows[0][1]), (2, "second\n\nother"), (4, None), (5, ""), (6, "first\nalone"), (None, run)}


def test_long_lines_and_short_runs_go_whatever_stands_around(spark):
    long, pair = text(60, 20), text(30, 21) + "\n" + text(30, 22)
    rows = [(1, f"a\n{long}\nb\n{pair}\nc"), (2, f"d\n{long}\ne"), (3, long), (4, f"f\n{pair}\ng"), (5, "a\nother\nb")]
    got = line_runs.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: sorted(r.gone) for r in got} == {2: [1], 3: [0], 4: [1, 2]}


def test_a_run_goes_whole_though_its_start_stood_elsewhere_before(spark):
    runs = [[f"{name} {i}" for name in "xyzw"] for i in range(16)]
    rows = [row for i, run in enumerate(runs) for row in (
        (i, "\n".join([*run[:2], f"other {i}"])), (100 + i, "\n".join(run)), (200 + i, "\n".join(run)))]
    got = {r.doc_id: sorted(r.gone) for r in line_runs.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {100 + i: [0, 1] for i in range(16)} | {200 + i: [0, 1, 2, 3] for i in range(16)}


def test_repeated_passages_stay_once(spark):
    passage = text(60, 9)
    rows = [(1, "a\n" + passage), (2, changed(passage, [30]) + "\nb"), (3, text(60, 10)), (4, None), (5, passage)]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == {(2, 0, 1, 1), (5, 0, 1, 1)}


def test_passages_of_short_lines_are_found(spark):
    passage = "\n".join(text(9, 40 + i) for i in range(12))
    rows = [(1, text(30, 60) + "\n" + passage), (2, "own words\n" + passage + "\nand an end"), (3, "\n".join(text(9, 70 + i) for i in range(12)))]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in got} == {(2, 1)} and len({r.line for r in got}) >= 6


def test_regions_too_large_for_a_task_keep_all_links(spark, monkeypatch):
    measure, split = regions._measure, []
    monkeypatch.setattr(regions, "LARGEST", 8)
    monkeypatch.setattr(regions, "_measure", lambda *given: split.append(1) or measure(*given))
    texts = [changed(BASE, range(i % 5, 200, 20 + 9 * i)) for i in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = groups_of({i: word_set(t, 5) for i, t in enumerate(texts)}, 80)
    assert {r.doc_id: r.component_id for r in jaccard_join.link_documents(docs).collect()} == want
    assert split


def test_chance_hits_do_not_chain_groups_of_marks(spark):
    shared = {1: [1, 2, 3], 2: [3, 4], 3: [1, 2, 3], 4: [4, 5], 5: [9], 6: [2, 1, 1]}
    marks = spark.createDataFrame([(mark, key) for mark, keys in shared.items() for key in keys], "mark long, key long")
    groups = regions.mark_groups(marks).groupBy("region").agg(F.sort_array(F.collect_list("key")).alias("keys")).collect()
    assert sorted(r["keys"] for r in groups) == [[1, 2], [1, 2, 3], [3, 4], [4, 5]]


def test_rows_ahead_of_a_join_are_few_and_miss_none(spark):
    rows = spark.range(-50000, 50000).withColumn("text", F.col("id").cast("string")).unionByName(
        spark.sql("SELECT CAST(NULL AS long) AS id, 'none' AS text"))
    wanted = spark.range(-50000, 50000, 37).where("id % 2 = 0")
    kept = regions.probably_in(rows, wanted, "id")
    assert kept.columns == rows.columns and kept.count() < 12000
    assert kept.join(wanted, "id").count() == wanted.count()
    assert regions.probably_in(rows, wanted.limit(0), "id").isEmpty()


def test_rows_that_share_a_doc_id_keep_their_own_text(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, "unlike " * 3 + " ".join(f"other{i}" for i in range(40))), (2, None), (2, text), (2, "short"), (3, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    linked = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in jaccard_join.link_documents(docs).collect()}
    assert linked[(2, 36)] == linked[(3, 37)] == 2 and linked[(1, 39)] == 1
    repeats = paragraphs.repeated_paragraphs(docs)
    assert [tuple(r) for r in repeats.collect()] == [(3, 0, 2, 0)]


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    own = random.Random(2)
    left, right = [f"l{i}" for i in range(30)], [f"r{i}" for i in range(30)]
    rows = [(i, " ".join(own.choice(left) + " " + own.choice(right) for _ in range(20))) for i in range(200)] + [(999, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = class_model.score_texts(table, F.col("doc_id") % 5 == 0).collect()
    assert len(scores) == 201
    held = [r for r in scores if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 100


def test_class_model_learns_the_neighbours_of_rare_words(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 6)
    own = random.Random(3)
    left, right = [f"l{i}" for i in range(60)], [f"r{i}" for i in range(60)]
    often = lambda side: own.choice(side[:3] if own.random() < 0.4 else side)
    rows = [(i, " ".join(often(left) + " " + often(right) for _ in range(20))) for i in range(200)]
    scores = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0).collect()
    held = [r for r in scores if r.held_out]
    # Knowing on which side each word stands is worth nearly log10(2) a word.
    assert sum(r.score - r.base_score for r in held) > 0.2 * sum(r.n_tokens for r in held)


def test_toxic_documents_are_rejected(spark):
    rows = [(i, text(80, i) + (" vile" * 2 if i % 3 == 0 else ""), i % 3) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, third int")
    labels = table.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), (F.col("third") == 0).cast("int").alias("toxic"))
    kept = {r.doc_id for r in quality.select_documents(table, quality.train(table, labels)).collect()}
    right = sum((i in kept) == (i % 3 > 0) for i in range(300, 400))
    assert right >= 95


def test_main_text_of_a_page(spark):
    page = ("<nav><a href=1>Home</a></nav><article><h1>A &amp; B</h1><p>It is the text of the page and\n it goes on for a while, as it should."
            "<p>Short.</article><div class='comments'><p>I think that it is not the text of the page, but who is to say.</p></div>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B It is the text of the page and it goes on for a while, as it should. Short.", 2: "", 3: "", 4: ""}


def test_nearest_vectors_are_those_of_all_pairs(spark):
    own = np.random.default_rng(1)
    rows = [(i, own.normal(size=8).tolist()) for i in range(400)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    rows += [(500 + i, rows[0][1]) for i in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    valid = {i: np.array(v) for i, v in rows if i not in (400, 401, 402, 403)}
    got = {}
    for r in neighbours.search(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {0, 100, 200, 300, 500}
    want = {q: sorted((np.sqrt(((v - valid[q]) ** 2).sum()), i) for i, v in valid.items() if i != q)[:10] for q in got}
    assert got[0] == [i for _, i in want[0]]
    assert sum(len(set(got[q]) & {i for _, i in want[q]}) for q in got) >= 45


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert jaccard_join.link_documents(none).isEmpty()
    assert paragraphs.repeated_paragraphs(none).isEmpty()
    assert line_runs.without_repeated_lines(none).isEmpty()
    assert class_model.score_texts(none, F.lit(False)).isEmpty()
    assert quality.select_documents(docs, quality.train(docs, labels)).count() == len(TEXTS)
    assert neighbours.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()
