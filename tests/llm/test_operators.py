"""Small made-up texts against plain Python versions, with null, empty, repeated and extra values."""

import datetime as dt
import os
import random
import re
import tempfile
import time
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import (
    components, decontaminate, fertility, language, linedup, neardup, packing, passages, personal_data,
    similar, url_lists)
from pulsegrid.llm.staging import SHUFFLE_CLEANUP, Staging
from pulsegrid.llm.words import text_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, hub string, name string"


def story(seed, n):
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ten", "sur", "va"], rng.integers(1, 4))) for _ in range(n)]


LONG = story(1, 120)
TEXTS = {
    1: " ".join(LONG), 2: " ".join(LONG), 3: " ".join([*LONG[:60], "other", *LONG[61:]]),
    4: " ".join(story(2, 90)), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "one two",
    10: " ".join(story(3, 40) + LONG[20:80] + story(4, 40)), 11: "\n".join(" ".join(story(s, 8)) for s in (5, 6, 5)),
    12: "Ünder ÉTÉ 😀 x" * 3, 13: " ".join(story(7, 6000)),
}


def table(spark, texts):
    rows = [(i, t, "xx" if i % 2 else "yy", None, None, "a", "b", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_follow_the_words():
    texts = ["The cat\x0bsat", None, "", "the", "É the\n"]
    found = {}
    for block in text_words(pa.array(texts)):
        for row, h in zip(block.row.tolist(), block.hash.tolist()):
            found.setdefault(row + block.first, []).append(h)
    words = {i: t.encode().lower().split() for i, t in enumerate(texts) if t}
    assert {i: len(h) for i, h in found.items()} == {i: len(w) for i, w in words.items()}
    names = {}
    for i, h in found.items():
        for word, value in zip(words[i], h):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_components_of_a_chain_and_a_ring(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 22), (22, 20), (30, 30)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert got == {**{i: 1 for i in range(2, 13)}, 21: 20, 22: 20}


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = {i: shingle_set(t, 4) for i, t in TEXTS.items()}
    parent = {i: i for i in TEXTS}
    for _ in TEXTS:
        for a, b in combinations(TEXTS, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, size=4).collect()}
    assert got == {i: (len(sets[i]), parent[i], parent[i] == i) for i in TEXTS}
    assert neardup.near_duplicates(nothing).count() == 0
    assert neardup.drop_near_duplicates(docs).columns == docs.columns


@pytest.fixture
def one_group(spark):
    """Sets of one group: 1 to 4 differ from all others, then come a chain and a pair."""
    base = np.arange(1, 41, dtype=np.uint64)
    sets = {k: base + np.uint64(1000 * k) for k in range(1, 5)}
    sets |= {k: base + np.uint64(4 * (k - 5)) for k in (5, 6, 7)} | {k: base + np.uint64(9000) for k in (8, 9)}
    return spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in sets.items()], "doc_id bigint, items binary")


def test_near_duplicates_apart_from_every_hub_are_linked(spark, one_group):
    buckets = one_group.selectExpr("7L as key", "doc_id", "1L as meetings")
    found = neardup._components(buckets, one_group, 80, Staging(spark, "test"))
    assert dict(map(tuple, found.collect())) == {6: 5, 7: 5, 9: 8}


def test_passages_apart_from_the_hub_are_linked(spark, one_group):
    found = one_group.selectExpr("7L as key", "1L as hub", "doc_id as name")
    sets = one_group.toDF("name", "items")
    component = passages._components(found, found.where("hub != name").drop("key"), sets, Staging(spark, "test"))
    assert dict(map(tuple, component.collect())) == {6: 5, 7: 5, 9: 8}


@pytest.mark.parametrize("slice_members", [2, 512])
def test_slices_of_a_group_all_meet(spark, one_group, monkeypatch, slice_members):
    monkeypatch.setattr(similar, "SLICE_MEMBERS", slice_members)
    members = one_group.selectExpr("7L as key", "doc_id as node", "doc_id as component")
    links = similar.similar_links(members, one_group.toDF("node", "items"), 80)
    assert {tuple(sorted(r)) for r in links.collect()} >= {(5, 6), (6, 7), (8, 9)}


def test_repeated_lines_match_all_pairs(docs, nothing):
    lines = [(i, k, set(line.encode().lower().split()), len(line.encode().split()))
             for i, t in sorted(TEXTS.items()) if t for k, line in enumerate(t.split("\n")) if line.encode().split()]
    expected = {}
    for at, (i, k, words, _) in enumerate(lines):
        expected[i, k] = not any(100 * len(words & w) >= 80 * len(words | w) for _, _, w, _ in lines[:at])
    assert {(r.doc_id, r.line): r.kept for r in linedup.repeated_lines(docs).collect()} == expected
    left = {r.doc_id: r.text for r in linedup.drop_repeated_lines(docs).collect()}
    assert 2 not in left and 3 not in left and left[9] == "one two" and left[5] is None
    assert left[11] == "\n".join(TEXTS[11].split("\n")[:2])
    assert linedup.repeated_lines(nothing).count() == 0


def test_passages_are_found_inside_other_text(docs, nothing):
    got = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {1, 2, 3, 10}
    assert all(r.first_doc_id == 1 for r in got)
    assert passages.repeated_passages(nothing).count() == 0


def test_leaks_survive_replaced_words(spark, docs, nothing):
    passage = story(8, 40)
    changed = [w if k % 10 else "other" for k, w in enumerate(passage)]
    corpus = docs.unionByName(table(spark, {100: " ".join(LONG[:10] + passage), 101: " ".join(changed)}))
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, ""), (4, "one two"), (None, "x")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.start for r in decontaminate.benchmark_leaks(corpus, benchmark).collect()}
    assert got == {(100, 1): 10, (101, 1): 1}
    assert decontaminate.decontaminate(corpus, benchmark).count() == len(TEXTS)
    assert decontaminate.benchmark_leaks(nothing, benchmark).count() == 0
    assert decontaminate.benchmark_leaks(corpus, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("n_words", [6, 7, 13, 15])
def test_leaks_are_found_wherever_the_replaced_words_lie(n_words):
    # Made-up copies of an item in which up to a fifth of the words were replaced.
    item = story(8, n_words)
    places = [p for n in range(n_words // 5 + 1) for p in combinations(range(n_words), n)]
    texts = [" ".join("other" if k in changed else w for k, w in enumerate(item)) for changed in places]
    index = decontaminate.SeedIndex([1], [" ".join(item)])
    found = {r[0]: r[3:] for r in decontaminate.find_leaks(np.arange(len(texts)), pa.array(texts), index)}
    for k, changed in enumerate(places):
        equal = [j not in changed for j in range(n_words)]
        longest = max(b - a for a in range(n_words) for b in range(a + 1, n_words + 1)
                      if equal[a] and equal[b - 1] and 5 * sum(equal[a:b]) >= 4 * (b - a))
        if 5 * longest >= min(65, 4 * n_words):
            assert found[k][0] == longest, changed
        else:
            assert k not in found


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    rows = packing.pack_documents(docs, packing.word_tokenizer(), capacity=512).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(part for _, part in sorted(by_doc[i])), "<u4").tolist() == ids
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    assert packing.pack_documents(nothing, packing.word_tokenizer()).count() == 0


def test_pieces_are_ranked_where_they_are_tokenised(docs):
    ranked = packing.encode_documents(docs, packing.word_tokenizer(), 512, ranked=True)
    places = [(r._part, r.length, r._rank) for r in ranked.collect()]
    assert len(set(places)) == len(places)
    own = [{k: v for k, v in r.asDict().items() if k not in ("sequence_id", "offset")} for r in packing.pack_pieces(ranked, 512).collect()]
    assert sorted(own, key=str) == sorted((r.asDict() for r in packing.encode_documents(docs, packing.word_tokenizer(), 512).collect()), key=str)


@pytest.mark.parametrize("capacity, n", [(10, 60), (64, 2000), (512, 0)])
def test_plan_places_every_piece_near_the_lower_bound(capacity, n):
    lengths = np.random.default_rng(n).integers(1, capacity + 1, n)
    slots = packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1))
    sequences = int(slots.sequence.max(initial=-1)) + 1
    assert sequences <= 1.1 * -(-lengths.sum() // capacity) + 1


def test_language_forward_sum_matches_enumeration():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba"]
    chance = np.array([[.1], [.2], [.3], [.05], [.07], [.11], [1e-3]])

    def ways(text):
        return 1.0 if not text else sum(
            (chance[pieces.index(text[:k]), 0] if text[:k] in pieces else 1e-3 if k == 1 else 0) * ways(text[k:])
            for k in range(1, len(text) + 1))

    words = ["a", "abab", "xbab"]
    got = np.exp(language.word_scores(language.Lattice(pieces), chance, words))[:, 0]
    assert np.allclose(got, [ways("▁" + w) for w in words])


def test_language_of_held_out_texts(spark, docs, nothing):
    speech = {"xx": ["der", "und", "nicht", "schule", "ich"], "yy": ["the", "and", "with", "school", "over"]}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(speech[lang], 12)), lang) for i in range(60) for lang in speech]
    model = language.train(spark.createDataFrame(rows[:80], "doc_id bigint, text string, lang string"), language.piece_vocabulary())
    judged = language.identify(spark.createDataFrame(rows[80:], "doc_id bigint, text string, lang string"), model)
    assert judged.where("lang = lang_pred and lang_score > 0.9").count() == 40
    unclear = {r.doc_id for r in language.identify(docs, model).where("lang_pred = 'und'").collect()}
    assert unclear == {5, 6, 7}
    empty = language.train(nothing, language.piece_vocabulary())
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_fertility_base_measures(docs, nothing):
    for r in fertility.judge(docs, language.piece_vocabulary()).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (len(words) < 10) or r.n_repeat_words
        assert not (r.base_failed and r.kept)
    assert fertility.judge(nothing, language.piece_vocabulary()).count() == 0


def test_personal_data_rules(spark, nothing):
    # Invented addresses and numbers.
    text = "😀 ann@mail.example.org, 10.0.0.256 10.0.0.25 4111 1111 1111 1111 +1 (017) 555-7713 4111 1111 1111 1112"
    rows = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (4, "9" * 5000)], "doc_id bigint, text string")
    found, spans = personal_data.find_personal_data(rows)
    got = sorted((r.kind, text[r.start:r.end]) for r in spans.join(found.where("doc_id = 1"), "row").collect())
    expected = [("email", "ann@mail.example.org"), ("ip", "10.0.0.25")]
    assert [g for g in got if g[0] in ("email", "ip")] == sorted(2 * expected)
    assert found.count() == 5 and spans.join(found.where("doc_id > 1"), "row").count() == 0
    assert personal_data.find_personal_data(nothing)[1].count() == 0


def test_staged_tables_leave_no_shuffle_files(spark):
    def files():
        # Spark may be removing folders meanwhile.
        places = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
        return {f for place in places for m in Path(place).glob("blockmgr-*") for _, _, names in os.walk(m) for f in names if f.startswith("shuffle_")}

    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    staged = Staging(spark, "test").put(spark.range(1000).repartition(7, "id").groupBy((F.col("id") % 5).alias("key")).count())
    ends = time.time() + 10
    while (left := files() - before) and time.time() < ends:
        time.sleep(0.1)
    assert not left and staged.count() == 5 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting


def test_lists_are_judged_at_fetch_time(spark):
    day = lambda d: dt.date(2024, 1, d)
    entries = spark.createDataFrame([
        ("ads", "Bad.example", day(5), True), ("ads", "bad.example", day(10), False), ("ads", "bad.example", day(10), None),
        ("spam", "ok.example/x", day(1), True), ("spam", None, day(1), True)], "list_name string, pattern string, listed_on date, blocked boolean")
    visits = [("http://www.bad.example/", 4, []), ("http://www.bad.example/", 5, ["ads"]), ("http://BAD.example", 10, []),
              ("https://ok.example/x/y?q", 2, ["spam"]), ("https://ok.example/xy", 2, []), (None, 2, []), ("nonsense", 2, [])]
    captures = spark.createDataFrame([(i, u, dt.datetime(2024, 1, d)) for i, (u, d, _) in enumerate(visits)],
                                     "page_id bigint, url string, fetched_at timestamp")
    got = {r.page_id: (r.lists, r.kept) for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {i: (lists, not lists) for i, (_, _, lists) in enumerate(visits)}
    assert url_lists.judge_captures(captures, entries.limit(0)).where("kept").count() == len(visits)


def test_random_lines_are_linked_as_by_all_pairs(spark):
    # Made-up lines of few different words, so that most have several partners and share rare ones.
    rng = random.Random(5)
    texts = {}
    for i in range(150):
        lines = [[f"w{min(int(rng.expovariate(0.08)), 60)}" for _ in range(rng.choice((1, 2, 4, 5, 9, 20)))] for _ in range(4)]
        if i % 3:
            near = texts[i - 1].split("\n")[0].split()
            near[rng.randrange(len(near))] = rng.choice(("w1", f"once{i}"))
            lines[2] = near
        texts[i] = "\n".join(map(" ".join, lines))
    lines = {(i, k): line for i, t in texts.items() for k, line in enumerate(t.split("\n"))}
    sets = {line: set(line.split()) for line in lines.values()}
    similar = {a: {b for b in sets if b != a and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])} for a in sets}
    first = {}
    for place in sorted(lines):
        first.setdefault(lines[place], place)
    expected = {p: (len(similar[x]), min([first[x], *(first[y] for y in similar[x])])) for p, x in lines.items()}
    got = linedup.repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line): (r.n_links, (r.first_doc_id, r.first_line)) for r in got} == expected
    assert sum(n for n, _ in expected.values()) > 50


def test_words_of_lines_are_ordered_exactly():
    rng = np.random.default_rng(5)
    line, rank = rng.integers(0, 9, 500), rng.integers(0, 3, 500).astype(np.uint8)
    # The second set of words differs in the last bits only.
    for word in (rng.integers(0, 1 << 63, 500).astype(np.uint64), rng.integers(0, 4, 500).astype(np.uint64)):
        for lines in (line, line + (1 << 21)):
            order, expected = linedup._rarest_first(lines, rank, word), np.lexsort((word, rank, lines))
            assert all((v[order] == v[expected]).all() for v in (lines, rank, word))


def test_members_that_share_a_slot_are_found():
    members = np.arange(1, 2000, 2, dtype=np.uint64)
    numbers = np.arange(1, 2100, dtype=np.uint64)
    assert (linedup._Members(members).has(numbers) == np.isin(numbers, members)).all()


def test_lines_are_cut_from_their_own_text_only(spark):
    # Made-up documents: repeated ids, a missing text, and columns named like those the job adds.
    a, b, c, d = (" ".join(story(s, 9)) for s in (21, 22, 23, 24))
    rows = [(1, a + "\n" + b, 1), (2, c, 2), (2, a + "\n" + d, 3), (2, None, 4), (None, a, 5), (3, "x y\nx y\n" + c + "\nz", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut_lines long").withColumn("CUT_ID", F.lit("own"))
    left = {r.cut_lines: r.text for r in linedup.drop_repeated_lines(docs).where("CUT_ID = 'own'").collect()}
    assert left == {1: a + "\n" + b, 2: c, 3: d, 4: None, 5: a, 6: "x y\nx y\nz"}


def test_copies_leave_no_scraps(spark):
    lines = [" ".join(story(s, 12)) for s in range(30, 40)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines[:9], "an ending of its own"])), (3, "\n".join([lines[0], "own words"] + [" ".join(story(50, 20))]))],
                                 "doc_id long, text string")
    assert {r.doc_id: len(r.text.split()) for r in linedup.drop_repeated_lines(docs).collect()} == {1: 120, 3: 22}


def test_language_columns_of_the_input_are_kept(docs):
    named = docs.select("doc_id", "text", "lang", F.lit("own").alias("lang_pred"), F.lit("own").alias("lang_score"))
    kept = language.keep_identified(named, language.piece_vocabulary())
    assert kept.columns == named.columns and {(r.lang_pred, r.lang_score) for r in kept.collect()} == {("own", "own")}


def test_trees_learn_from_every_candidate(spark):
    # Made-up candidates, not personal data.
    known = spark.range(60_000).selectExpr("id as row", "'card' as kind", "0L as start", "19L as end", "cast(4000000000000 + id as string) as match",
                                           "'no ' as before", "id % 3 = 0 as confirmed")
    counted = personal_data.examples(known).groupBy("label").agg(F.sum("n").alias("n"))
    assert {r["label"]: r["n"] for r in counted.collect()} == {0.0: 40_000, 1.0: 20_000}
