"""Resampling, main text of pages and token alignment against plain Python versions, on small made-up rows."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from pulsegrid.llm import html_text, resampling, token_alignment

DOCS = "doc_id bigint, text string, score string, rank string, block string, n_a string"
TEXTS = {
    1: "The cat sat on the mat. " * 9, 2: "Zebras  graze\nat dawn\r\n while   lions sleep. " * 8, 3: None, 4: "", 5: " \n\t ",
    6: "one two", 7: "Ünder ÉTÉ 😀 x7" * 6, 8: "a b c d e f g h i j k l m n o p q r s t", 9: "trailing space ", 10: "  leading",
    11: "<|endoftext|> </s> <0x41> don't I'll", 12: "odd ▁ mark", 13: "x" * 3000, 14: "the cat " * 5000, 15: "ｆｕｌｌ　width\x1c sep \x00 nul",
}
TARGET = ["The cat sat.", None, "", "Lions graze at dawn, lions sleep"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in TEXTS.items()], DOCS).repartition(3).cache()


def runs(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most, portion", [(1, 1 << 18), (3, 2), (2, 7)])
def test_resampling_matches_a_plain_version(spark, docs, monkeypatch, most, portion):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", portion)
    monkeypatch.setattr(resampling, "JOINED_BYTES", 200)
    buckets = 50

    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = Counter(bucket(f) for t in TEXTS.values() for f in runs(t, most)[1])
    t = Counter(bucket(f) for text in TARGET for f in runs(text, most)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    wanted = {}
    for i, text in TEXTS.items():
        n_words, features = runs(text, most)
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        wanted[i] = [n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in wanted if wanted[i][0] >= 20), key=lambda i: (-wanted[i][3], i))
    for rank, i in enumerate(order[:len(order) * 60 // 100]):
        wanted[i][4] = rank + 1

    target = spark.createDataFrame([(text, "x") for text in TARGET], "text string, doc_id string")
    got = resampling.resample(docs, target, percent=60, buckets=buckets, max_words=most)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in got.collect()} == wanted


def test_equal_scores_are_ranked_by_id(spark):
    scored = spark.createDataFrame([(i, 30, 1, 0, i % 3) for i in range(20)] + [(99, 3, 1, 0, 9)],
                                   "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")
    got = {r.doc_id: r["rank"] for r in resampling.rank_highest(scored, 50, 20).collect()}
    order = sorted(range(20), key=lambda i: (-(i % 3), i))[:10]
    assert got == {**dict.fromkeys([*range(20), 99]), **{i: n + 1 for n, i in enumerate(order)}}


def test_resampling_of_empty_tables(spark, docs):
    none = docs.limit(0)
    assert resampling.resample(none, none).count() == 0
    assert {r["weight"] for r in resampling.resample(docs, none).where("n_features = 0").collect()} == {0}


LONG = "A sentence that is long enough to be the body of an article, with words in it. "
FURNITURE = ('<div class="ad">Buy now, cheap offers for everybody who reads this page today</div>',
             "<!-- <p>hidden</p> -->", '<aside class="x"><p>Read also: ten other stories that you must not miss</p></aside>',
             '<form action="/s"><label>Your name and your address</label><input value="x"></form>',
             "<script>var t = '</p><p>code</p>';</script>", "<style>p { color: red }</style>",
             '<div id="cookie-notice">We use cookies to make this page better for all of its readers.</div>')
PAGES = {
    # An article element, with furniture around and inside it.
    1: ("<html><head><title>T</title></head><body><header>Site name</header><nav><ul><li><a href='/'>Home</a></ul></nav><article>"
        f"<h1>Head &amp; tail</h1><p><b>First\n  part</b> <i>x</i><br>two<p>Short.{''.join(FURNITURE)}<p>a &lt; b &copy;&nbsp;c"
        "<section class='comments'><article><p>Reader: I disagree with all of this</p></article></section></article><footer>(c)</footer>",
        "Head & tail\nFirst part x two\nShort.\na < b © c"),
    # Only divisions: the text is where lines are long.
    2: (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><div><a href=3>Sport</a></div><div>Title of it</div><div>{LONG}</div>"
        f"<div>Yes.</div><div>{LONG * 2}</div>{FURNITURE[0]}<div>{LONG}</div><ul><li><a href=4>More</a><li><a href=5>Next</a></ul>",
        "\n".join(["Title of it", LONG.strip(), "Yes.", (LONG * 2).strip(), LONG.strip()])),
    3: (None, ""), 4: ("", ""), 5: ("<nav>only a menu</nav>", ""), 6: ("plain text", "plain text"),
    7: (f"<body class='has-sidebar'><main><div class=post-header><h1>One</h1></div><p title='a > b'>{LONG}</p><p>cut off &amp", f"One\n{LONG.strip()}\ncut off &"),
    8: ("<article><p>" + "word " * 30000 + "</p><p>end</article>", ("word " * 30000).strip() + "\nend"),
    9: ("<article><p>before <span class='advert'>Ad <span>here</span> now</span>after</p></article>", "before after"),
}


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}", html, "text") for i, (html, _) in PAGES.items()] * 2,
                                  "page_id bigint, url string, html string, text string")
    got = html_text.extract_main_text(pages).collect()
    assert len(got) == 2 * len(PAGES)
    for row in got:
        assert (row.page_id, row.text) == (row.page_id, PAGES[row.page_id][1])
        assert row.n_chars == len(row.text)
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_windows_find_where_an_article_ends():
    """A page without telling markup: short lines that follow each other at a distance are not part of the text."""
    menu = "".join(f"<li><a href='/{i}'>Entry number {i}</a></li>" for i in range(9))
    html = f"<ul>{menu}</ul>" + f"<div>{LONG}</div>" * 3 + f"<ul>{menu}</ul><div>Imprint</div>"
    assert html_text.main_text(html) == "\n".join([LONG.strip()] * 3)


def random_ends(rng, total):
    return np.unique(np.append(rng.integers(1, total, rng.integers(0, total)), total))


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_merging_links_all_overlapping_tokens(piece):
    rng = np.random.default_rng(piece)
    for _ in range(40):
        total = int(rng.integers(2, 40))
        a, b = random_ends(rng, total), random_ends(rng, total)
        got = token_alignment.merge_ends(a, b, piece)
        start_a, start_b = [0, *a[:-1]], [0, *b[:-1]]
        wanted = [(i, j) for i in range(len(a)) for j in range(len(b)) if start_a[i] < b[j] and start_b[j] < a[i]]
        assert list(zip(got.a.tolist(), got.b.tolist())) == wanted
        assert [int(a[i]) for i in got.a[got.closes]] == sorted(set(a.tolist()) & set(b.tolist()))


def test_alignment_matches_whole_text_tokenising(docs, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 300)
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(shown)))}

    def ends(ids, spell):
        return np.cumsum([len(spell(i)) for i in ids]).tolist(), b"".join(map(spell, ids))

    links, base = {}, {}
    for doc, text in TEXTS.items():
        links[doc], base[doc] = [], (0, 0, 0, 0, "")
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        end_a, joined_a = ends(a, lambda i: bytes(alphabet[c] for c in first.id_to_token(i)))
        end_b, joined_b = ends(b, lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                               else second.id_to_piece(i).replace("▁", " ").encode())
        if not joined_a == joined_b == (" " + text).encode():
            continue
        groups, i, j = [], 0, 0
        for end in sorted(set(end_a) & set(end_b)):
            i2, j2 = end_a.index(end) + 1, end_b.index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            links[doc] += [(a[x], b[y]) for x in range(i, i2) for y in range(j, j2)
                           if max([0, *end_a][x], [0, *end_b][y]) < min(end_a[x], end_b[y])]
            i, j = i2, j2
        base[doc] = len(a), len(b), len(groups), len(links[doc]), sha256(";".join(groups).encode()).hexdigest()
    held = Counter(pair for one in links.values() for pair in set(one))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    wanted = {i: (*base[i][:4], sum(held[p] == best[p[0]] for p in links[i]), sum(held[p] for p in links[i]), base[i][4]) for i in TEXTS}

    got = token_alignment.align_documents(docs, *files)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == wanted
    assert wanted[12] == (0, 0, 0, 0, 0, 0, "") and wanted[11][0] > 10
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0
