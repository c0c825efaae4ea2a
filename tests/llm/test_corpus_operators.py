"""Corpus operators against brute force, library results, round trips and held-out accuracy.

All texts here are made up for the tests, personal data and keys included.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidytables.llm import fingerprints, html_text, mixing, pieces, pseudonyms, quality, token_counts, topk, warc
from tidytables.llm.components import components

DOCS = "doc_id long, text string, source string, lang string"
ODD = [None, "", " \n\t ", "one", "one", "a b c", "x" * 3000, "Äh  ▁ <|endoftext|> €😀\r\n" * 3]


def docs_of(spark, texts, first=1):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts, first)], DOCS)


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def brute_groups(texts: dict, k: int, percent: int) -> dict:
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(70, 75), (75, 70)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {70: 70, 75: 70}


def test_main_text_leaves_out_page_furniture():
    page = """<html><head><title>T</title><script>var a="<p>x</p>"</script></head><body><header>Site</header>
    <nav><ul><li><a href=/>Home</a></li></ul></nav><div id="content"><h1>A title</h1><p>First, with  some&nbsp;text &amp; more,
    enough to read.<p>Second <b>bold</b>ly<br>done, yes.</div><div class="comments"><p>Great, great, great post, really.</p></div>
    <aside>Side</aside><div class="cookie-notice">We use cookies</div><form><p>Mail</p></form><footer>End</footer></body>"""
    assert html_text.main_text(page) == "A title\nFirst, with some text & more, enough to read.\nSecond boldly done, yes."
    assert [html_text.main_text(p) for p in (None, "", "<p", "<nav>x</nav>", "plain < text")] == ["", "", "<p", "", "plain < text"]
    assert len(html_text.main_text("<div>" * 3000 + "deep" + "</div>" * 3000)) == 4


def test_main_text_keeps_articles_in_layouts_named_after_furniture():
    text = "Some text, long enough to read, about nothing."
    page = f"""<div class="layout has-sidebar"><article><h2 id="search-results">Found</h2><p>{text}</p><p title="the hidden cost">Cost</p>
    <p hidden>Not shown</p></article><div class="sidebar"><p>Side</p></div></div>"""
    assert html_text.main_text(page) == f"Found\n{text}\nCost"
    assert html_text.main_text(f'<div class="has-sidebar"><p>{text}</p><div class="sidebar"><p>Side</p></div></div>') == text
    assert html_text.main_text(f'<div><p>{text}</p></div><div class="comments"><p>{text} Yes!</p><p>{text} No!</p></div>') == text


def test_main_text_keeps_short_paragraphs_in_wrappers_of_their_own():
    long, short = "Many words, and more, " * 8 + "to the end of it all.", "A short paragraph that ends the article."
    for first, last in (("<div><p>", "</p></div>"), ("<div><div><p>", "</p></div></div>"), ("<section><h2>Part</h2><p>", "</p></section>")):
        page = f"<body><div>{first}{long}{last}{first}{short}{last}</div><div><ul><li><a href=/>Home</a></li></ul></div></body>"
        assert html_text.main_text(page).replace("Part\n", "") == f"{long}\n{short}"


def test_extract_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, "<p>a</p>", 5), (1, None, "<p>a</p>", 5), (None, "u", None, 6)], "page_id long, url string, html string, text int")
    got = html_text.extract_text(pages).collect()
    assert sorted((r.text, r.n_chars) for r in got) == [("", 0), ("a", 1), ("a", 1)]


def test_pseudonyms_keep_format_and_links():
    text = "card 4012888888881881, jo.77@mail4.example.com, +1 (017) 555-7713, 10.2.3.4 on 2024-02-29 DE89370400440532013000"
    new, n = pseudonyms.pseudonymize_text(text, b"k")
    assert n == 6 and new == pseudonyms.pseudonymize_text(text, b"k")[0] != pseudonyms.pseudonymize_text(text, b"other")[0]
    assert not [v for v in text.replace(",", "").split() if any(map(str.isdigit, v)) and v != "+1" and v in new]
    card = new.split()[1].strip(",")
    assert len(card) == 16 and pseudonyms.luhn_digit(card[:-1]) == int(card[-1])
    clean = "In 2024-02-30 version 1.2.3 cost 1,250.50 for 300.1.2.3 at 12:30"
    assert pseudonyms.pseudonymize_text(clean, b"k") == (clean, 0)
    assert sorted(pseudonyms.permute(i, 7, 11, b"k", "t") for i in range(77)) == list(range(77))


def test_long_texts_take_little_time():
    import time

    start = time.perf_counter()
    # Made-up texts that are hard for patterns: no address, and tags that never end.
    for text in ("0a1b" * 250_000, "x.y-" * 250_000, "a1" * 500_000 + "@"):
        assert pseudonyms.pseudonymize_text(text, b"k") == (text, 0)
    for page in ("<p>one</p>" + "<a " * 330_000, "<p>one</p><!-- " + "<a " * 330_000, "<p>one</p><!-- a > b " + "<a " * 330_000):
        assert html_text.main_text(page).startswith("one")
    assert time.perf_counter() - start < 20


def test_pseudonyms_are_one_to_one():
    from itertools import product
    from string import ascii_lowercase

    addresses = [f"{a}@{b}.org" for a, b in product(ascii_lowercase, repeat=2)]
    new = [pseudonyms.pseudonymize_text(a, b"k")[0] for a in addresses]
    assert sorted(new) == addresses and not [a for a, b in zip(addresses, new) if a == b]
    digits = lambda t: "".join(c for c in pseudonyms.pseudonymize_text(t, b"k")[0] if c.isdigit())[-10:]
    # Numbers set aside for examples.
    assert len({digits(t) for t in ("(212) 555-0142", "212-555-0142", "212.555.0142", "+1 212 555 0142", "+1-212-555-0142")}) == 1
    days = [pseudonyms.pseudonymize_text(t, b"k")[0] for t in ("2024-02-29", "29.02.2024", "29/02/2024", "02/29/2024")]
    year, month, day = days[0].split("-")
    assert days[1:] == [f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{month}/{day}/{year}"]


def test_account_numbers_end_where_other_words_follow():
    # Example numbers from the published format, not of real accounts.
    numbers = ["AT61 1904 3002 3457 3201", "AT611904300234573201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"]
    for number in numbers:
        alone, _ = pseudonyms.pseudonymize_text(number, b"k")
        assert alone != number
        for before, after in (("", " BIC"), ("", " BANK OF 12"), ("", " 100 EUR"), ("NR12 ", " BIC")):
            assert pseudonyms.pseudonymize_text(before + number + after, b"k") == (before + alone + after, 1)
    both, n = pseudonyms.pseudonymize_text(" ".join(numbers), b"k")
    assert n == len(numbers) and not [x for x in numbers if x in both]


def test_pseudonymize_keeps_other_columns(spark):
    docs = docs_of(spark, ODD).withColumn("n_replaced", F.lit("old"))
    got = pseudonyms.pseudonymize(docs, b"k").orderBy("doc_id").collect()
    assert [(r.text, r.n_replaced) for r in got] == [(t, 0) for t in ODD]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    rng = random.Random(1)
    alphabet = "abcde  \n\t'sré中文\u0085\x1c​019½#$%.,　"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(400)] + ["aaa " * 400]
    got = token_counts.token_counts(docs_of(spark, texts), path.read_text()).orderBy("doc_id").collect()
    library = Tokenizer.from_file(str(path))
    assert [r.n_tokens for r in got] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    path = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ODD + [" " * 40 + "x", "the rethinking of  the\x00 end", "中文字 mixed € text"]
    got = pieces.encode_documents(docs_of(spark, texts), path.read_bytes()).orderBy("doc_id").collect()
    assert [r.pieces for r in got] == [None if t is None else library.encode(t) for t in texts]
    assert [r.restored for r in got] == [t is None or "▁" not in t for t in texts]


def test_best_scores_without_merge_order():
    vocabulary = pieces.Vocabulary(["▁a", "b", "ab", "▁", "a", "bb"], [-1.0, -2.0, -2.5, -1.0, -3.0, -1.5], {}, merges=False)
    assert vocabulary.encode("abb") == [0, 5]


def test_quality_separates_grades_on_held_out_texts(spark):
    rng = random.Random(5)

    def text(grade):
        w = words(rng, 60)
        if grade == 0:
            w[rng.randrange(60)] = "nastyword"
        return " ".join(x + "###" for x in w) if grade == 1 else " ".join(w)

    grades = [rng.randrange(3) for _ in range(600)]
    docs = docs_of(spark, [text(g) for g in grades])
    ratings = spark.createDataFrame([(i, g if i % 7 else None) for i, g in enumerate(grades[:400], 1)], "doc_id long, grade int")
    got = quality.grade(docs.where("doc_id > 400"), quality.train(docs, ratings)).collect()
    right = [(r.p_best >= 0.5) == (grades[r.doc_id - 1] == 2) for r in got]
    assert np.mean(right) > 0.95
    unrated = quality.grade(docs_of(spark, ODD), quality.train(docs, ratings.limit(0))).collect()
    assert len(unrated) == len(ODD) and all(r.p_best > 0.5 for r in unrated)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).tolist()
    vectors[20:60] = [vectors[20]] * 40  # many ties
    rows = [*enumerate(vectors, -5), (900, None), (901, [float("nan")] * 8), (902, [None] * 8), (None, vectors[0])]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", topk.scaled(F.col("v")).alias("vector"))
    got = {tuple(r) for r in topk.top_k(table.where("id % 10 = 0"), table, 7).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors, -5)}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want
    assert topk.top_k(table.limit(0), table, 3).count() == 0


def test_apportionment_equals_dealing_seats_one_by_one(spark):
    rng = random.Random(4)
    for seats in (0, 3, 50, 997):
        weights = [rng.choice([0.0, 1.0, 2.0, 7.5, 300.0]) for _ in range(40)]
        parties = spark.createDataFrame(list(enumerate(weights)), "p int, w double")
        got = {r.p: r.seats for r in mixing.apportion(parties, seats, ["p"], "w").collect()}
        held = dict.fromkeys(range(40), 0)
        for _ in range(seats):
            held[min(held, key=lambda p: (-weights[p] / (2 * held[p] + 1), p))] += 1
        assert got == held


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    docs = docs_of(spark, ODD + [" ".join(words(rng, rng.randrange(1, 90))) for _ in range(600)])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    mixed = mixing.materialize_mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert mixed.select("doc_id", "text").subtract(docs.select("doc_id", "text")).count() == 0  # none is cut
    assert all(r.taken // max(1, r.size) <= copies[r.doc_id] <= -(-r.taken // max(1, r.size)) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * copies[r.doc_id] for r in own) - own[0].target) <= 45 + 2 * mixing.BLOCK_WORDS
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_mix_takes_each_row_without_id_once(spark):
    rng = random.Random(8)
    docs = docs_of(spark, [" ".join(words(rng, rng.randrange(1, 90))) for _ in range(200)])
    nameless = docs.withColumn("doc_id", F.when(F.col("doc_id") % 4 == 0, F.col("doc_id")))
    taken = {(r.doc_id, r.text): 0 for r in nameless.collect()}
    for r in mixing.materialize_mix(nameless).collect():
        taken[r.doc_id, r.text] += 1
    assert max(taken.values()) <= 2 and len(taken) == 200


def test_fingerprints_follow_edits(spark):
    rng = random.Random(7)
    base = words(rng, 200, 5000)
    moved = base[100:] + base[:100]
    rows = [(" ".join(base), " ".join(other)) for other in (base, base[:190] + words(rng, 10), base[:100] + words(rng, 100), words(rng, 200), moved[::-1])]
    table = spark.createDataFrame([*rows, (None, ""), ("a", None), ("b " * 500, "b " * 400)], "a string, b string")
    a, b = (fingerprints.order_minhash(F.col(c)) for c in "ab")
    near = [r[0] for r in table.select(fingerprints.likeness(a, b)).collect()]
    assert near[0] == near[5] == 1 and near[0] > near[1] > near[2] > near[3] and near[3] < 0.05 and near[4] < 0.05 and near[6] == 0
    assert 0.5 < near[7] < 1  # repeats count


@pytest.mark.parametrize("records", [0, 60])
def test_archive_audit_finds_each_damaged_record(spark, records):
    rows = [(f"f{i % 2}", i * 700_000, f"record {i}") for i in range(records)]
    schema = "file string, offset long, record string"
    replica = [r for r in rows if r[1] != 7_000_000] + [("f9", 5, "new")]
    replica = [(f, o, "bad" if o == 21_000_000 else r) for f, o, r in replica]
    got = {tuple(r) for r in warc.audit(spark.createDataFrame(rows + [(None, 1, "x")], schema), spark.createDataFrame(replica, schema)).collect()}
    found = {("f0", 7_000_000, "missing"), ("f0", 21_000_000, "changed")} if records else set()
    assert got == found | {("f9", 5, "extra")}
