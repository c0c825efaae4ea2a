"""Corpus queries and pipeline stages over small landed tables, odd rows and empty tables included.

All texts, labels and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import uuid
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tidytables.llm import queries, warc

#: Columns beyond those of the landed table, named like ones that the operators make.
CLASHING = ["p_best", "expected_grade", "n_replaced", "_text", "size", "shard", "component_id", "pieces"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
GOOD, BAD = "the river town kept its old bridge", "buy cheap pills now click here"


def documents():
    rng = random.Random(5)
    texts = [None, "", " \n ", "word", "ab " * 40_000]
    for i in range(60):
        words = (GOOD if i % 3 else BAD).split()
        texts.append(" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(40)))
    texts += [texts[10], texts[10] + " end", f"{GOOD}, write to jo.doe@mail.example by 2024-02-29"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts, 1)]
    rows += [rows[12], rows[12], (None, "no id", None, None, None), (None, None, None, None, None)]
    return [(*r, *(f"own {c} {r[0]}" for c in CLASHING)) for r in rows]


@pytest.fixture(scope="module", params=["rows", "empty"])
def landing(request, spark, tmp_path_factory):
    """A folder of landed tables, and the rows of each."""
    folder = tmp_path_factory.mktemp("landing")
    rng = random.Random(6)
    vector = lambda: [rng.uniform(-1, 1) for _ in range(64)]
    sparse = [rng.randrange(2**62) // 100 * 100 + i % 100 for i in range(300)]
    tables = {
        "documents": (documents(), DOCUMENTS),
        "labels": ([(i, int(i % 3 != 0), 0) for i in range(6, 66)] + [(None, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int"),
        "embeddings": (
            [(i, vector(), "own") for i in sparse] + [(100, None, None), (200, [None] * 64, None), (300, [math.nan] * 64, None), (None, vector(), None)],
            "vec_id long, embedding array<double>, score string",
        ),
        "pages": (
            [(1, "u", "<body><div id=menu>Menu</div><article><p>First  part, long enough.<p>Second &amp; last.</article></body>"), (2, None, None), (3, "", "")],
            "page_id long, url string, html string",
        ),
    }
    if request.param == "empty":
        tables = {name: ([], schema) for name, (_, schema) in tables.items()}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), {name: rows for name, (rows, _) in tables.items()}


def test_tokens_of_documents(spark, landing):
    from tokenizers import Tokenizer

    folder, rows = landing
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    want = Counter()
    for r in rows["documents"]:
        n = len(library.encode(r[1] or "", add_special_tokens=False).ids)
        want[(r[0], len((r[1] or "").encode()), n, n > 512)] += 1
    got = queries.document_tokens(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert Counter(map(tuple, got.collect())) == want


def test_places_of_documents(spark, landing):
    folder, rows = landing
    got = queries.sharded_documents(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows["documents"]
    )
    slots = {}
    for r in got:
        assert r["grown_shard"] in (r["shard"], 24)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_of_sparse_ids(spark, landing):
    folder, rows = landing
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows["embeddings"] if i and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == want


def test_clusters_hold_every_usable_vector(spark, landing):
    folder, rows = landing
    found = queries.vector_clusters(spark, folder).select("vec_id", "cluster").collect()
    usable = [i for i, v, _ in rows["embeddings"] if v and all(x is not None and math.isfinite(x) for x in v)]
    assert Counter(r[0] for r in found if r[0] is not None) == Counter(i for i in usable if i is not None)


def test_text_of_pages(spark, landing):
    folder, rows = landing
    got = {tuple(r) for r in queries.page_texts(spark, folder).select("page_id", "url", "text", "n_chars").collect()}
    text = "First part, long enough.\nSecond & last."
    assert got == ({(1, "u", text, len(text)), (2, None, "", 0), (3, "", "", 0)} if rows["pages"] else set())


def test_archive_records(spark):
    """Every record has the fields that an archive must have, and an id of its own."""
    at = F.lit("2024-05-06T07:08:09Z").cast("timestamp")
    table = spark.createDataFrame([("https://a.example/ä", "1", "<p>ä</p>"), (None, "2", None)], "uri string, name string, body string")
    first, second = (bytes(r[0]) for r in table.select(warc.response_record(F.col("uri"), F.col("name"), at, F.col("body"))).collect())
    head, body = first.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert fields["WARC-Record-ID"] == f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '1')}>"
    assert fields["WARC-Date"] == "2024-05-06T07:08:09Z" and fields["WARC-Type"] == "response"
    assert body == "<p>ä</p>\r\n\r\n".encode() and int(fields["Content-Length"]) == len(body) - 4
    assert f"{uuid.uuid5(uuid.NAMESPACE_URL, '2')}".encode() in second and b"Content-Length: 0" in second
