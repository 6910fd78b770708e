"""Every column of the corpus queries over small tables. All texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from leadline.llm import queries

KEY = "q7RzLm2Xv9Kp4Tt8Wd1Yb6Hn3Jc5GfAe"
TEXTS = {1: f'é password = "hunter22", Token: abc; api-key {KEY}', 2: "AKIA" + "Q" * 17 + " " + "0f" * 13, 3: None, 4: "",
         5: "word " * 3000, 6: "Ärger und Öl, aber 5 ½", 7: "½ ² 5", 8: "the house is old and the door is green"}


@pytest.fixture()
def root(spark, scratch):
    docs = [(i, t, "de" if i == 6 else "en", "web", 0) for i, t in TEXTS.items()]
    docs += [(i, f"das Haus {i} ist grün und die Tür ist offen", "de", "web", 0) for i in range(10, 40)]
    docs += [(i, f"the house {i} is old and the door is green", "en", "web", 0) for i in range(40, 70)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, "an old house"), (2, "zzz")], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([(1, None, "a" * 2000), (2, "https://a.net", "a" * 2000)], "page_id long, url string, html string").write.parquet(
        os.path.join(scratch, "pages.parquet"))
    return scratch


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_document_secrets(spark, root):
    got = rows(queries.document_secrets(spark, root))
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 0, 0)
    assert (got[2].n_assign, got[2].n_access, got[2].n_hex) == (0, 1, 1)
    base = {1: "assign:2:22", 2: "access:0:21,hex:22:48", 3: "", 4: ""}
    for i, spans in base.items():
        assert got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert all(s in got[i].spans.split(",") for s in spans.split(","))
    start = TEXTS[1].index(KEY)
    assert any(int(s.split(":")[1]) <= start and int(s.split(":")[2]) == start + len(KEY) for s in got[1].spans.split(","))


def test_document_languages(spark, root):
    got = rows(queries.document_languages(spark, root))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in got.items())
    assert {got[i].lang_pred for i in (3, 4, 7)} == {"und"} and got[8].lang_pred == "en"
    assert all(got[i].lang_pred == ("de" if i < 40 else "en") for i in range(10, 70))


def test_packed_sequences(spark, root):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = queries.packed_sequences(spark, root).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces) and all(p.offset == 0 for p in pieces)
    for i, text in TEXTS.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) and {p.doc_tokens for p in own} == {len(ids)}
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own]


def test_document_tokens(spark, root):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, r in rows(queries.document_tokens(spark, root)).items():
        if i in TEXTS:
            n = len(library.encode(TEXTS[i] or "", add_special_tokens=False))
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 2048)
            assert r.characters_within_limit == (5 * 2048 - 1 if i == 5 else len(TEXTS[i] or ""))


def test_archive_and_ranking(spark, root):
    sha1 = hashlib.sha1(b"a" * 2000).hexdigest()
    assert sorted(map(tuple, queries.archived_pages(spark, root).collect())) == [
        (1, 2000, sha1, "revisit", 2), (2, 2000, sha1, "response", None)]
    got = queries.benchmark_neighbours(spark, root).collect()
    assert {r.item_id for r in got} == {1} and sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    assert all(re.search("old|house", TEXTS.get(r.doc_id) or "house") and r.score > 0 for r in got)
