"""Secrets, licenses, toxicity, languages, passages, packing and token counts on small rows.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadline.llm import (decontamination, language, licenses, packing, secrets, substrings, token_counts, tokens,
                          toxicity)

DOCS = "doc_id long, text string, spans int, toxicity string, language string, m int, row int, id int, body string"
LONG = "lorem ipsum dolor sit amet " * 20_000


def documents(spark, texts, first=0):
    """Documents whose further columns are named like the operators' own."""
    return spark.createDataFrame([(first + i, t, 1, "a", "b", 2, 3, 4, "c") for i, t in enumerate(texts)], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passage(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


def random_text(rng):
    parts = [" ", "  ", "\n", " \n ", "\t", "a", "foo", "Bar", "'s", "'re", ".", "!!", "é", "é", "123", "\x1c",
             "\x01", " ", "漢字", "<|endoftext|>", "<|startoftext|>", "<|", "👍🏽", "\r\n", "İ", "Σας"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))


# Secrets ------------------------------------------------------------------------------
def test_entropy_windows_match_direct_computation():
    rng = random.Random(1)
    for _ in range(50):
        run = "".join(rng.choice("abcdef01" if rng.random() < 0.5 else "xyzXYZ789/+") for _ in range(60))
        covered = set()
        for i in range(len(run) - secrets.WINDOW + 1):
            part = run[i:i + secrets.WINDOW]
            p = np.array([part.count(c) for c in set(part)]) / len(part)
            if -(p * np.log2(p)).sum() >= 3.0 - 1e-10:
                covered |= set(range(i, i + secrets.WINDOW))
        got = secrets.high_entropy_ranges(run, 3.0)
        assert {x for i, j in got for x in range(i, j)} == covered


def test_secret_spans(spark):
    random_key = "q7Rz/Lm2+Xv9Kp4Tt8Wd1Yb6Hn3Jc5Gf"
    texts = ['api_key = "abcdef12" and token=abc', f"key {random_key} end", "id 123e4567-e89b-12d3-a456-426614174000",
             "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15, "f" * 24 + " " + "f" * 23, "", None, LONG]
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans]
           for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert got[0] == [(0, 19, "assign")]  # the second value is too short
    assert got[1] == [(4, 4 + len(random_key), "random_base64")]
    assert got[2] == []  # allowed
    assert got[3] == [(0, 20, "access")] and got[4] == [(0, 24, "hex")]
    assert got[5] == got[6] == got[7] == []
    clean = {r.doc_id: r for r in secrets.redact_secrets(documents(spark, texts)).collect()}
    assert clean[1].text == "key [secret] end" and clean[6].text is None and clean[2].text == texts[2]
    assert clean[1].spans == 1 and len(clean) == len(texts)


def test_secrets_joined_to_allowed_strings():
    allowed, key = secrets._allow(secrets.ALLOWED), "q7RzLm2Xv9Kp4Tt8Wd1Yb6Hn3Jc5GfAe"  # made up for the test
    for joined in ("example/", "xxxx-", "0123456789_", "123e4567-e89b-12d3-a456-426614174000/"):
        (start, end, _), = secrets.secret_spans(joined + key, allowed)
        assert start <= len(joined) and end == len(joined + key)
    for harmless in ("wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
                     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
                     "https://example.org/how-to-make-a-birdhouse-in-2019-with-your-kids", "user_profile_background_image_url_2x",
                     "/usr/lib/python3/dist-packages/numpy2/core", "Report-2024-03-FINAL-version-17-signed"):
        assert secrets.secret_spans(harmless, allowed) == []
    (start, end, _), = secrets.secret_spans(f"https://cdn.net/v1/users/{key}/profile-pictures-of-2019", allowed)
    assert start <= 25 and end >= 25 + len(key)


def test_random_keys_are_found():
    rng, allowed = random.Random(4), secrets._allow(secrets.ALLOWED)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choice(alphabet) for _ in range(40)) for alphabet in (letters, letters + "+/", letters + "-_") for _ in range(500)]
    assert sum(bool(secrets.secret_spans(k, allowed)) for k in keys) >= 0.98 * len(keys)


# Licenses -----------------------------------------------------------------------------
def test_license_statements(spark):
    texts = ["Code UNDER the MIT-license, and again under the mit license.",
             "x " * 500 + "Licensed under the\nApache License -- Version 2.0" + " y" * 500,
             "licensed under GNU general public license version 3 or later", "license of the house", None, "...", LONG]
    got = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 7, "mit")
    assert got[1].n_base == 1 and got[1].first_word == 503 and got[1].labels == "apache-2" and got[1].score == 1.0
    assert got[2].base_labels == "" and got[2].labels == "gpl-3" and 0.8 <= got[2].score < 1
    for i in (3, 4, 5, 6):
        assert got[i].n_base == 0 and got[i].labels == "" and got[i].first_word is None and got[i].score == 0
    assert got[4].n_words == got[5].n_words == 0 and got[6].n_words == 100_000


def test_notices_need_the_name_of_their_license():
    index = licenses.NoticeIndex(licenses.NOTICES, {}, licenses.LEAST_SHARE)
    for text in ("Released under the GPL license", "Released under the BSD license",
                 "Licensed under the Mozilla Public License, Version 2.0",
                 "Licensed under the GNU General Public License, version 2",
                 "This work is licensed under a Creative Commons Attribution International License",
                 "MIT students work under the state license",
                 "Licensed under the Apache License, version 1.1, and 2 more"):
        assert index.matches(licenses.words_of(text)) == []
    assert index.matches(licenses.words_of("Released under the MIT license")) == [("mit", 1.0)]


def test_notice_filters_lose_nothing():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)]
    notices = [(f"n{i}", " ".join(rng.sample(vocabulary, rng.randint(3, 9)))) for i in range(12)]
    frequency = {w.encode(): rng.randint(0, 5) for w in vocabulary}
    index = licenses.NoticeIndex(notices, frequency, 0.7)
    for _ in range(200):
        words = [rng.choice(vocabulary).encode() for _ in range(rng.randint(0, 40))]
        expected = set()
        for label, text in notices:
            wanted, n = set(licenses.words_of(text)), len(licenses.words_of(text))
            for start in range(0, max(1, len(words)), n):
                share = len(wanted & set(words[start:start + 2 * n])) / len(wanted)
                if share >= 0.7:
                    expected.add((label, share))
        assert set(index.matches(words)) == expected


# Toxicity -----------------------------------------------------------------------------
def test_toxicity_chain_finds_unseen_insults(spark):
    rng = random.Random(5)
    neutral = [passage(i, 1) for i in range(300)]
    rows = []
    for i in range(600):
        words = rng.choices(neutral, k=30)
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["idiot", "idiots", "scum", "worthless", "moron"])
        rows.append((" ".join(words), int(i % 5 == 0)))
    docs = documents(spark, [t for t, _ in rows] + [None, "", LONG])
    labels = spark.createDataFrame([(i, y if i % 7 else None) for i, (_, y) in enumerate(rows[:400])],
                                   "doc_id long, toxic int")
    found = {r.doc_id for r in toxicity.toxic_documents(docs, labels).collect()}
    truth = {i for i, (_, y) in enumerate(rows) if y}
    assert len(found & truth) >= 0.95 * len(truth) and len(found - truth) <= 5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 3 - len(found)


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = documents(spark, ["an idiot", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxic_documents(docs, none).count() == 0 and toxicity.drop_toxic(docs, none).count() == 2


def test_later_categories_use_earlier_ones():
    """Only junk is toxic here, and no word tells so by itself but those of junk."""
    rng = random.Random(8)
    texts = [{rng.choice(["spam", "fine"]), *rng.choices(string.ascii_lowercase, k=5)} for _ in range(600)]
    junk = np.array(["spam" in t for t in texts], float)
    judged = np.where(np.arange(600) % 4 == 0, np.nan, junk)
    chain = toxicity.fit_chain(texts, np.column_stack([judged, junk]))
    assert chain[1].weights[len(chain[1].features)] > 0.5
    found = toxicity.predict_chain(chain, texts)
    assert ((found > 0.5) == junk[:, None].astype(bool)).all()


def test_toxic_share_counts_people_and_model(spark):
    rng = random.Random(9)
    rows = []
    for i in range(500):
        toxic = rng.random() < 0.3
        words = [passage(rng.randrange(200), 1) for _ in range(20)] + ["scum"] * toxic
        rows.append((i, " ".join(words), rng.choice(["web", None]), rng.choice(["de", "en"]), int(toxic)))
    rows += [(500, None, "odd", "de", 0), (501, " \n", "odd", "de", 0), (502, "quite harmless", "odd", "de", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, truth int")
    people = [(r[0], r[0] % 2, r[4]) for r in rows if r[0] < 300 or r[0] == 502]
    labels = spark.createDataFrame(people + [(300, 1, None), (9999, 1, 1)], "doc_id long, quality int, toxic int")

    def shares(labels):
        return {(r.source, r.lang): tuple(r)[2:] for r in toxicity.toxic_share(docs, labels, ["source", "lang"], ("quality", "toxic")).collect()}

    expected = {}
    for key in {r[2:4] for r in rows}:
        mine = [r for r in rows if r[2:4] == key]
        judged = [r for r in mine if r[0] < 300 or r[0] == 502]
        toxic = sum(r[4] for r in mine)
        expected[key] = (len(mine), len(judged), sum(r[4] for r in judged), toxic, toxic / len(mine))
    assert shares(labels) == expected
    assert {v[3:] for v in shares(labels.where("toxic = 0")).values()} == {(None, None)}


# Languages ----------------------------------------------------------------------------
def test_language_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {k: (v + rng.normal(0, 0.2, v.shape)).astype(np.float32) for k, v in language.new_weights(3).items()}
    windows, target = rng.integers(97, 105, (5, language.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, grads = language.gradients(weights, windows, target)
    for name, w in weights.items():
        at = (100, 3) if name.startswith("in_") else (1, 0)
        losses, start = [], w[at]
        for step in (1e-2, -1e-2):
            w[at] = start + step
            losses.append(language.gradients(weights, windows, target)[0])
        w[at] = start
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, abs=2e-4, rel=0.05)


def test_language_of_held_out_documents(spark, mid_root):
    docs = spark.read.parquet(os.path.join(mid_root, "documents.parquet")).where("text rlike '[a-z]' and lang is not null")
    unseen = F.col("doc_id") % 4 == 0
    languages, weights = language.train(docs.where(~unseen), per_language=60)
    found = language.predict(docs.where(unseen), languages, weights).select("lang", "language.lang", "language.score").collect()
    assert np.mean([r[0] == r[1] for r in found]) > 0.93 and all(0 <= r.score <= 1 for r in found)
    odd = language.predict(documents(spark, [None, "", "12 34 !", "a"]), languages, weights).select("language.lang").collect()
    assert [r.lang for r in odd[:3]] == ["und"] * 3 and odd[3].lang in languages


def test_language_without_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    languages, weights = language.train(empty)
    assert languages == [] and language.predict(documents(spark, ["text"]), languages, weights).first().language.lang == "und"


# Repeated passages --------------------------------------------------------------------
def test_repeated_passages_resist_shifts(spark):
    shared = passage(0, 80)
    texts = [f"{passage(i)} {shared if i in (2, 5) else ''} {passage(100 + i)}" for i in range(1, 8)] + [None, "", "a"]
    texts.append(" ".join([passage(50, 30)] * 3))  # repeats only itself
    found = substrings.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} == {1, 4}
    for r in found:
        assert texts[r.doc_id][r.start:r.end] in shared and r.end - r.start > 0.7 * len(shared)
        assert r.first_id == 1 and r.copied == (r.doc_id == 4)
    cut = {r.doc_id: r for r in substrings.remove_passages(
        documents(spark, texts), substrings.repeated_passages(documents(spark, texts))).collect()}
    later = next(r for r in found if r.copied)
    assert cut[4].text == texts[4][:later.start] + texts[4][later.end:] and cut[1].text == texts[1]
    assert cut[7].text is None and cut[1].row == 3 and len(cut) == len(texts)


def test_passages_of_just_over_fifty_words_are_found(spark):
    shared = [passage(i, 51) for i in range(600)]
    texts = [f"{passage(10_000 + 2 * i + n, 30)} {s} {passage(30_000 + 2 * i + n, 30)}" for n in (0, 1) for i, s in enumerate(shared)]
    found = {r.doc_id for r in substrings.repeated_passages(documents(spark, texts)).collect()}
    assert len(found) >= 0.995 * len(texts)


def test_copied_part_of_a_copied_document_is_cut(spark):
    shared, own = passage(0, 80), (passage(1, 40), passage(2, 40))
    both = f"{own[0]} {shared} {own[1]}"
    docs = documents(spark, [f"{passage(3)} {shared} {passage(4)}", both, both])
    left = {r.doc_id: r.text for r in substrings.remove_passages(docs, substrings.repeated_passages(docs)).collect()}
    middle = shared[len(shared) // 3:-len(shared) // 3]
    assert middle in left[0] and middle not in left[1] and left[2] == ""
    assert left[1].startswith(own[0]) and left[1].endswith(own[1])


# Benchmark passages -------------------------------------------------------------------
def test_edit_distance_matches_dynamic_programming():
    rng = random.Random(2)
    for _ in range(500):
        a, b = (bytes(rng.choice(b"abc") for _ in range(rng.randint(low, high))) for low, high in ((1, 9), (0, 14)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.best_end(a, b)[0] == min(row)


def test_benchmark_passages_found_under_edits(spark):
    items = [passage(i, 35) for i in range(20)]
    def edited(text, seed):
        words = text.split()
        for at in random.Random(seed).sample(range(len(words)), 3):
            words[at] = "changed"
        return " ".join(words)
    texts = [f"{passage(100 + i)} {items[i].upper() if i < 5 else edited(items[i], i) if i < 15 else ''}, {passage(200 + i)}"
             for i in range(20)] + [None, "", LONG, "tiny"]
    benchmark = spark.createDataFrame(list(enumerate([*items, None, "", "Tiny!"])), "item_id long, text string")
    found = decontamination.benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(15)} | {(23, 22)}
    for r in found:
        assert (r.distance == 0) == (r.doc_id < 5 or r.doc_id == 23) and r.similarity >= 0.8
        if r.doc_id < 5:
            assert (r.first_word, r.last_word) == (60, 94)
    kept = decontamination.drop_contaminated(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(15, 23)] and "m" in kept.columns
    assert decontamination.benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.15, 0.2])
def test_short_benchmark_passages_found_at_the_most_edits(share):
    rng = random.Random(8)
    items = [passage(i, 60)[:size].strip().encode() for i, size in enumerate([20, 30, 45, 60, 80, 90, 100, 110, 120, 130] * 20)]
    index, found = decontamination.ItemIndex(items, 0.2), 0
    texts = []
    for i, item in enumerate(items):
        changed = bytearray(item)
        for _ in range(int(share * len(item))):
            at, letter = rng.randrange(len(changed)), rng.choice(b"abcdefghijklmnop ")
            gone, come = rng.choice([(1, 1), (1, 0), (0, 1)])
            changed[at:at + gone] = bytes([letter] * come)
        texts.append(f"{passage(1000 + i)} {changed.decode()} {passage(2000 + i)}".encode())
    for i, matches in enumerate(index.matches(texts)):
        found += any(m.item == i for m in matches)
        assert all(m.distance <= 0.2 * len(items[m.item]) for m in matches)
    assert found >= 0.97 * len(items)


# Tokens -------------------------------------------------------------------------------
def test_ids_and_counts_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    rng = random.Random(0)
    files = [tokenizer(n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")]
    ids, words = (Tokenizer.from_file(f) for f in files)
    counter = tokens.word_counter(files[1])
    for _ in range(5000):
        text = random_text(rng)
        expected = ids.encode(text, add_special_tokens=False).ids
        assert tokens.token_ids(tokens.byte_encoding(files[0]), text) == np.array(expected, "<u4").tobytes()
        if not counter.has_special(text):
            assert sum(counter.counts(text.replace("\n", " ").split(" "))) == len(words.encode(text, add_special_tokens=False))


def test_ids_of_long_blanks_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library, encoding = Tokenizer.from_file(path), tokens.byte_encoding(path)
    for text in (" " * 1_000_000, "a" + " " * 1_000_000 + "b", "\n" * 1_000_000 + "x", "w" + " \n\t" * 400_000 + "'s",
                 " " * 999 + "q" + "\xa0" * 3000 + "<|endoftext|>" + " " * 2000, "\x1c" * 3000 + "a"):
        expected = library.encode(text, add_special_tokens=False).ids
        assert tokens.token_ids(encoding, text) == np.array(expected, "<u4").tobytes()


def test_packing_loses_no_token(spark, scratch):
    texts = ["one two", None, "", LONG, "x", "x", " " * 1_000_000]
    path = tokenizer("byte_bpe_50k.json")
    packed = packing.number_sequences(packing.pack_documents(documents(spark, texts), path, longest=256))
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        whole = tokens.token_ids(tokens.byte_encoding(path), text or "") + (1).to_bytes(4, "little")
        assert b"".join(r.ids for r in own) == whole and {r.doc_tokens for r in own} == {len(whole) // 4}
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and len(r.ids) == 4 * r.length for r in own)
    packing.write_buckets(packed, os.path.join(scratch, "sequences"))
    assert spark.read.parquet(os.path.join(scratch, "sequences")).count() == len(rows)


def test_prefix_counts_answer_budgets(spark):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ["Some unbelievably long\nwords, here", None, "", "a <|endoftext|> b", LONG, "漢字かな、" * 5000, "ab " + "漢字。x" * 60 + " c"]
    table = token_counts.prefix_counts(documents(spark, texts), path)
    rows = {r.doc_id: r for r in table.withColumns({
        "fit": token_counts.characters_within("prefixes", 2048), "part": token_counts.tokens_of_first("prefixes", 17)}).collect()}

    def count(text):
        return len(whole.encode(text, add_special_tokens=False))

    for i, text in enumerate(texts):
        assert rows[i].n_tokens == count(text or "") and rows[i].n_bytes == len((text or "").encode())
    for i in (0, 3, 5, 6):
        some = list(zip(*rows[i].prefixes))
        some = some[:60] + some[-3:]
        assert [n for _, n in some] == [count(texts[i][:end]) for end, _ in some] and some[-1][0] == len(texts[i])
    assert rows[0].prefixes.ends == [4, 17, 22, 29, 34] and rows[0].part == count("Some unbelievably")
    assert rows[0].fit == 34 and rows[1].fit == 0
    assert 2040 <= count(texts[5][:rows[5].fit]) <= 2048


@pytest.mark.parametrize("operator", [
    lambda d: secrets.find_secrets(d), lambda d: licenses.find_licenses(d), lambda d: substrings.repeated_passages(d),
    lambda d: packing.pack_documents(d, tokenizer("byte_bpe_50k.json")),
    lambda d: token_counts.prefix_counts(d, tokenizer("word_bpe_49k.json"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0
