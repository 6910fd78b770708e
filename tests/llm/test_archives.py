"""WARC bundles read back by Spark, by random access and as plain Zstandard. All pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import zstandard

from leadline.llm import archives

NOW = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
PAGES = "page_id long, url string, html string, refers_to long, size int"


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"https://example.org/{i}", h, 7, 7) for i, h in enumerate(htmls)], PAGES)


def files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-"))


def test_round_trip(spark, scratch):
    copy, border = "<p>é copied page</p>" * 60, "x" * 1000
    htmls = [copy, None, "", "short", "short", border, border, "y" * 999, "y" * 999, "\r\n\r\n<b>\r\n\r\n", "z" * 3_000_000, copy, copy]
    path = os.path.join(scratch, "archive")
    archives.write_archive(pages(spark, htmls).repartition(3), path, NOW, frame_bytes=5_000)
    got = {int(r.record_id): r for r in archives.read_archive(spark, path).collect()}
    assert len(got) == len(htmls)
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        refers_to = {0: "12", 11: "12", 5: "6"}.get(i)
        assert tuple(got[i])[1:] == ("revisit" if refers_to else "response", refers_to, f"https://example.org/{i}",
                                     hashlib.sha1(payload).hexdigest(), len(payload), None if refers_to else payload)


def test_one_record_is_fetched_from_its_frame(spark, scratch):
    path = os.path.join(scratch, "archive")
    archives.write_archive(pages(spark, [f"page {i} " * 50 for i in range(100)]).coalesce(1), path, NOW, frame_bytes=2_000)
    file, = files(path)
    places = {r.record_id: r for r in archives.archive_index(spark, path).collect()}
    assert len(places) == 100 and max(p.frame for p in places.values()) > 5
    with open(file, "rb") as handle:
        bundle = archives.Bundle(handle)
        for name in ("0", "57", "99"):
            record = bundle.record(name)
            assert archives.parse_record(record)["payload"] == (f"page {name} " * 50).encode()
            p = places[name]
            assert bundle.frame(p.frame)[p.offset:p.offset + p.length] == record
    with open(file, "rb") as handle, zstandard.ZstdDecompressor().stream_reader(handle, read_across_frames=True) as plain:
        assert plain.read().count(b"WARC/1.1\r\n") == 100


def test_large_archives_are_cut_into_bundles(spark, scratch):
    path = os.path.join(scratch, "archive")
    archives.write_archive(pages(spark, [os.urandom(600).hex() for _ in range(40)]).coalesce(1), path, NOW, frame_bytes=1_000,
                           bundle_bytes=3_000)
    assert len(files(path)) > 5 and archives.read_archive(spark, path, payloads=False).count() == 40


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "archive")
    archives.write_archive(pages(spark, []), path, NOW)
    assert archives.read_archive(spark, path).isEmpty() and archives.archive_index(spark, path).isEmpty()
