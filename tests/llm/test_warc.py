"""Web archives: round trips, records of equal payload, and damaged archives."""

import base64
import hashlib

import pytest
import zstandard

from salesmart.llm import warc
from salesmart.workspace import scratch_dir

SCHEMA = "record_id long, uri string, payload string, digest int"


def written(spark, rows, **options):
    folder = scratch_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, **options)
    return {(r.record_id.split(":")[-1], r.record_type, r.refers_to and r.refers_to.split(":")[-1], r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(spark, folder).collect()}


def row(i, payload, original=None):
    digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
    return str(i), "revisit" if original else "response", original and str(original), digest, len(payload.encode()), None if original else payload or None


def test_round_trip(spark):
    page = "<html>\r\n\r\n" + "Grüße 🙂 " * 200
    rows = [(i, f"https://example.org/{i}?q=ü\r\nX: 1", page + str(i % 40), 0) for i in range(60)]
    expected = {row(i, page + str(i % 40), i + 40 if i < 20 else None) for i in range(60)}
    assert written(spark, rows) == expected


def test_short_payloads_are_stored_again(spark):
    rows = [(1, None, "ab", 0), (2, None, "ab", 0), (3, None, "abc", 0), (4, None, "abc", 0), (4, None, "abc", 0)]
    assert written(spark, rows, least_bytes=3) == {row(1, "ab"), row(2, "ab"), row(3, "abc", 4), row(4, "abc")}


def test_missing_payloads_and_no_rows(spark):
    got = written(spark, [(1, "a", None, 0), (2, "b", "", 0)])
    assert {r[:3] for r in got} == {("1", "revisit", "2"), ("2", "response", None)}
    assert written(spark, []) == set()


def test_dictionary_may_be_compressed():
    body = b"a common beginning of all records " * 40
    shared = zstandard.ZstdCompressionDict(body)
    one = zstandard.ZstdCompressor(dict_data=shared).compress(b"a common beginning of all records, and an end")
    for stored in (body, zstandard.compress(body)):
        data = warc.DICTIONARY_MAGIC + len(stored).to_bytes(4, "little") + stored + one + one
        assert [content[-3:] for _, content in warc.frames(memoryview(data))] == [b"end", b"end"]


def test_damage_is_reported():
    good = warc.record("1", "https://example.org", b"some text", None, "2024-01-01T00:00:00Z")
    assert warc.parsed(good)[-1] == b"some text"
    for bad, reason in [
        (good.replace(b"some text", b"some texts"), "Content-Length"),
        (good.replace(b"some text", b"some tixt"), "digest"),
        (good.replace(b"WARC-Date", b"X-Date"), "warc-date"),
        (good.replace(b"WARC/1.1", b"WARK/1.1"), "not a WARC record"),
    ]:
        with pytest.raises(ValueError, match=reason):
            warc.parsed(bad)
    with pytest.raises(ValueError, match="cut off"):
        list(warc.frames(memoryview(zstandard.compress(good)[:-5])))
