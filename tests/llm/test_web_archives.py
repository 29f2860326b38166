import base64
import gzip
import hashlib
import random

import pytest

from dockflow.llm import web_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back_and_copies_refer_to_the_greatest_id(spark, tmp_path):
    texts = ["<p>é</p>", None, "", "same", "same", "WARC/1.1\r\n\r\n", "x" * 3_000_000, "same", "\0\r\n\r\n", "last"]
    rows = [(i, f"http://a/{i} b\r\nX: y" if i % 2 else None, t, "other") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    web_archives.write_archives(pages, f"{tmp_path}/pages", archive_bytes=1000)
    got = {r.record_id: r for r in web_archives.read_archives(spark, f"{tmp_path}/pages").collect()}
    assert len(got) == len(rows) and not any(r.gap for r in got.values())
    for i, url, text, _ in rows:
        last = max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        r = got[f"urn:record:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len((text or "").encode()), digest(text))
        assert r.url == (url and f"http://a/{i}%20b%0D%0AX:%20y")
        if i == last:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, (text or "").encode())
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:record:{last}", None)


def test_repeated_and_null_ids_and_no_pages(spark, tmp_path):
    rows = [(2, "u", "same"), (2, "u", "same"), (None, "u", "same"), (None, "u", "alone"), (None, "v", "alone")]
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/pages")
    got = web_archives.read_archives(spark, f"{tmp_path}/pages", payloads=False).collect()
    assert sorted((r.record_id, r.record_type, r.refers_to or "") for r in got) == [
        ("urn:record:", "response", ""), ("urn:record:", "response", ""), ("urn:record:", "revisit", "urn:record:2"),
        ("urn:record:2", "response", ""), ("urn:record:2", "response", ""),
    ]
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert web_archives.read_archives(spark, f"{tmp_path}/none").count() == 0


def records(n):
    """Made-up records of different lengths."""
    for i in range(n):
        text = f"page {i} " * (1 + i * 7 % 50)
        yield web_archives._record_bytes("2026-01-01T00:00:00Z", str(i), None, text.encode(), hashlib.sha1(text.encode()).digest(), None)


@pytest.mark.parametrize("compressed", [True, False])
def test_records_beside_deliberate_damage_are_recovered(compressed):
    rng = random.Random(compressed)
    parts = [gzip.compress(r) if compressed else r for r in records(30)]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    whole = b"".join(parts)
    assert [f.headers["warc-record-id"] for _, _, f in web_archives.salvage(whole)] == [f"<urn:record:{i}>" for i in range(30)]
    for _ in range(100):
        kind, hit = rng.choice(["flip", "cut", "insert"]), rng.randrange(30)
        # No digest covers the header of a record that is not compressed.
        head = 20 if compressed or kind == "cut" else parts[hit].index(b"\r\n\r\n")
        at = rng.randrange(starts[hit] + head, starts[hit + 1] - 8)
        if kind == "flip":
            data, shift = whole[:at] + bytes([whole[at] ^ 0x15]) + whole[at + 1 :], 0
        elif kind == "cut":
            data, shift = whole[:at] + whole[starts[hit + 1] - 2 :], at - starts[hit + 1] + 2
        else:
            data, shift = whole[:at] + b"WARC/1.1\r\n\x1f\x8b\x08" + whole[at:], 13
        found = list(web_archives.salvage(data))
        good = [(s, f) for s, _, f in found if not isinstance(f, str)]
        others = [i for i in range(30) if i != hit]
        kept = {f.headers["warc-record-id"]: s for s, f in good}
        for i in others:
            assert kept[f"<urn:record:{i}>"] == starts[i] + (shift if i > hit else 0)
        gaps = [(s, e) for s, e, f in found if isinstance(f, str)]
        assert gaps == [(starts[hit], starts[hit + 1] + shift)]
        spans = sorted({(s, e) for s, e, _ in found})
        assert spans[0][0] == 0 and spans[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_archive_compressed_as_a_whole_gives_what_precedes_its_damage():
    parts = list(records(40))
    packed = gzip.compress(b"".join(parts))
    assert len(list(web_archives.salvage(packed))) == 40
    *good, gap = web_archives.salvage(packed[: len(packed) // 2])
    assert 0 < len(good) < 40 and gap == (0, len(packed) // 2, "member cut off")
