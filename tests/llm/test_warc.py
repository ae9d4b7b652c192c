import base64
import gzip
import hashlib
import random

import pytest

from archivepulse.llm.warc import digest, read_archives, record, salvage, write_archives

PAGES = "page_id long, url string, html string, record_type string"


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(k, f"http://a.example/{k} x\r\n", f"<p>page {k % 7} é 中" * (k % 7), None) for k in range(40)]
    rows += [(50, None, None, "x"), (51, "u", "", None), (52, "u", "x" * 300_000, None), (None, "u", "<p>page 3 é 中" * 3, None), (None, None, "alone", None), rows[9], rows[2]]
    pages = spark.createDataFrame(rows, PAGES)
    write_archives(pages, str(tmp_path / "warc"), least=20, most=2000)
    found = read_archives(spark, str(tmp_path / "warc")).collect()
    assert {r.problem for r in found} == {None}
    least = {}
    for i, _, html, _ in rows:
        if i is not None:
            least[html or ""] = min(least.get(html or "", i), i)
    want = []
    for i, _, html, _ in rows:
        body = (html or "").encode()
        first = least.get(html or "", i)
        again = len(body) >= 20 and i != first
        want.append((f"urn:page:{'' if i is None else i}", len(body), digest(body), "revisit" if again else "response", f"urn:page:{first}" if again else None, b"" if again else body))
    got = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_reader_goes_on_after_damage():
    draw = random.Random(1)
    # Deliberately corrupted archives, made up for the test.
    members = [gzip.compress(record(k, "u", draw.randbytes(400), None, "d")) for k in range(8)]
    members[2] = members[2][:100] + b"\0\0\0\0" + members[2][104:]
    members[5] = members[5][:150]
    plain = record(8, "u", b"plain text", None, "d")
    wrong = plain.replace(b"plain text", b"plain test")
    whole = b"junk" + b"".join(members) + plain + wrong + plain + plain[:90]
    found = list(salvage(whole))
    assert [f.fields["record_id"] for f in found if f.fields] == [f"urn:page:{k}" for k in (0, 1, 3, 4, 6, 7, 8, 8)]
    gaps = [(f.first, f.last) for f in found if f.problem]
    ends = [4 + sum(map(len, members[:k])) for k in range(9)]
    tail = ends[8] + len(plain)
    assert gaps == [(0, 4), (ends[2], ends[3]), (ends[5], ends[6]), (tail, tail + len(plain)), (tail + 2 * len(plain), len(whole))]


def test_empty_file_and_table(spark, tmp_path):
    assert list(salvage(b"")) == []
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_one_bad_record_leaves_the_others_of_its_member():
    draw = random.Random(2)
    # Deliberately corrupted archives, made up for the test.
    records = [record(k, "u", draw.randbytes(50_000), None, "d") for k in range(5)]
    wrong = records[2][:-10] + b"damaged" + records[2][-3:]
    whole = gzip.compress(b"".join([*records[:2], wrong, *records[3:]]))
    names = lambda data: [f.fields["record_id"][-1] for f in salvage(data) if f.fields]
    assert names(whole) == ["0", "1", "3", "4"]
    assert [(f.first, f.last) for f in salvage(whole) if f.problem] == [(0, len(whole))]
    member = gzip.compress(b"".join(records))
    assert names(member[: len(member) // 2]) == ["0", "1"]
    assert names(member[:130_000] + b"\xff" * 40_000 + member[170_000:])[:2] == ["0", "1"]


def test_only_http_records_have_http_headers():
    text = b"first part\r\n\r\nsecond part"
    plain = b"WARC/1.0\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    assert [f.fields["payload"] for f in salvage(plain)] == [text]


SHA256 = hashlib.sha256(b"some text").digest()


@pytest.mark.parametrize(
    "said",
    [
        f"sha1:{digest(b'some text')}",
        f"SHA-1:{hashlib.sha1(b'some text').hexdigest().upper()}",
        f"sha256:{SHA256.hex()}",
        f"sha-256:{base64.b64encode(SHA256).decode()}",
        f"sha256:{base64.b32encode(SHA256).decode()}",
        f"md5:{hashlib.md5(b'some text').hexdigest()}",
        "blake3:unknown",
    ],
)
def test_reader_accepts_every_kind_of_digest(said):
    plain = record(1, "u", b"some text", None, "d").replace(f"sha1:{digest(b'some text')}".encode(), said.encode())
    (found,) = salvage(plain)
    assert found.fields["payload_digest"] == digest(b"some text")
    if not said.startswith("blake3"):
        # Deliberately damaged, made up for the test.
        (found,) = salvage(plain.replace(b"some text", b"sore text"))
        assert found.problem == "wrong digest"


def test_revisits_state_their_digest():
    again = record(2, "u", b"some text", 1, "d")
    as_hex = again.replace(digest(b"some text").encode(), hashlib.sha1(b"some text").hexdigest().encode())
    other = again.replace(f"sha1:{digest(b'some text')}".encode(), b"sha256:abc")
    assert [next(salvage(x)).fields["payload_digest"] for x in (again, as_hex, other)] == [digest(b"some text")] * 2 + ["sha256:abc"]
