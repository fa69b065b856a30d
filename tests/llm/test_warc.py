"""Web archives: a round trip, and archives that the tests damage on purpose."""

import gzip
import hashlib
import random

import pytest

from urbanflow.llm.warc import read_archives, salvage, write_archives

PAGES = "page_id long, url string, html string, digest string, bytes string, record string"


def record(number, payload=b"some text", kind="resource", digest=None):
    digest = digest or hashlib.sha1(payload).hexdigest()
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return head.encode() + b"Content-Length: %d\r\n\r\n" % len(payload) + payload + b"\r\n\r\n"


def found(data):
    """Numbers of the records and the gaps of an archive."""
    rows = list(salvage(data))
    numbers = [int(r["record_id"][10:-1]) for r in rows if "problem" not in r]
    return numbers, [(r["start"], r["end"]) for r in rows if "problem" in r]


def test_sound_archives():
    records = [record(i, b"\r\n\r\nWARC/1.0\r\n" * i) for i in range(6)]
    assert found(b"".join(records)) == ([*range(6)], [])
    assert found(b"".join(map(gzip.compress, records))) == ([*range(6)], [])
    assert found(gzip.compress(b"".join(records))) == ([*range(6)], [])
    assert found(b"") == ([], [])


@pytest.mark.parametrize("pack,checked", [(bytes, -2900), (gzip.compress, 10)], ids=["plain", "gzip"])
def test_later_records_survive_damage(pack, checked):
    """A changed byte is noticed in a plain record's payload, in all of a
    member behind its header, and in the bytes that both begin with."""
    rng = random.Random(1)
    records = [pack(record(i, rng.randbytes(1500).hex().encode())) for i in range(5)]
    start, end = len(b"".join(records[:2])), len(b"".join(records[:3]))
    places = range(len(records[2]))
    for at in [0, 1, *rng.sample(places[checked:], 100)]:
        broken = bytearray(b"".join(records))
        broken[start + at] ^= 0x55
        assert found(bytes(broken)) == ([0, 1, 3, 4], [(start, end)])
    whole = b"".join(records)
    assert found(whole[: end - 10]) == ([0, 1], [(start, end - 10)])
    assert found(whole[:start] + b"noise" + whole[start:]) == ([*range(5)], [(start, start + 5)])
    assert found(whole[:start] + whole[start + 20 :]) == ([0, 1, 3, 4], [(start, end - 20)])


def test_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(1, "http://a/", long), (7, "http://b/\r\nx", long), (3, None, long), (7, "http://b/", long), (4, "u", None),
             (5, "u", ""), (6, "u", "short"), (8, "u", "short"), (None, "u", long), (9, "u", "x" * 300_000)]
    frame = spark.createDataFrame([(*p, "clash", "clash", "clash") for p in pages], PAGES).repartition(3)
    write_archives(frame, f"{tmp_path}/archives")
    rows = read_archives(spark, f"{tmp_path}/archives").collect()
    assert all(r.problem is None for r in rows)
    got = []
    for r in rows:
        assert r.record_type == "revisit" or hashlib.sha1(r.payload).hexdigest() == r.payload_digest
        page = int(r.record_id[10:-1]) if r.record_id.startswith("<urn:page:") else None
        got.append((page, r.target_uri, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to))
    expected = []
    for page, url, html in pages:
        data = (html or "").encode()
        again = html == long and page in (1, 3)
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        expected.append((page, url, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
                         "<urn:page:7>" if again else None))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 0


def test_damaged_file(spark, tmp_path):
    data = record(1) + record(2, digest="0" * 40) + record(3)
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, [record(4), record(5)])))
    (tmp_path / "two.warc").write_bytes(data)
    rows = read_archives(spark, str(tmp_path), payloads=False).collect()
    assert sorted(r.record_id for r in rows if r.record_id) == [f"<urn:test:{i}>" for i in (1, 3, 4, 5)]
    (gap,) = [r for r in rows if r.problem]
    assert gap.archive.endswith("two.warc") and (gap.start, gap.end) == (len(record(1)), len(data) - len(record(3)))
    assert gap.problem == "payload digest differs"
