"""Round trips through web archives."""

import glob
import hashlib
import random

import zstandard

from tests.llm.corpus import words
from tidewater.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def made_up_pages():
    rng = random.Random(8)
    bodies = [f"<html><body class='page'><p>{words(rng, rng.randint(1, 200))}</p></body></html>" for _ in range(300)]
    bodies += [bodies[0]] * 100 + ["short"] * 3 + [None, "", "\r\n\r\n", "P*M\x18\0\0\0\0" * 20, "é" * 200_000, "a" * 99, "a" * 99]
    ids = rng.sample(range(-500, 5000), len(bodies))
    return [(i, rng.choice([None, "https://a.example/ü x\r\nWARC-Type: y", "https://a.example/?q=1%20"]), b, "extra")
            for i, b in zip(ids, bodies)]


def test_archives_hold_every_page(spark, scratch):
    rows = made_up_pages()
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/warc")
    first = {}
    for i, _, html, _ in sorted(rows):
        first.setdefault(html, i)
    expected = {}
    for i, url, html, _ in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != i
        expected[str(i)] = ("revisit" if again else "response", str(first[html]) if again else None, None if again else data,
                            len(data), hashlib.sha256(data).hexdigest())
    got = read_archives(spark, f"{scratch}/warc").collect()
    assert len(got) == len(rows) and sum(r.record_type == "revisit" for r in got) == 100
    assert {r.record_id: (r.record_type, r.refers_to, r.payload, r.payload_bytes, r.payload_digest) for r in got} == expected
    assert {r.url for r in got} == {None, "https://a.example/%C3%BC%20x%0D%0AWARC-Type:%20y", "https://a.example/?q=1%20"}


def test_archives_are_read_by_other_decoders(spark, scratch):
    write_archives(spark.createDataFrame(made_up_pages(), SCHEMA).coalesce(1), f"{scratch}/warc")
    with open(glob.glob(f"{scratch}/warc/part-*")[0], "rb") as f:
        data = f.read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    text = decoder.stream_reader(data, read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\n") and text.count(b"\r\nWARC-Record-ID: <urn:record:") == len(made_up_pages())


def test_same_id_on_different_pages(spark, scratch):
    a, b = "a" * 200, "b" * 200
    rows = [(1, None, a, ""), (2, None, a, ""), (2, None, b, ""), (2, None, a, "")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/warc")
    got = sorted((r.record_id, r.record_type, r.refers_to or "") for r in read_archives(spark, f"{scratch}/warc").collect())
    assert got == [("1", "response", ""), ("2", "response", ""), ("2", "revisit", "1"), ("2", "revisit", "1")]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/warc")
    assert read_archives(spark, f"{scratch}/warc").count() == 0
