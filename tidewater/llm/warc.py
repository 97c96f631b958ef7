"""Web archives of individually compressed records that share a dictionary.

Small web pages compress badly one by one, because each must repeat the markup that all of them
have. So a Zstandard dictionary is built from a sample of the records. Every archive begins with it,
in a skippable frame, and each record that follows is a frame of its own, which can be read without
the others. Records end with an empty skippable frame. Decoders skip it, and Spark can split large
archives there, so many tasks can read one archive.

Pages that equal an earlier one are written as revisit records, which name it and have no payload.
"""

import datetime
import hashlib
import os
import re
import struct
import urllib.parse

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.workspace import new_run_dir
from ..sources.tables import read_table

RECORD_END = "P*M\x18\0\0\0\0"  # an empty skippable frame
DICTIONARY_FRAME = b"]*M\x18"  # the number that begins a skippable frame with a dictionary
RECORD_URI = "urn:record:"
NO_URL = "about:blank"
BATCH_BYTES = 16 << 20  # of unpacked records handed on at once
RECORD_COLUMNS = ("record_id string, record_type string, url string, refers_to string, payload binary, "
                  "payload_bytes long, payload_digest string")


def headers(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the record ``refers_to``."""
    revisit = refers_to is not None
    body = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_URI}{urllib.parse.quote(record_id, safe='')}>",
        "WARC-Target-URI": NO_URL if url is None else re.sub(r"[^!-~]+", lambda m: urllib.parse.quote(m[0]), url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{RECORD_URI}{urllib.parse.quote(refers_to, safe='')}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(body)}
    return headers("WARC/1.1", fields) + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD_COLUMNS``. Length and digest are those of the payload read, or those
    that a revisit states."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    record_id, refers_to = (
        urllib.parse.unquote(x[1 + len(RECORD_URI):-1]) if x else None
        for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
    url = None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return record_id, "revisit", url, refers_to, None, size, fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return record_id, "response", url, None, payload, len(payload), hashlib.sha256(payload).hexdigest()


def pack(encoder: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """The record as one frame, or as several if it would hold the bytes that end a record."""
    frame, half = encoder.compress(record), len(record) // 2
    return frame if RECORD_END.encode() not in frame else pack(encoder, record[:half]) + pack(encoder, record[half:])


def build_dictionary(payloads: DataFrame, records: int = 2000, record_bytes: int = 1 << 16,
                     dictionary_bytes: int = 1 << 16) -> bytes:
    """A dictionary from about ``records`` random payloads of up to ``record_bytes``; longer ones
    gain nothing from it. Empty when there is too little text to build one."""
    small = payloads.where(f"octet_length(payload) BETWEEN 1 AND {record_bytes}").select("payload")
    n = small.count()
    sample = [bytes(r.payload) for r in small.where(f"pmod(xxhash64(payload), {max(n, 1)}) < {records}")
              .limit(2 * records).collect()]
    end = RECORD_END.encode()
    try:
        dictionary = zstandard.train_dictionary(dictionary_bytes, [p for p in sample if end not in p]).as_bytes()
    except zstandard.ZstdError:
        return b""
    return b"" if end in dictionary else dictionary


def earlier_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(id, digest, refers_to) of pages whose payload equals that of a page with a smaller id."""
    digests = pages.where(f"octet_length(payload) >= {min_bytes}").select("id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(first, "digest").where("id > refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", min_revisit_bytes: int = 100) -> None:
    """Writes a record for every row to new archives in the folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes``, that of the smallest id is a response and
    the others revisit it. A null payload is written as an empty one. In URLs, blanks, control
    characters and letters beyond ASCII are percent-encoded. Rows of equal ids are all written.
    Ids must not be null; other columns are not read; an empty input gives a folder without
    records. The files are ``.warc.zst`` archives under the names that Spark gives to part files."""
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    dictionary = build_dictionary(pages)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder, started = zstandard.ZstdCompressor(level=9, dict_data=shared, write_checksum=True), False
        for batch in batches:
            frames = []
            if batch.num_rows and dictionary and not started:
                frames.append(DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary)
            started = started or batch.num_rows > 0
            for record_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                frames.append(pack(encoder, format_record(record_id, url, payload, refers_to, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    # Matched by id and digest, as an id can stand on several different pages.
    copies = earlier_copies(pages, min_revisit_bytes)
    typed = (pages.withColumn("digest", F.sha2("payload", 256)).join(copies, ["id", "digest"], "left")
             .selectExpr("string(id)", "url", "payload", "string(refers_to)"))
    (typed.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, as ``RECORD_COLUMNS``. A revisit has no payload."""
    frames = spark.read.option("lineSep", RECORD_END).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.expr(f"startswith(frame, X'{DICTIONARY_FRAME.hex()}')")
    # Archives that were written together share one dictionary.
    shared = [bytes(r.frame)[8:] for r in frames.where(leading).distinct().collect()]

    def decompress(batches):
        known = {d.dict_id(): d for d in map(zstandard.ZstdCompressionDict, shared)}
        decoders = {i: zstandard.ZstdDecompressor(dict_data=d) for i, d in known.items()} | {0: zstandard.ZstdDecompressor()}
        records, size = [], 0
        for batch in batches:
            for frame in batch.column(0):
                frame = frame.as_py()
                decoder = decoders[zstandard.get_frame_parameters(frame).dict_id]
                record = decoder.stream_reader(frame, read_across_frames=True).read()
                records.append(parse_record(record))
                size += len(record)
                if size > BATCH_BYTES:
                    yield as_batch(records)
                    records, size = [], 0
        if records:
            yield as_batch(records)

    def as_batch(records):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names=names)

    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
    return frames.where(~leading).mapInArrow(decompress, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives and returns what these hold for each page."""
    path = os.path.join(new_run_dir(spark, "warc"), "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).selectExpr(
        "bigint(record_id) AS page_id", "payload_bytes", "payload_digest", "record_type", "bigint(refers_to) AS refers_to")
