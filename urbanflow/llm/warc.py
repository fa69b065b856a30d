"""Web archives: writes pages as WARC 1.1 files and reads archives back, also
damaged ones.

Every record ends with two line ends, which is what the text writer puts between
rows. So Spark writes the files itself, to any store it knows, and a task that
is run again replaces what it left.

The reader checks each record and, after one that fails, searches for the next
gzip member or version line that starts a sound record. What lies between is
reported as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32decode
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators.sizing import broadcast_if_small

LINE_END = "\r\n"
RECORD_END = LINE_END * 2
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: An archive is read as one value, so files hold about this many bytes.
ARCHIVE_BYTES = 32 << 20
MOST_KEPT_PAYLOADS = 1_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "archive string, start long, end long, problem string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"
)
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"
CANDIDATE = re.compile(VERSION.pattern + b"|" + GZIP)
#: Payload bytes that a reading task returns at once.
HELD_BYTES = 8 << 20


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``)
    as archives in the folder ``path``, which must not exist.

    Of rows with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with
    the largest ``page_id`` is stored as a response and the others as revisits
    of it, without the payload; rows that repeat this id are all responses. A null
    payload is empty, a null url gives a record without one, and line ends in a
    url are percent-encoded. Rows with a null ``page_id`` get a random record id
    and are always responses. Other columns are ignored.
    """
    rows = pages.select(
        "page_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    digests = rows.select("page_id", "bytes", "digest")
    size = digests.agg(F.count("*").alias("n"), F.sum("bytes").alias("total")).first()
    repeated = (
        digests.where((F.col("bytes") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "kept_id")
    )
    rows = rows.join(broadcast_if_small(repeated, MOST_KEPT_PAYLOADS), "digest", "left")
    revisits = F.coalesce(F.col("kept_id") != F.col("page_id"), F.lit(False))

    def field(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(LINE_END))

    def uri(page_id: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + LINE_END), field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.col("bytes").cast("string")), F.lit(LINE_END),
    )
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    block = F.concat(http, F.when(revisits, F.lit("")).otherwise(F.col("html")))
    header = F.concat(
        F.lit("WARC/1.1" + LINE_END),
        field("WARC-Type", F.when(revisits, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", F.coalesce(uri("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(revisits, F.concat(field("WARC-Refers-To", uri("kept_id")), field("WARC-Profile", F.lit(REVISIT_PROFILE))))
        .otherwise(F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE_END),
    )
    records = max(1, int(ARCHIVE_BYTES * (size.n or 1) // ((size.total or 0) + 600 * (size.n or 1))))
    (
        rows.select(F.concat(header, block).alias("record"))
        .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records).text(path)
    )


class Damaged(ValueError):
    """A record that fails a check; says which."""


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _sha1(digest: str | None) -> str | None:
    """A labelled SHA-1 digest, in base 32 or 16, as hex digits."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    try:
        return b32decode(value, casefold=True).hex() if len(value) == 32 else value.lower()
    except ValueError:
        return value


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends. Raises ``Damaged``
    if its version line, type, id, length, end or payload digest is wrong."""
    version = VERSION.match(data, at)
    if not version:
        raise Damaged("no version line")
    header_end = data.find(b"\r\n\r\n", at)
    fields = _fields(data[version.end() : header_end]) if header_end >= 0 else {}
    if not fields.get("warc-type") or not fields.get("warc-record-id"):
        raise Damaged("no record type or id")
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no content length")
    start = header_end + 4
    end = start + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("no record end after the content length")
    payload, http = data[start:end], {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(head)
    kind, size = fields["warc-type"], len(payload)
    digest, known = hashlib.sha1(payload).hexdigest(), _sha1(fields.get("warc-payload-digest"))
    if kind == "revisit":
        told = http.get("content-length", "")
        digest, size = known, int(told) if re.fullmatch("[0-9]{1,18}", told) else None
    elif known and known != digest:
        raise Damaged("payload digest differs")
    return {
        "record_type": kind, "record_id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` holds, its end, and what is wrong with it.
    Of a damaged member, what could be unpacked."""
    unpack, parts, size = zlib.decompressobj(31), [], 1 << 16
    while at < len(data):
        try:
            parts.append(unpack.decompress(data[at : at + size]))
        except zlib.error:
            return b"".join(parts), at, "damaged gzip member"
        at += size
        if unpack.eof:
            return b"".join(parts), min(at, len(data)) - len(unpack.unused_data), None
    return b"".join(parts), len(data), "gzip member is cut off"


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive and the gaps between them, in order.

    Plain records and gzip members may follow each other. A record has its
    ``start`` and ``end``, those of a member if it is packed in one; a gap also
    has the ``problem`` that opened it. An empty archive has neither.
    """
    at, gap = 0, None
    while at < len(data):
        try:
            if data.startswith(GZIP, at):
                content, end, problem = _member(data, at)
                inside = list(salvage(content)) if VERSION.search(content) else []
                records = [r for r in inside if "problem" not in r]
                problem = problem or next((r["problem"] for r in inside if "problem" in r), None)
                if not records:
                    raise Damaged(problem or "no record in the gzip member")
            else:
                record, end = parse_record(data, at)
                records, problem = [record], None
        except Damaged as damage:
            gap = gap or (at, str(damage))
            found = CANDIDATE.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap:
            yield {"start": gap[0], "end": at, "problem": gap[1]}
        for record in records:
            yield record | {"start": at, "end": end}
        gap = (at, problem) if problem else None
        if problem:
            found = CANDIDATE.search(data, at + 1)
            end = found.start() if found else len(data)
        at = end
    if gap:
        yield {"start": gap[0], "end": len(data), "problem": gap[1]}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in the folder ``path``, plain or gzip.

    Records have a null ``problem``. Gaps have only ``archive``, ``start``, ``end``
    and ``problem``: keep them to know which bytes were given up. A revisit's
    ``payload_bytes`` and ``payload_digest`` are those of the payload that it
    refers to. ``payload`` is null if ``payloads`` is false. An archive is read
    by one task and must fit into its memory.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, content in zip(frame.path, frame.content):
                rows, held = [], 0
                for row in salvage(bytes(content)):
                    held += len(row.get("payload", b""))
                    rows.append(row | {"archive": archive} | ({} if payloads else {"payload": None}))
                    if held > HELD_BYTES:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, RECORD_SCHEMA)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"payload_bytes": "Int64"}).astype(object).where(frame.notna(), None)
