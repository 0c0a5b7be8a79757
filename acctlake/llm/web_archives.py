"""Web archives (WARC): a writer that stores equal pages once, and a reader that salvages damaged files.

The reader checks every record: its header, its length, the blank lines behind
it and its payload digest. After a failed check it searches for the next
version line or gzip member and goes on from there, so one damaged record does
not cost the ones behind it; what it had to skip is returned as a gap with its
byte range. The same holds inside a gzip member with several records, also for
the readable part of a damaged one, where only a matching digest shows that a
record is sound.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from acctlake.llm.common import read_table
from acctlake.session import scratch_dir

# Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2025-01-01T00:00:00Z"
END = "\r\n\r\n"

RECORD = (
    "file string, start long, end long, problem string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)
_VERSION = re.compile(rb"WARC/1\.[0-9]\r?\n")
_NEXT = re.compile(rb"WARC/1\.[0-9]\r?\n|\x1f\x8b\x08")
# Compressed bytes read at once.
PIECE = 1 << 16
# Records are written in blocks of about so many compressed bytes, and files hold so many blocks.
BLOCK_BYTES = 1 << 20
FILE_BLOCKS = 128
# Records are handed on when their payloads reach so many bytes, or when there are so many records.
BATCH_BYTES = 1 << 24
BATCH_RECORDS = 5_000


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` to pages (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is stored and the others refer to it. A null page is empty.
    """
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "payload_digest", F.sha1(F.col("html").cast("binary"))
    )
    shared = (
        read.filter(F.octet_length("html") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return read.join(shared, "payload_digest", "left").select(
        "page_id",
        "url",
        "html",
        "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("stored")).alias("refers_to"),
    )


def record_name(page_id: Column) -> Column:
    """The record id of a page; one without a ``page_id`` has an empty number."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def gzip_member(data: bytes) -> bytes:
    return zlib.compress(data, wbits=31)


def _compressed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as gzip members of their own, joined to blocks; only a record that is longer makes a longer block."""
    block, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            member = gzip_member(record.as_py())
            if block and size + len(member) > BLOCK_BYTES:
                yield pa.RecordBatch.from_pydict({"value": [b"".join(block)]})
                block, size = [], 0
            block.append(member)
            size += len(member)
    if block:
        yield pa.RecordBatch.from_pydict({"value": [b"".join(block)]})


def write_archives(pages: DataFrame, path: str, blocks_per_file: int = FILE_BLOCKS) -> None:
    """Write one WARC record per page, each a gzip member, into files under ``path``.

    Revisits keep the HTTP header, with the payload's length, but not the
    payload. Line breaks in a URL are dropped, as they would end its header.
    """
    full = F.octet_length("html").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), full, F.lit(END)
    )
    body = F.when(F.col("record_type") == "revisit", http).otherwise(F.concat(http, "html"))
    reference = F.when(
        F.col("record_type") == "revisit",
        F.concat(F.lit("WARC-Refers-To: "), record_name(F.col("refers_to")), F.lit(f"\r\nWARC-Profile: {PROFILE}\r\n")),
    ).otherwise("")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        "record_type",
        F.lit("\r\nWARC-Record-ID: "),
        record_name(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {DATE}\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "payload_digest",
        F.lit("\r\n"),
        reference,
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("body").cast("string"),
        F.lit(END),
        "body",
    )
    records = pages.withColumn("body", body).select(F.concat(record, F.lit(END)).cast("binary").alias("record"))
    blocks = records.mapInArrow(_compressed_blocks, "value binary").select(F.col("value").cast("string"))
    # The text writer copies the bytes as they are, and ends each block with a separator: here an empty gzip member.
    blocks.write.option("encoding", "ISO-8859-1").option("lineSep", gzip_member(b"").decode("latin-1")).option(
        "maxRecordsPerFile", blocks_per_file
    ).text(path)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines())
    return {name.strip().lower(): value.strip() for name, _, value in pairs if _}


def _hex_digest(value: str) -> str | None:
    """A SHA-1 digest in hex, from hex or the customary base 32; None for other algorithms."""
    kind, _, digest = value.partition(":")
    if kind.lower() != "sha1":
        return None
    try:
        return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()
    except ValueError:
        return "unreadable"


def parse_record(data: bytes, at: int, sound: bool = True) -> tuple[dict, int]:
    """The record whose version line starts at ``at``, and where it ends.

    Raises ValueError naming the check that failed. Unless the data is known to
    be ``sound``, a record without a digest of its payload fails too.
    """
    version = _VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    gap = re.compile(rb"\r?\n\r?\n").search(data, version.end(), version.end() + (1 << 20))
    if not gap or _VERSION.search(data, version.end(), gap.end()):
        raise ValueError("header without end")
    head = _headers(data[version.end():gap.start()])
    size = head.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", size):
        raise ValueError("no length")
    end = gap.end() + int(size)
    if end > len(data):
        raise ValueError("cut short")
    if not data.startswith((b"\r\n\r\n", b"\n\n"), end):
        raise ValueError("wrong length")
    block = data[gap.end():end]
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
    kind = head.get("warc-type", "")
    digest = _hex_digest(head.get("warc-payload-digest", ""))
    if not sound and (kind == "revisit" or digest is None):
        raise ValueError("no digest to check")
    if kind == "revisit":
        told = _headers(http).get("content-length", "") if payload is not block else ""
        size = int(told) if re.fullmatch("[0-9]{1,15}", told) else None
        payload = None
    else:
        real = hashlib.sha1(payload).hexdigest()
        if digest not in (None, real):
            raise ValueError("wrong digest")
        digest = real
    return {
        "record_id": head.get("warc-record-id"),
        "record_type": kind,
        "target_uri": head.get("warc-target-uri"),
        "refers_to": head.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }, end + (4 if data.startswith(b"\r\n\r\n", end) else 2)


def _unzip(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What can be read of a gzip member, where reading ended, and the problem if it is damaged or cut short."""
    member, out = zlib.decompressobj(wbits=31), []
    while at < len(data) and not member.eof:
        before = member.copy()
        try:
            out.append(member.decompress(data[at:at + PIECE]))
        except zlib.error:
            # Again byte by byte, to keep what comes before the damage.
            for at in range(at, len(data)):
                try:
                    out.append(before.decompress(data[at:at + 1]))
                except zlib.error:
                    break
            return b"".join(out), at + 1, "damaged member"
        at = min(at + PIECE, len(data)) - len(member.unused_data)
    return b"".join(out), at, "" if member.eof else "member cut short"


def _salvage_plain(content: bytes, sound: bool) -> Iterator[dict]:
    """Records and gaps of a gzip member's content; gaps name their bytes in it."""
    at = 0
    while at < len(content):
        try:
            record, at = parse_record(content, at, sound)
            yield record
        except ValueError as error:
            lost, problem = at, str(error)
            while at < len(content):
                following = _VERSION.search(content, at + 1)
                at = following.start() if following else len(content)
                try:
                    parse_record(content, at, sound)
                    break
                except ValueError:
                    continue
            yield {"problem": f"{problem} (bytes {lost} to {at} of the member's content)"}


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive, plain or in gzip members, and gaps with their byte ranges.

    A gap has a ``problem`` and no record fields; neighbouring damage is one gap.
    What lies inside a gzip member has the byte range of the member.
    """
    at, lost, problem = 0, None, ""
    while at < len(data):
        found, end, damage, searched = [], at, "", at + 1
        if data.startswith(b"\x1f\x8b\x08", at):
            content, end, damage = _unzip(data, at)
            found = list(_salvage_plain(content, damage != "damaged member"))
            if damage and found and "problem" in found[-1]:
                damage = f"{damage}: {found.pop()['problem']}"
            if found:
                searched = end  # stored blocks show the records just read once more
        else:
            try:
                record, end = parse_record(data, at)
                found = [record]
            except ValueError as error:
                damage = str(error)
        if found and lost is not None:
            yield {"start": lost, "end": at, "problem": problem}
            lost = None
        for record in found:
            yield {"start": at, "end": end, **record}
        if damage:
            if lost is None:
                lost, problem = at, damage
            marks = (mark for mark in _NEXT.finditer(data, at + 1) if mark.start() >= searched or mark[0][:1] == b"\x1f")
            end = next((mark.start() for mark in marks), len(data))
        at = end
    if lost is not None:
        yield {"start": lost, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap of the archives under ``path``.

    Gaps have a ``problem`` and a byte range; records have neither a problem nor
    a missing field. An archive is read by one task, which holds its stored bytes
    and a bounded number of records; a file may have up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    fields = T.StructType.fromDDL(RECORD)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                found, size = [], 0
                for record in salvage(content.as_py()):
                    found.append({"file": file.as_py(), **record})
                    size += len(record.get("payload") or b"")
                    if size >= BATCH_BYTES or len(found) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(found, schema=arrow)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=arrow)

    return files.mapInArrow(run, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder, read the archives back and return what they say of each page."""
    path = scratch_dir(spark, "archives")
    write_archives(with_revisits(read_table(spark, folder, "pages")), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_archives(spark, path).filter("problem is null").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
