"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file opens with a version block, which says whether each record's
header line has five fields (version 1) or ten (version 2). The line ends
with the length of the HTTP response that follows. WARC records need more
than that: their identifiers, timestamps, types and digests are derived from
the response and its place in the archive, so a repeated conversion gives
the same records.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.session import materialize, run_folder

#: Fields of a record's header line in either version; the length is always the last.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
ITEM_HEADER = "X-Item-Id"
RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2_000


def unpacked(data: bytes) -> bytes:
    """The content of an archive, whether gzipped (in one or many members) or plain."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data) + member.flush())
        data = member.unused_data
    return b"".join(parts) if parts else data


def header_value(head: bytes, name: str) -> str | None:
    """The value of a header in a block of header lines, whatever its case."""
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bytes]]:
    """``(offset, fields, http_head, payload)`` of each record after the version block.

    URLs may hold spaces or be empty: fields are counted from the end of the line. An
    archive that breaks off gives the records that are whole.
    """
    at, version = 0, None
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            return
        names = ARC_FIELDS[version or b"1"]
        fields = dict(zip(names, data[at:end].rstrip().decode("utf-8", "replace").rsplit(" ", len(names) - 1)))
        if not fields.get("length", "").isdigit():
            raise ValueError(f"no record header at byte {at}")
        body = data[end + 1:end + 1 + int(fields["length"])]
        if len(body) < int(fields["length"]):
            return
        if version is None:
            version = body.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
        else:
            head, gap, payload = body.partition(b"\r\n\r\n")
            yield at, fields, head + gap, payload
        at = end + 1 + int(fields["length"])


def warc_records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """``(header_lines, content)`` of each record of a WARC archive, by the declared lengths."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        length = int(header_value(data[start:end], "Content-Length"))
        yield data[start:end], data[end + 4:end + 4 + length]
        at = end + 4 + length


def read_arc(archives: DataFrame, payloads: bool) -> DataFrame:
    """One row per record of ``archives`` (``path``, ``content``), with its HTTP response if ``payloads``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for at, fields, head, payload in arc_records(unpacked(content)):
                    item = header_value(head, ITEM_HEADER)
                    rows.append((path, at, int(item) if item else None, fields["url"], fields["ip"], fields["date"],
                                 len(payload), hashlib.sha256(payload).hexdigest(),
                                 head if payloads else None, payload if payloads else None))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns).astype({"item": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=columns).astype({"item": "Int64"})

    columns = ["archive", "at", "item", "url", "ip", "date", "payload_bytes", "digest", "head", "payload"]
    return archives.select("path", "content").mapInPandas(
        parse, "archive string, at long, item long, url string, ip string, date string, payload_bytes long, "
               "digest string, head binary, payload binary")


def convert_arc(archives: DataFrame, folder: str) -> None:
    """Write the records of ARC ``archives`` as gzipped WARC files in ``folder``, which must not exist yet.

    Of the records with equal payloads of at least 100 bytes, the one with
    the smallest item id (then the first by archive and position) becomes a
    ``response``; the others become ``revisit`` records that refer to it and
    hold no payload. Which record is which is settled on digests alone, so a
    payload that a third of all records share is never gathered. Records
    without an item id count as last.
    """
    place = F.struct(F.col("item").isNull().alias("no_item"), "item", "archive", "at")
    known = materialize(read_arc(archives, payloads=False).select("archive", "at", "item", "payload_bytes", "digest"),
                        "arc-records")
    firsts = (known.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    revisits = (known.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).join(firsts, "digest").where(place != F.col("first"))
                .select("archive", "at", F.col("first.item").alias("first_item"),
                        record_id(F.col("first.archive"), F.col("first.at"), F.col("digest")).alias("first_id")))
    rows = read_arc(archives, payloads=True).join(materialize(revisits, "arc-revisits"), ["archive", "at"], "left")
    revisit = F.col("first_id").isNotNull()
    content = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    stamp = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("archive"), F.col("at"), F.col("digest"))),
        F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-IP-Address: "), F.col("ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: "), F.col("first_id")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("X-Refers-To-Item: "), F.when(revisit, F.col("first_item"))),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content)),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END), content.cast("string"))
    (rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def record_id(archive, at, digest):
    """A stable URN for the record at a place of an archive."""
    code = F.md5(F.concat_ws("|", F.element_at(F.split(archive, "/"), -1), at.cast("string"), digest))
    return F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def read_warc(archives: DataFrame) -> DataFrame:
    """One row per WARC record of ``archives`` (``path``, ``content``).

    ``payload_bytes`` and ``payload_digest`` are those of the full payload:
    measured on a response, stated by a revisit. ``page_id`` is the item id
    of the response, ``refers_to`` that of the one that a revisit repeats.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, body in warc_records(unpacked(content)):
                    http, _, payload = body.partition(b"\r\n\r\n")
                    kind = header_value(head, "WARC-Type")
                    item, first = header_value(http, ITEM_HEADER), header_value(head, "X-Refers-To-Item")
                    full = kind == "response"
                    rows.append((int(item) if item else None, header_value(head, "WARC-Target-URI"),
                                 len(payload) if full else int(header_value(head, "X-Payload-Length")),
                                 hashlib.sha256(payload).hexdigest() if full
                                 else header_value(head, "WARC-Payload-Digest").removeprefix("sha256:"),
                                 kind, int(first) if first else None))
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return archives.select("content").mapInPandas(
        parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def read_archives(spark, folder: str) -> DataFrame:
    """The archive files in ``folder``, whole, one per row."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)


def archive_round_trip(archives: DataFrame) -> DataFrame:
    """Convert ARC ``archives`` to WARC files in shared storage, and return the records read back from them."""
    spark = archives.sparkSession
    folder = run_folder(spark, "warc")
    convert_arc(archives, folder)
    return read_warc(read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
