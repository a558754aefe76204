"""Convert legacy ARC crawl archives to WARC, and read WARC records back.

An ARC file opens with a version block whose last line names the fields of every
record line; each record is such a line, as many bytes as it declares, and a
line break.  WARC wants more than that: record identifiers, ISO dates, record types
and payload digests, which are derived here.  Of equal payloads one is kept as a
response and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.session import new_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# What the field names of version 1 and 2 record lines are called here.
ARC_FIELDS = {
    "URL": "url",
    "IP-address": "ip",
    "Archive-date": "date",
    "Content-type": "mime",
    "Result-code": "status",
    "Checksum": "checksum",
    "Location": "location",
    "Offset": "offset",
    "Filename": "filename",
    "Archive-length": "length",
}


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, fields, block) of each record after the version block.

    Fields are split from the right, because an address may hold spaces and
    only the first field is free text.  A record whose line or length does not fit
    the file ends the archive: what follows a cut can't be told from content.
    """
    first = content.find(b"\n") + 1
    opening = content[: first - 1].split(b" ")
    if not content.startswith(b"filedesc://") or not opening[-1].isdigit():
        return
    at = first + int(opening[-1])
    version = content[first:at].splitlines()
    names = [ARC_FIELDS.get(n, n) for n in version[1].decode("latin-1").split(" ")] if len(version) > 1 else []
    while True:
        while content[at : at + 1] in (b"\n", b"\r"):
            at += 1
        end = content.find(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1) if end > 0 and names else []
        fields = dict(zip(names, values))
        length = fields.get("length", "")
        if len(values) != len(names) or not length.isdigit() or end + 1 + int(length) > len(content):
            return
        yield at, fields, content[end + 1 : end + 1 + int(length)]
        at = end + 1 + int(length)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with the blank line, and payload; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head = re.match(rb"(?s).*?\r?\n\r?\n", block)
    return (head[0], block[head.end() :]) if head else (block, b"")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(archive: str, offset: int) -> str:
    """The same identifier every time the same record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{archive}#{offset}')}>"


def iso_date(stamp: str) -> str:
    """``19961104142103`` as ``1996-11-04T14:21:03Z``; missing digits become the earliest moment."""
    digits = re.sub(r"\D", "", stamp)[:14]
    s = digits + "00000101000000"[len(digits) :]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def warc_record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC 1.1 record; headers that are None are left out."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _open(path: str):
    """File system and path of a Hadoop-style address, for use inside a task."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def convert_archives(archives: DataFrame, folder: str | None = None, order_header: str = "", least_bytes: int = 0) -> DataFrame:
    """Write one WARC file per ARC file and return the (path, records) of each.

    ``archives`` has path and content (binary), as Spark's ``binaryFile`` source
    gives them.  Records with equal payloads of ``least_bytes`` or more become one
    response and revisits of it; the response is the record with the smallest
    whole number in the HTTP header ``order_header``, then the first by archive and
    offset (a missing or other value comes last).  Only digests are compared
    across archives, payloads stay with their archive.  A task that runs twice
    writes two files, and only the one that counts is returned.  An archive that
    is null, empty or no ARC file gives a file without records.
    """
    spark = archives.sparkSession
    folder = folder or new_folder(spark, "warc")
    archives = archives.select("path", "content")
    order = re.compile(rb"(?im)^" + re.escape(order_header.encode()) + rb":[ \t]*(-?\d{1,18})[ \t]*\r?$")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, _, block in arc_records(content or b""):
                    head, payload = split_http(block)
                    rank = order.search(head) if order_header else None
                    rows.append((path, offset, payload_digest(payload), len(payload), int(rank[1]) if rank else (1 << 63) - 1))
                yield pd.DataFrame(rows, columns=["path", "offset", "digest", "size", "rank"])

    records = archives.mapInPandas(digests, "path string, offset long, digest string, size long, rank long").checkpoint()
    first = records.groupBy("digest").agg(F.min(F.struct("rank", "path", "offset")).alias("first"))
    revisits = (
        records.where(F.col("size") >= least_bytes).join(first, "digest")
        .where((F.col("path") != F.col("first.path")) | (F.col("offset") != F.col("first.offset")))
        .select("path", "offset", F.col("first.path").alias("of_path"), F.col("first.offset").alias("of_offset"))
    )

    def write(archive: pd.DataFrame, revisits: pd.DataFrame) -> pd.DataFrame:
        written = []
        known = {o: record_id(p, n) for o, p, n in zip(revisits["offset"], revisits["of_path"], revisits["of_offset"])}
        for path, content in zip(archive["path"], archive["content"]):
            system, target = _open(f"{folder}/{uuid.uuid4().hex}.warc.gz")
            system.create_dir(target.rpartition("/")[0], recursive=True)
            n = 0
            with system.open_output_stream(target, compression=None) as out:
                for offset, fields, block in arc_records(content or b""):
                    head, payload = split_http(block)
                    refers_to = known.get(offset)
                    record = warc_record({
                        "WARC-Type": "revisit" if refers_to else "response",
                        "WARC-Record-ID": record_id(path, offset),
                        "WARC-Date": iso_date(fields.get("date", "")),
                        "WARC-Target-URI": fields["url"],
                        "WARC-IP-Address": fields.get("ip"),
                        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
                        "WARC-Refers-To": refers_to,
                        "Payload-Length": len(payload),
                        "Content-Type": "application/http; msgtype=response" if head else fields.get("mime"),
                    }, head if refers_to else block)
                    out.write(gzip.compress(record, 6, mtime=0))
                    n += 1
            written.append((f"{folder}/{target.rpartition('/')[2]}", n))
        return pd.DataFrame(written, columns=["path", "records"])

    both = archives.groupBy("path").cogroup(revisits.groupBy("path"))
    return both.applyInPandas(write, "path string, records long").checkpoint()


def warc_records(lines) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an open, decompressed WARC file."""
    while line := lines.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := lines.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, lines.read(int(headers["content-length"]))


def read_warc(files: DataFrame) -> DataFrame:
    """Records of the compressed WARC files that ``files`` (path) lists, without their payloads.

    Files are read as streams, so a task holds one record at a time.  The payload's
    digest is checked where the record has the payload.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, target = _open(path)
            rows = []
            with system.open_input_stream(target, compression=None) as raw, gzip.open(raw) as lines:
                for h, block in warc_records(lines):
                    head, payload = split_http(block)
                    digest = h.get("warc-payload-digest", "").removeprefix("sha1:")
                    if h["warc-type"] == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"{path}: payload of {h['warc-record-id']} does not match its digest")
                    rows.append((
                        h["warc-record-id"], h["warc-type"], h.get("warc-date"), h.get("warc-target-uri"),
                        digest, int(h.get("payload-length", len(payload))), h.get("warc-refers-to"), head.decode("latin-1"),
                    ))
            yield pd.DataFrame(rows, columns=names)

    schema = "record_id string, type string, date string, url string, digest string, payload_bytes long, refers_to string, http_head string"
    names = [c.split(" ")[0] for c in schema.split(", ")]
    return files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 2).mapInPandas(read, schema)


def converted_pages(archives: DataFrame, id_header: str) -> DataFrame:
    """Convert archives whose records carry a page id in ``id_header``, and list what the WARC files hold.

    (page_id, payload_bytes, payload_digest, record_type, refers_to): ``refers_to`` is
    the page id of the response that a revisit stands for.
    """
    number = F.regexp_extract("http_head", rf"(?im)^{id_header}:\s*(-?\d+)\s*$", 1).try_cast("long")
    records = read_warc(convert_archives(archives, order_header=id_header)).withColumn("page_id", number)
    responses = records.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("of_page"))
    return records.join(responses, "refers_to", "left").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("of_page").alias("refers_to"),
    )
