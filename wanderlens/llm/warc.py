"""Converting legacy ARC web archives to WARC, and reading WARC files."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
# Names the kind of revisit record in which the payload equals an earlier one; fixed by the WARC standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
BATCH_BYTES = 8_000_000

# Fields of an ARC record header by version; the version is the first number in the second line of the file's own record.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
HEADER_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\r\n]* [0-9]+\r?$", re.MULTILINE)
FIELD_FORMS = {
    "url": re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:\S.*"),
    "ip": re.compile(rb"[0-9]+(\.[0-9]+){3}|[0-9A-Fa-f]*:[0-9A-Fa-f:.]+"),
    "date": re.compile(rb"[0-9]{4}[0-9:TZ-]*"),
    "length": re.compile(rb"[0-9]+"),
}
LINE_ENDS = re.compile(rb"[\r\n]*")
SKIPPED = "skipped:"
HTTP_END = re.compile(rb"\r?\n\r?\n")

RECORD = (
    "record_id string, record_type string, target_uri string, record_date string, ip string, content_type string,"
    " http_header binary, payload binary, payload_bytes bigint, payload_digest string"
)
READ = RECORD + ", refers_to string, refers_to_uri string"
ARROW = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, ARROW[kind]) for name, kind in (c.split() for c in ddl.split(","))])


def inflated(content: bytes) -> bytes:
    """The bytes of a file that may be gzip-compressed, in any number of members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        stream = zlib.decompressobj(wbits=31)
        parts.append(stream.decompress(content))
        content = stream.unused_data.lstrip(b"\0")
    return b"".join(parts) or content


def _header_at(content: bytes, at: int, version: bytes) -> tuple[dict[str, str], int] | None:
    """Fields of the ARC record header at ``at``, by preference of the given version, and where its content starts."""
    end = content.find(b"\n", at)
    end = end if end >= 0 else len(content)
    line = content[at:end].rstrip(b"\r")
    for names in (ARC_FIELDS[version], *ARC_FIELDS.values()):
        values = line.rsplit(b" ", len(names) - 1)
        if len(values) == len(names) and all(FIELD_FORMS[n].fullmatch(v) for n, v in zip(names, values) if n in FIELD_FORMS):
            return {n: v.decode("utf-8", "replace") for n, v in zip(names, values)}, min(end + 1, len(content))
    return None


def _ends_record(content: bytes, at: int, version: bytes) -> bool:
    """Whether a record can end at ``at``: the file ends there, or a header follows."""
    after = LINE_ENDS.match(content, at).end()
    return at <= len(content) and (after == len(content) or _header_at(content, after, version) is not None)


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of an ARC file.

    Record ends come from the declared lengths, so content may hold anything.
    The URL may contain spaces; the other fields are counted from the right.
    Where a declared length is wrong, reading goes on at the next full header:
    one inside the declared content counts if its own length is right. Bytes
    that belong to no record are given as one whose URL is ``skipped:`` and
    their offset.
    """
    content = inflated(content)
    version, date = b"1", ""
    at = LINE_ENDS.match(content).end()
    while at < len(content):
        found = _header_at(content, at, version)
        if found:
            header, start = found
            end = start + int(header["length"])
            if not _ends_record(content, end, version):
                for line in HEADER_LINE.finditer(content, start, min(end, len(content))):
                    inner = _header_at(content, line.start(), version)
                    if inner and _ends_record(content, inner[1] + int(inner[0]["length"]), version):
                        end = line.start()
                        break
            date = header["date"]
        else:
            start = at
            later = (m.start() for m in HEADER_LINE.finditer(content, at + 1) if _header_at(content, m.start(), version))
            end = next(later, len(content))
            header = {"url": f"{SKIPPED}{at}", "ip": "0.0.0.0", "date": date, "type": "application/octet-stream", "length": str(end - at)}
        body = content[start:end]
        if header["url"].startswith("filedesc:"):
            version = body[:1] if body[:1] in ARC_FIELDS else b"1"
        yield header, body
        at = LINE_ENDS.match(content, end).end()


def warc_date(date: str) -> str:
    """An ARC date (yyyyMMddHHmmss, or a leading part of it) as a WARC date."""
    digits = (re.sub(r"\D", "", date) + "19700101000000"[min(len(re.sub(r"\D", "", date)), 14) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def _as_warc(path: str, position: int, header: dict[str, str], body: bytes) -> tuple:
    """WARC fields of an ARC record; the identifier is derived from the file's name and the record's position in it."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{position}")
    http, payload = b"", body
    if header["url"].startswith("filedesc:"):
        kind = "warcinfo"
    elif header["url"].startswith(SKIPPED):
        kind = "skipped"
    elif body.startswith(b"HTTP/"):
        kind, cut = "response", HTTP_END.search(body)
        http, payload = (body[: cut.end()], body[cut.end() :]) if cut else (body, b"")
    else:
        kind = "resource"
    digest = hashlib.sha256(payload).hexdigest()
    return f"urn:uuid:{name}", kind, header["url"], warc_date(header["date"]), header["ip"], header["type"], http, payload, len(payload), digest


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about eight megabytes of payload."""
    held: list[tuple] = []
    size, payload = 0, schema.get_field_index("payload")

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[payload] or b"") + 500
        if size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _files(parse: Callable[[str, bytes], Iterator[tuple]], ddl: str):
    """A function over batches of (path, content) that parses every file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((p.as_py() or "", c.as_py() or b"") for b in batches for p, c in zip(b.column(0), b.column(1)))
        yield from _batched((row for path, content in files for row in parse(path, content)), _schema(ddl))

    return run


def convert_arc(files: DataFrame) -> DataFrame:
    """WARC records of ARC files, given as (path, content) rows like those of Spark's ``binaryFile`` source.

    HTTP content becomes a ``response`` with its HTTP header apart from the
    payload, the file's own record ``warcinfo`` and the rest ``resource``. Bytes
    of a damaged archive that belong to no record become a record of type
    ``skipped``. Null or empty files give no record; other columns are ignored.
    """

    def parse(path: str, content: bytes) -> Iterator[tuple]:
        for i, (header, body) in enumerate(arc_records(content)):
            yield _as_warc(path, i, header, body)

    return files.select("path", "content").mapInArrow(_files(parse, RECORD), RECORD)


def mark_revisits(records: DataFrame, least: int = REVISIT_BYTES, first_by: Column | None = None) -> DataFrame:
    """Responses whose payload was captured earlier become ``revisit`` records that name the first capture.

    The first of equal payloads is that with the smallest ``first_by`` (default:
    the date), then URI, then identifier. Payloads under ``least`` bytes are kept as they are.
    """
    order = F.struct((F.col("record_date") if first_by is None else first_by).alias("by"), "target_uri", "record_id")
    large = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least)
    first = records.where(large).groupBy("payload_digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = records.join(first.select("payload_digest", "first"), "payload_digest", "left")
    again = F.coalesce(large & (F.col("first.record_id") != F.col("record_id")), F.lit(False))
    return joined.select(
        *[c for c in records.columns if c not in ("record_type", "payload")],
        F.when(again, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        F.when(~again, F.col("payload")).alias("payload"),
        F.when(again, F.col("first.record_id")).alias("refers_to"),
        F.when(again, F.col("first.target_uri")).alias("refers_to_uri"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files in a new folder ``path``.

    A revisit has the HTTP header alone as its content; its payload's length
    and digest stay in its header.
    """
    body = F.concat(F.coalesce("http_header", F.lit(b"")), F.coalesce("payload", F.lit(b"")))
    kind = F.when(F.col("record_type").isin("response", "revisit"), "application/http; msgtype=response").otherwise(F.col("content_type"))
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.format_string("<%s>", "record_id"),
        "WARC-Date": F.col("record_date"),
        "WARC-Target-URI": F.when(F.col("record_type") != "warcinfo", F.col("target_uri")),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Profile": F.when(F.col("record_type") == "revisit", F.lit(REVISIT_PROFILE)),
        "WARC-Refers-To": F.when(F.col("refers_to").isNotNull(), F.format_string("<%s>", "refers_to")),
        "WARC-Refers-To-Target-URI": F.col("refers_to_uri"),
        "X-Payload-Length": F.col("payload_bytes").cast("string"),
        "X-Payload-Type": F.col("content_type"),
        "Content-Type": kind,
        "Content-Length": F.length(body).cast("string"),
    }
    # concat_ws leaves out fields that are null.
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{n}: "), v) for n, v in fields.items()], F.lit("\r\n"))
    lines = records.select(F.concat(head.cast("binary"), body).cast("string").alias("value"))
    # Two line ends close a record, which is what the text writer puts after each row.
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    lines.write.options(**options).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of every record of a WARC file.

    A header that is cut off or lacks its type, identifier or length is passed
    over, and reading goes on at the next one.
    """
    content, at = inflated(content), 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        if not header.get("content-length", "").isdigit() or not header.keys() >= {"warc-type", "warc-record-id"}:
            at += 5
            continue
        at = end + 4 + int(header["content-length"])
        yield header, content[end + 4 : at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in a folder, with the columns that :func:`write_warc` takes.

    The digest is computed from the payload; a revisit, which has none, keeps
    the declared one.
    """

    def parse(_: str, content: bytes) -> Iterator[tuple]:
        for header, body in warc_records(content):
            kind, http, payload = header["warc-type"], b"", body
            if kind in ("response", "revisit") and (cut := HTTP_END.search(body)):
                http, payload = body[: cut.end()], body[cut.end() :]
            size, digest = len(payload), ""
            if kind == "revisit":
                payload, size = None, int(header.get("x-payload-length", 0))
                digest = header.get("warc-payload-digest", "").removeprefix("sha256:")
            else:
                digest = hashlib.sha256(payload).hexdigest()
            refers = header.get("warc-refers-to")
            yield (
                header["warc-record-id"].strip("<>"),
                kind,
                header.get("warc-target-uri"),
                header.get("warc-date"),
                header.get("warc-ip-address"),
                header.get("x-payload-type", header.get("content-type")),
                http,
                payload,
                size,
                digest,
                refers and refers.strip("<>"),
                header.get("warc-refers-to-target-uri"),
            )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_files(parse, READ), READ)
