"""Web archives in the WARC 1.1 format: write captures, read records back, join each capture's records.

A capture is one request to a web address. It has a response record (or a revisit record, if an
earlier capture holds the same payload), a request record and a metadata record, tied together by
their ``WARC-Concurrent-To`` identifiers.

Archives are gzip files that Spark's text source writes and reads, so they may lie in any store that
Spark reaches. Each file is one gzip stream; tools that seek to single records need it recompressed
record by record first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import add_group_value

CRLF = "\r\n"
#: Payloads of fewer bytes are always stored again; a revisit record would be no shorter.
LEAST_REVISITED = 100
#: Records that hold what a server sent, one for each capture.
CAPTURE_TYPES = ("response", "revisit", "resource")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, type string, url string, date string, concurrent_to array<string>, refers_to string,"
    " digest string, fields map<string, string>, payload binary"
)
#: Rows and bytes of records handed back to Spark at once.
BATCH_ROWS, BATCH_BYTES = 500, 8_000_000


def _header_value(text: Column) -> Column:
    """White space that would end or split a header line, percent-encoded."""
    for space in " \t\r\n\v\f":
        text = F.replace(text, F.lit(space), F.lit(f"%{ord(space):02X}"))
    return text


def record_id(capture_id: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.url_encode(capture_id.cast("string")), F.lit(f":{kind}>"))


def capture_id_of(record: Column) -> Column:
    """The capture's id, as text, inside a record id that ``record_id`` made."""
    return F.url_decode(F.regexp_extract(record, "^<urn:capture:(.*):[a-z]+>$", 1))


def _lines(*lines: Column) -> Column:
    return F.concat_ws(CRLF, *lines)  # leaves nulls out


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _record(block: Column, *fields: Column) -> Column:
    length = _field("Content-Length", F.octet_length(block).cast("string"))
    return _lines(F.lit("WARC/1.1"), *fields, length, F.lit(""), block)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``captures`` (``id, url, payload`` and ``details``, a map of strings) as archives below ``path``.

    Of captures with equal payloads of at least ``LEAST_REVISITED`` bytes, that with the smallest id
    keeps the payload and the others refer to it. Ids should be unique and not null. A null payload
    counts as empty; a capture without a url has no address in its records. ``details`` become the
    fields of the metadata record.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    rows = captures.select("id", "url", "details", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows = add_group_value(rows, "digest", F.min, "id", "first_id", "id")
    revisit = (F.octet_length("payload") >= LEAST_REVISITED) & (F.col("id") > F.col("first_id"))
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
    main = record_id(F.col("id"), "response")
    address = _header_value(F.col("url"))
    common = [
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", address),
    ]
    reply = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(CRLF * 2),
        F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")),  # the cast keeps all bytes
    )
    response = _record(
        reply, _field("WARC-Type", kind), _field("WARC-Record-ID", main), *common,
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, _field("WARC-Refers-To", record_id(F.col("first_id"), "response"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
    )
    parts = F.regexp_extract(address, "^[a-zA-Z]+://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract(address, "^[a-zA-Z]+://([^/?#]*)", 1)
    asked = F.concat(F.lit("GET "), F.when(parts.startswith("/"), parts).otherwise(F.concat(F.lit("/"), F.coalesce(parts, F.lit("")))), F.lit(" HTTP/1.1"))
    request = _record(
        F.concat(_lines(asked, _field("Host", host)), F.lit(CRLF * 2)),
        F.lit("WARC-Type: request"), _field("WARC-Record-ID", record_id(F.col("id"), "request")), *common,
        _field("Content-Type", F.lit("application/http;msgtype=request")), _field("WARC-Concurrent-To", main),
    )
    listed = F.transform(F.map_entries("details"), lambda e: F.concat(e["key"], F.lit(": "), F.regexp_replace(e["value"], r"[\r\n]+", " ")))
    metadata = _record(
        F.coalesce(F.array_join(listed, CRLF), F.lit("")),
        F.lit("WARC-Type: metadata"), _field("WARC-Record-ID", record_id(F.col("id"), "metadata")), *common,
        F.lit("Content-Type: application/warc-fields"), _field("WARC-Concurrent-To", main),
    )
    # The text source adds the separator after each row, which is how a record has to end.
    archive = rows.select(F.concat_ws(CRLF * 2, request, response, metadata).alias("value"))
    archive.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def _parse_fields(head: str) -> dict[str, str]:
    """Header fields by lower-case name; the values of a repeated field are joined by commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(head: str, block: bytes) -> dict:
    fields = _parse_fields(head)
    kind, about = fields.get("warc-type"), {}
    if fields.get("content-type", "").startswith("application/http"):
        start, _, block = block.partition(b"\r\n\r\n")
        about = _parse_fields(start.decode("utf-8", "replace"))
    elif fields.get("content-type") == "application/warc-fields":
        about, block = _parse_fields(block.decode("utf-8", "replace")), b""
    return {
        "record_id": fields.get("warc-record-id"), "type": kind, "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "concurrent_to": re.findall("<[^>]*>", fields.get("warc-concurrent-to", "")), "refers_to": fields.get("warc-refers-to"),
        "digest": fields.get("warc-payload-digest"), "fields": list(about.items()), "payload": block,
    }


def parse_records(pieces: Iterator[bytes]) -> Iterator[dict]:
    """The records in a stream of archive bytes that comes in pieces of any size.

    ``Content-Length`` alone says where a record ends, so payloads may hold anything. One record is
    held at a time. Anything else than whole records is an error.
    """
    held = bytearray()
    for piece in pieces:
        held += piece
        at = 0
        while True:
            while at < len(held) and held[at] in b"\r\n":
                at += 1
            begin = held.find(b"\r\n\r\n", at)
            if begin < 0:
                break
            head = held[at:begin].decode("utf-8", "replace")
            length = re.search(r"(?im)^content-length:\s*(\d+)", head)
            if not head.startswith("WARC/") or not length:
                raise ValueError(f"not a WARC record: {head[:80]!r}")
            end = begin + 4 + int(length[1])
            if end > len(held):
                break
            yield _parse_record(head, bytes(held[begin + 4 : end]))
            at = end
        del held[:at]
    if held:
        raise ValueError(f"the archive ends inside a record: {bytes(held[:80])!r}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip archives below ``path``, in the columns of ``RECORD_SCHEMA``.

    ``fields`` are those of the HTTP message or, in a metadata record, of the record itself;
    ``payload`` is what follows the HTTP header. A broken archive fails the job.
    """
    ship_package(spark)
    types = spark.createDataFrame([], RECORD_SCHEMA).schema
    columns = [(f.name, _arrow_type(f.name)) for f in types]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in parse_records(b"\r".join([*b.column(0).to_pylist(), b""]) for b in batches):
            rows.append(record)
            size += len(record["payload"])
            if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    # A gzip file is read by one task from its start to its end, so its lines come in order.
    lines = spark.read.option("lineSep", "\r").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def _arrow_type(column: str) -> pa.DataType:
    special = {"concurrent_to": pa.list_(pa.string()), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
    return special.get(column, pa.string())


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``url``, ``date``, ``response``, ``requests`` and ``metadata``.

    Requests and metadata belong to the response, revisit or resource record that names them in
    ``concurrent_to`` or that they name. Records tied to no such record are left out. ``records`` are
    read several times, so store them first; columns beyond ``record_id``, ``type``, ``url``,
    ``date`` and ``concurrent_to`` go along into the nested rows.
    """
    main = F.col("type").isin(*CAPTURE_TYPES)
    inner = F.struct(*[c for c in records.columns if c not in ("url", "date", "concurrent_to")])
    named = records.select(main.alias("main"), "record_id", F.explode("concurrent_to").alias("other"))
    links = named.select(
        F.when(F.col("main"), F.col("other")).otherwise(F.col("record_id")).alias("member"),
        F.when(F.col("main"), F.col("record_id")).otherwise(F.col("other")).alias("capture"),
    ).distinct()
    by_id = lambda a, b: F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)
    of_type = lambda kind: F.array_sort(F.collect_list(F.when(F.col("type") == kind, F.struct("record_id", "fields"))), by_id)
    members = (
        records.where(~main).select("record_id", "type", "fields").join(links, F.col("record_id") == F.col("member"))
        .groupBy("capture").agg(of_type("request").alias("requests"), of_type("metadata").alias("metadata"))
    )
    mains = records.where(main).select("url", "date", inner.alias("response"))
    return mains.join(members, F.col("response.record_id") == F.col("capture"), "left").drop("capture")
