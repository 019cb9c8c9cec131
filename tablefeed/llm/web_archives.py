"""Web archives (WARC): pages written as records, and records put together again as captures."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved
from tablefeed.session import run_folder

#: Payloads of this many bytes on are archived once; later captures refer to that record.
REVISIT_BYTES = 1000
#: Repeated payloads sent to every task (about 60 bytes each); more are joined by shuffling.
SENT_PAYLOADS = 500_000
RECORD_END = "\r\n\r\n"
RECORD_START = "WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LENGTH = re.compile(rb"(?im)^content-length:\s*(\d+)")
RECORD_KINDS = ("response", "revisit", "resource")


def _record(kind: str, name: Column, fields: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record's text; fields that are null are left out."""
    lines = [F.lit(f"{RECORD_START}1\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind,
             F.lit("\r\nWARC-Record-ID: "), name]
    for field, value in fields:
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{field}: "), value), F.lit("")))
    size = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("\r\nContent-Length: "), size, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, place: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write a request, a response and a metadata record for every page, as gzipped archives below ``place``.

    Of pages with the same payload of ``REVISIT_BYTES`` or more, that with the
    largest id has it in a response; the others are revisits that refer to it.
    The metadata record has the full payload's length.

    A null page has an empty payload.  A null address is written as
    ``urn:unknown``, white space in one as %20.  Rows equal in id, address and
    page are one capture, also when written twice; a null id is allowed.
    """
    html, key = F.coalesce(html_col, F.lit("")), F.coalesce(F.url_encode(F.col(id_col).cast("string")), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), html.alias("html"), F.octet_length(html).alias("bytes"), F.sha1(html).alias("sha1"),
        F.xxhash64(html).alias("check"), F.concat(key, F.lit(":"), F.hex(F.xxhash64(url_col, html))).alias("key"),
        F.regexp_replace(F.coalesce(url_col, F.lit("urn:unknown")), r"[\x00-\x20\x7F]", "%20").alias("url"))
    first = (rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("sha1", "check")
             .agg(F.max(F.struct("id", "key")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("sha1", "check", F.col("first.key").alias("first_key")))
    first = saved(first)
    first = F.broadcast(first) if first.count() <= SENT_PAYLOADS else first
    rows = (rows.join(first, ["sha1", "check"], "left")
            .withColumn("again", (F.col("first_key") != F.col("key")) & (F.col("bytes") >= REVISIT_BYTES))
            .withColumn("again", F.coalesce("again", F.lit(False))))

    def name(part: str, of: str = "key") -> Column:
        return F.concat(F.lit(f"<urn:capture:{part}:"), F.col(of), F.lit(">"))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = [("WARC-Date", now), ("WARC-Target-URI", F.col("url"))]
    path, host = (F.regexp_extract("url", r"^[a-z]+://([^/?#]*)([^#]*)", k) for k in (2, 1))
    asked = F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)),
                     F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("bytes").cast("string"), F.lit("\r\n\r\n"),
                      F.when(F.col("again"), F.lit("")).otherwise(F.col("html")))
    records = [
        _record("request", name("request"), [
            *shared, ("WARC-Concurrent-To", name("response")), ("Content-Type", "application/http; msgtype=request")],
            asked),
        _record(F.when(F.col("again"), "revisit").otherwise("response"), name("response"), [
            *shared, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            ("WARC-Profile", F.when(F.col("again"), SAME_PAYLOAD)),
            ("WARC-Refers-To", F.when(F.col("again"), name("response", "first_key"))),
            ("Content-Type", "application/http; msgtype=response")], answer),
        _record("metadata", name("metadata"), [
            *shared, ("WARC-Concurrent-To", name("response")), ("Content-Type", "application/warc-fields")],
            F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit("\r\n"))),
    ]
    (rows.select(F.concat_ws(RECORD_END, *records)).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").text(place))


def page_of(record_name: Column | str) -> Column:
    """The page id in a record's name, as ``write_archives`` gives it; null if there is none."""
    return F.url_decode(F.nullif(F.regexp_extract(record_name, r"^<urn:capture:\w+:([^:]*):", 1), F.lit("")))


def _parsed(raw: bytes) -> tuple:
    """Fields, text before the payload, payload and completeness of a record without its version's start."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields: dict[str, list[str]] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]:
        field, _, value = line.partition(":")
        fields.setdefault(field.strip().lower(), []).append(value.strip())
    size = int(fields.get("content-length", ["0"])[0] or 0)
    block, intro = rest[:size], b""
    if fields.get("content-type", [""])[0].startswith("application/http"):
        intro, _, block = block.partition(b"\r\n\r\n")
    return fields, intro.decode("utf-8", "replace"), block, len(rest) >= size


def _is_whole(parts: list[bytes], size: int) -> bool:
    """Whether a record read so far, ``size`` bytes in ``parts``, has all that its length field announces."""
    head = parts[0] if b"\r\n\r\n" in parts[0] else RECORD_START.encode().join(parts)
    end = head.find(b"\r\n\r\n")
    found = LENGTH.search(head, 0, end + 2) if end >= 0 else None
    return end >= 0 and size >= end + 4 + (int(found[1]) if found else 0)


def read_records(spark: SparkSession, place: str) -> DataFrame:
    """All records of the gzipped archives below ``place``.

    One task reads an archive from start to end, one record at a time.  A
    record ends where its length field says, also if its payload looks like the
    start of another one.  ``whole`` is false for a record cut off at an
    archive's end.

    Columns: record_id, kind, uri, concurrent_to (ids), refers_to, digest,
    intro (HTTP header), payload, payload_bytes, payload_sha1 and whole.
    """
    lines = spark.read.option("lineSep", RECORD_START).text(place).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    names = ["record_id", "kind", "uri", "concurrent_to", "refers_to", "digest", "intro", "payload", "whole"]
    kinds = [pa.string()] * 3 + [pa.list_(pa.string())] + [pa.string()] * 3 + [pa.binary(), pa.bool_()]
    keys = ["warc-record-id", "warc-type", "warc-target-uri", "warc-concurrent-to", "warc-refers-to",
            "warc-payload-digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[bytes] = []
        size, file = 0, None

        def finished() -> tuple:
            fields, intro, payload, whole = _parsed(RECORD_START.encode().join(parts))
            own = [fields.get(k, []) if k == "warc-concurrent-to" else next(iter(fields.get(k, [])), None) for k in keys]
            return *own, intro, payload, whole

        def batch_of(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)

        for batch in batches:
            out = []
            for at, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_py()
                if parts and (at != file or _is_whole(parts, size)):
                    out.append(finished())
                    parts, size = [], 0
                if parts or value:
                    size += len(value) + (len(RECORD_START) if parts else 0)
                    parts.append(value)
                file = at
            if out:
                yield batch_of(out)
        if parts:
            yield batch_of([finished()])

    records = lines.mapInArrow(run, "record_id string, kind string, uri string, concurrent_to array<string>, "
                                    "refers_to string, digest string, intro string, payload binary, whole boolean")
    return records.withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                                "payload_sha1": F.sha1("payload")})


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: ``capture_id`` and the nested records ``answer``, ``request`` and ``metadata``.

    A request or metadata record belongs to the response, revisit or resource
    record that it names as concurrent, or that names it.  One that belongs to
    none is a capture of its own without an answer, under the id that it names
    or its own.  Records that archives hold twice count once; of several
    requests or metadata records of a capture, that with the smallest id counts.
    """
    columns = [c for c in records.columns if c != "capture_id"]
    answers = records.where(F.col("kind").isin(*RECORD_KINDS)).dropDuplicates(["record_id"])
    others = records.where(F.col("kind").isin("request", "metadata"))
    named = (answers.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id"))
             .join(others, "record_id"))
    naming = (others.withColumn("capture_id", F.explode_outer("concurrent_to"))
              .withColumn("capture_id", F.coalesce("capture_id", "record_id")))
    named_ids = named.select("record_id").distinct()
    parts = naming.join(named_ids, "record_id", "left_anti").unionByName(named)

    def first(kind: str) -> Column:
        return F.min_by(F.struct(*columns), F.when(F.col("kind") == kind, F.col("record_id"))).alias(kind)

    parts = parts.groupBy("capture_id").agg(first("request"), first("metadata"))
    return (answers.select(F.col("record_id").alias("capture_id"), F.struct(*columns).alias("answer"))
            .join(parts, "capture_id", "full").select("capture_id", "answer", "request", "metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back, and report how each page was archived."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    place = run_folder(spark, "archives")
    write_archives(pages, place)
    # The answers' own payloads are measured by now and needn't travel.
    records = read_records(spark, place).withColumn("payload", F.when(F.col("kind") == "metadata", F.col("payload")))
    captures = assemble_captures(saved(records))
    again = F.col("answer.kind") == "revisit"
    full = F.regexp_extract(F.decode("metadata.payload", "UTF-8"), r"payload-bytes: (\d+)", 1).cast("long")
    kind = pages.schema["page_id"].dataType
    return captures.select(
        page_of("capture_id").cast(kind).alias("page_id"),
        F.when(again, full).otherwise(F.col("answer.payload_bytes")).alias("payload_bytes"),
        F.when(again, F.substring_index("answer.digest", ":", -1)).otherwise(F.col("answer.payload_sha1"))
        .alias("payload_digest"),
        F.col("answer.kind").alias("record_type"), page_of("answer.refers_to").cast(kind).alias("refers_to"))
