"""Write pages as WARC archives, and assemble the records of an archive into captures.

A capture is a transaction of three records: the request, the response (or a revisit, if an
equal payload is stored elsewhere) and metadata. They name each other in WARC-Concurrent-To,
in either direction, and may lie in different files. Assembly joins them on these names and
gives one nested row for each capture.

Spark's own writers and readers reach the archives, so they can be in any store. A record ends
with the separator that the text writer puts after each row. Reading splits a file at the same
separator and joins the parts of each record again, so a file of any size is read as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.words import text_or_empty
from marketrecon.session import materialize, work_dir

#: A payload of this many bytes or more is stored once.
REVISIT_BYTES = 1000
#: Records in an archive file at most.
FILE_RECORDS = 6000
_END = "\r\n\r\n"
_READ_BYTES, _READ_ROWS = 8 << 20, 10_000


def _record_id(kind: str, digest: str) -> Column:
    h = F.md5(F.concat(F.lit(kind), F.col(digest)))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column, name: Column, content_type: str, block: Column, **fields: Column) -> Column:
    """The text of one record; fields that are null are left out."""
    lines = [F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name)]
    lines += [F.concat(F.lit(f"WARC-{k.replace('_', '-')}: "), v) for k, v in fields.items()]
    length = F.concat(F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block))
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *lines, length), F.lit(_END), block)


def _captures(pages: DataFrame) -> DataFrame:
    """Rows of ``pages`` with a name of their own in ``row``, and ``first``, the row that stores the payload.

    Copies of a row are numbered. They are all alike, so one of them is fetched and repeated, and
    no task gathers them. ``first`` is null if the payload is short or occurs once.
    """
    body = text_or_empty("html")
    rows = pages.select(
        F.col("page_id"),
        F.regexp_replace(text_or_empty("url"), r"[\r\n]", " ").alias("uri"),
        body.alias("html"),
        F.sha1(body.cast("binary")).alias("digest"),
    ).withColumn("key", F.concat_ws("|", "page_id", "digest", F.md5("uri")))
    keys = rows.groupBy("key", "digest").agg(
        F.first("page_id").alias("page_id"), F.first(F.octet_length("html")).alias("size"), F.count("*").alias("copies")
    )
    keys = materialize(keys, "capture-keys")
    stored = (
        keys.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "key")).alias("first"), F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select("digest", F.concat("first.key", F.lit("|0")).alias("first"))
    )
    # As written tables these have a known size: if they are small, pages are not shuffled to meet them.
    stored = materialize(stored, "stored-payloads")
    repeated = materialize(keys.where("copies > 1").select("key", "copies"), "repeated-captures")
    alone = rows.join(repeated, "key", "left_anti").withColumn("copy", F.lit(0))
    copied = (
        rows.join(repeated, "key")
        .groupBy("key", "digest", "copies")
        .agg(*[F.first(c).alias(c) for c in ("page_id", "uri", "html")])
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)))
    )
    named = alone.unionByName(copied.drop("copies")).withColumn("row", F.concat_ws("|", "key", "copy"))
    return named.join(stored, "digest", "left")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a request, a response or revisit, and a metadata record for each row of ``pages``.

    Of rows with equal ``html`` of 1000 bytes or more, the one with the largest ``page_id`` is the
    response; null ids come last, and of repeated rows one is it. A null ``html`` is an empty payload.
    """
    rows = _captures(pages)
    again = F.coalesce(F.col("first") != F.col("row"), F.lit(False))
    name = _record_id("response", "row")
    size = F.octet_length("html")
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        size,
        F.lit(_END),
        F.when(again, "").otherwise(F.col("html")),
    )
    host = F.regexp_extract("uri", r"^\w+://([^/?#]*)", 1)
    target = F.regexp_extract("uri", r"^\w+://[^/?#]*([^#]*)", 1)
    ask = F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_END))
    about = {"Target_URI": F.col("uri"), "Date": F.lit(date)}
    records = F.array(
        _record(F.lit("request"), _record_id("request", "row"), "application/http; msgtype=request", ask, Concurrent_To=name, **about),
        _record(
            F.when(again, "revisit").otherwise("response"),
            name,
            "application/http; msgtype=response",
            answer,
            Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
            Refers_To=F.when(again, _record_id("response", "first")),
            **about,
        ),
        _record(
            F.lit("metadata"),
            _record_id("metadata", "row"),
            "application/warc-fields",
            F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
            Concurrent_To=name,
            **about,
        ),
    )
    rows.select(F.explode(records).alias("value")).write.option("maxRecordsPerFile", FILE_RECORDS).text(
        path, compression="gzip", lineSep=_END
    )


_FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD = pa.schema(
    [(k, pa.string()) for k in _FIELDS] + [("concurrent_to", pa.list_(pa.string())), ("block", pa.binary())]
)


def _parse(parts: Iterator[bytes]) -> Iterator[dict]:
    """Records of a stream that was split at ``_END``."""
    mark = _END.encode()
    held, fields = bytearray(), None
    for part in parts:
        held += part + mark
        while True:
            if fields is None:
                end = held.find(mark)
                if end < 0:
                    break
                lines = bytes(held[:end]).strip().split(b"\r\n")
                del held[: end + len(mark)]
                if lines == [b""]:  # what is left of the separator between two records
                    continue
                fields = {}
                for line in lines[1:]:
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    fields.setdefault(name.strip().lower(), []).append(value.strip())
            size = int(fields["content-length"][0])
            if len(held) < size:
                break
            yield {k: fields.get(v, [None])[0] for k, v in _FIELDS.items()} | {
                "concurrent_to": fields.get("warc-concurrent-to", []),
                "block": bytes(held[:size]),
            }
            del held[:size]
            fields = None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzipped archives under ``path``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for record in _parse(value.as_py() for batch in batches for value in batch["value"]):
            rows.append(record)
            held += len(record["block"])
            if held > _READ_BYTES or len(rows) == _READ_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    kind = ", ".join(f"{k} string" for k in _FIELDS) + ", concurrent_to array<string>, block binary"
    parts = spark.read.text(path, lineSep=_END, pathGlobFilter="*.gz")
    return parts.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, kind)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture: ``record_id``, and structs ``response``, ``request``, ``metadata``.

    ``response`` is the response or revisit. A request or metadata record belongs to it if either
    names the other; of several, the one with the least id is taken, and the struct is null if
    there is none. Records that belong to no response are left out.
    """
    answers = records.where(F.col("type").isin("response", "revisit"))
    others = records.where(F.col("type").isin("request", "metadata"))
    named = others.select(F.explode("concurrent_to").alias("capture"), F.struct("*").alias("other"))
    naming = (
        answers.select(F.col("record_id").alias("capture"), F.explode("concurrent_to").alias("name"))
        .join(others.select(F.col("record_id").alias("name"), F.struct("*").alias("other")), "name")
        .select("capture", "other")
    )
    parts = (
        named.union(naming)
        .groupBy("capture")
        .agg(
            *[
                F.min(F.when(F.col("other.type") == kind, F.col("other"))).alias(kind)
                for kind in ("request", "metadata")
            ]
        )
    )
    return answers.select("record_id", F.struct("*").alias("response")).join(
        parts.withColumnRenamed("capture", "record_id"), "record_id", "left"
    )


def _http(part: str) -> Column:
    """The header (part 1) or payload (part 2) of an HTTP message, as bytes."""
    block = F.col("response.block")
    split = F.instr(block.cast("string"), _END)
    # The header is ASCII, so characters and bytes agree up to its end.
    return F.substring(block, F.lit(1), split) if part == "header" else F.substring(block, split + 4, F.octet_length(block))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's stored payload."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    captures = assemble(read_records(spark, path)).select(
        "record_id",
        F.regexp_extract(F.col("metadata.block").cast("string"), r"page-id: (-?\d+)", 1).try_cast("bigint").alias("page_id"),
        F.col("response.type").alias("record_type"),
        # A response stands for itself, so that no one key gathers all of them.
        F.coalesce("response.refers_to", "record_id").alias("refers"),
        F.col("response.payload_digest").alias("known"),
        _http("header").cast("string").alias("header"),
        _http("payload").alias("payload"),
    )
    stored = F.col("record_type") == "response"
    told = F.regexp_extract("header", r"Content-Length: (\d+)", 1).cast("bigint")
    pages = captures.select(
        "record_id",
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(told).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("known", ":", -1)).alias("payload_digest"),
        "record_type",
        "refers",
    )
    names = pages.where(stored).select(F.col("record_id").alias("refers"), F.col("page_id").alias("refers_to"))
    refers_to = F.when(F.col("record_type") == "revisit", F.col("refers_to")).alias("refers_to")
    return pages.join(names, "refers", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
