"""WARC archives of web pages: written as transactions of three records, read back as one row per capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.sizes import broadcast_if_small
from emporium.session import new_folder, work_root

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD = "record_id string, type string, concurrent_to array<string>, url string, date string, refers_to string, payload_digest string, payload_bytes long, head string, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a string or binary column in base 32."""
    digits = F.sha1(data)
    fives = [F.conv(F.substring(digits, k, 5), 16, 10).cast("int") for k in range(1, 41, 5)]
    return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(x, s).bitwiseAND(31) + 1, 1) for x in fives for s in (15, 10, 5, 0)])


def _record(kind: Column | str, fields: list[tuple[str, Column | str]], block: Column) -> Column:
    """One record without its last line feed; fields whose value is null are left out."""
    fields = [("WARC-Type", kind), *fields, ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v if isinstance(v, Column) else F.lit(v), F.lit("\r\n")), F.lit("")) for k, v in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block, F.lit("\r\n\r"))


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html", file_records: int = 30_000, compression: str = "gzip") -> None:
    """Archive each page as request, response and metadata records in WARC files under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, all but the one with
    the smallest id become revisit records that refer to it.  A null html is an
    empty payload; a null url leaves its field out.  Rows equal in id, url and
    html are one capture.  ``date`` is the time of the crawl.  A file holds
    ``file_records`` records at most.  Gzip packs a file as a whole; for readers
    that seek to single records, set ``compression`` to "none".  Other columns
    are ignored; an empty table leaves no record.
    """
    work_root(pages.sparkSession)
    html, url = F.coalesce(html_col, F.lit("")), F.regexp_replace(url_col, r"[\r\n]+", "%0A")
    capture = F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(":"), F.lower(F.hex(F.xxhash64(url_col, html_col))), F.lit(">"))
    rows = pages.select(F.col(id_col).alias("id"), capture.alias("capture"), url.alias("url"), html.alias("html"), F.sha1(html).alias("sha1"))
    seen = rows.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min(F.struct(F.col("id").isNull(), "id", "capture")).alias("first"), F.count("*").alias("n"))
    seen = seen.where("n > 1").select("sha1", F.col("first.capture").alias("first")).checkpoint()
    rows = rows.join(broadcast_if_small(seen), "sha1", "left")
    again = F.coalesce(F.col("first") != F.col("capture"), F.lit(False))
    about = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    to = [("WARC-Concurrent-To", F.col("capture"))]
    own = F.regexp_replace("capture", ">$", "")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    request = _record("request", [("WARC-Record-ID", F.concat(own, F.lit(":request>"))), *to, *about, ("Content-Type", "application/http;msgtype=request")],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    response = _record(F.when(again, "revisit").otherwise("response"), [
        ("WARC-Record-ID", F.col("capture")), *about, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        ("WARC-Refers-To", F.when(again, F.col("first"))), ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http;msgtype=response")], F.when(again, head).otherwise(F.concat(head, "html")))
    metadata = _record("metadata", [("WARC-Record-ID", F.concat(own, F.lit(":metadata>"))), *to, *about, ("Content-Type", "application/warc-fields")],
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")))
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", "\n").option("compression", compression).option("maxRecordsPerFile", file_records).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, gzipped or plain.

    For HTTP blocks, ``head`` is the HTTP header and ``payload`` what follows it;
    other blocks are all payload.  The digest and size of a response are taken
    from its payload, those of a revisit from what its headers say.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in _records(content.as_buffer()):
                    rows.append(record)
                    held += len(record[-1])
                    if held > 1 << 23 or len(rows) == 10_000:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, _RECORD)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = {"payload": pa.binary(), "payload_bytes": pa.int64(), "concurrent_to": pa.list_(pa.string())}
    return pa.RecordBatch.from_arrays([pa.array(x, types.get(n, pa.string())) for n, x in zip(names, zip(*rows, strict=True), strict=True)], names)


def _pairs(lines: bytes) -> list[tuple[str, str]]:
    pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return [(k.strip().lower(), v.strip()) for k, _, v in pairs]


def _records(content: pa.Buffer) -> Iterator[tuple]:
    file = io.BufferedReader(pa.BufferReader(content))
    if content[:2].to_pybytes() == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    while True:
        line = file.readline()
        while line in (b"\r\n", b"\n"):
            line = file.readline()
        if not line:
            return
        head = [line]
        while head[-1] not in (b"\r\n", b"\n", b""):
            head.append(file.readline())
        pairs = _pairs(b"".join(head))
        fields = dict(pairs)
        payload, http = file.read(int(fields.get("content-length", 0))), None
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
        kind, digest, size = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, len(payload)
        if kind == "revisit":
            size = int(dict(_pairs(http or b"")).get("content-length", 0))
        elif kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (fields.get("warc-record-id"), kind, [v for k, v in pairs if k == "warc-concurrent-to"], fields.get("warc-target-uri"), fields.get("warc-date"), fields.get("warc-refers-to"),
               digest, size, None if http is None else http.decode("utf-8", "replace"), payload)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata that are concurrent to it.

    Either side may name the other in WARC-Concurrent-To, and name several records.
    Captures without a request or metadata have null there; repeated records of
    one id count once.  ``metadata`` maps each field to an array of its values.
    An empty table gives no row.
    """
    work_root(records.sparkSession)
    is_main = F.col("type").isin("response", "revisit")
    # The archives are parsed twice: once for all but the payloads, once for the payloads of responses.
    slim = records.select("record_id", "type", "concurrent_to", F.struct("record_id", "date", "head").alias("request"), F.when(F.col("type") == "metadata", F.decode("payload", "UTF-8")).alias("metadata"))
    slim = slim.where(F.col("type").isin("request", "metadata") | is_main & (F.size("concurrent_to") > 0)).checkpoint()
    others = slim.where(~is_main)
    naming = others.select(F.explode("concurrent_to").alias("main"), "type", "request", "metadata")
    named = slim.where(is_main).select(F.col("record_id").alias("main"), F.explode("concurrent_to").alias("record_id")).join(others, "record_id")
    about = naming.unionByName(named.select(naming.columns)).groupBy(F.col("main").alias("record_id")).agg(
        F.min(F.when(F.col("type") == "request", F.col("request"))).alias("request"), F.min("metadata").alias("metadata"))
    main = records.where(is_main).dropDuplicates(["record_id"])
    return main.join(about, "record_id", "left").select(
        "record_id", "url", "date", "request", F.struct("type", "head", "payload", "payload_bytes", "payload_digest", "refers_to").alias("response"), _values_by_name(F.col("metadata")).alias("metadata"))


def _values_by_name(lines: Column) -> Column:
    """``name: value`` lines as a map from each name to its values."""
    cut = F.transform(F.filter(F.split(lines, "\r\n"), lambda x: x != ""), lambda x: F.split(x, ":\\s*", 2))
    names = F.array_distinct(F.transform(cut, lambda x: x[0]))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.transform(F.filter(cut, lambda x: x[0] == n), lambda x: F.coalesce(F.get(x, F.lit(1)), F.lit(""))))))


def page_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each capture's payload and the page it repeats."""
    path = new_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    refers_to = F.regexp_extract("response.refers_to", r"^<urn:capture:(-?\d+):", 1)
    return assemble_captures(read_records(spark, path)).select(
        F.col("metadata")["page-id"][0].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.when(refers_to != "", refers_to).cast("long").alias("refers_to"), "url")
