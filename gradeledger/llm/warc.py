"""Read and write web pages as WARC 1.1 records in seekable bundles, with payload deduplication.

Records are serialized and parsed with built-in Spark functions. `bundles` handles framing, compression and indexing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.llm.bundles import (
    BUNDLE_BYTES,
    FRAME_BYTES,
    read_index,
    read_records,
    write_bundles,
)
from gradeledger.llm.columns import broadcast_if_small
from gradeledger.sources.scratch import materialize

MIN_REVISITED_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2


def _build_captures(pages: DataFrame) -> DataFrame:
    """Compute each page's payload, digest and record id, a name-based UUID of its page id, URL and digest."""
    url = F.coalesce("url", F.lit(UNKNOWN_URL))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    record_hash = F.md5(F.format_string("%s %s %s", "page_id", "url", "digest"))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return `(record_id, original)` for records duplicating an earlier page's payload, without shuffling payloads."""
    capture = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id")
    eligible = materialize(
        captures.filter(F.length("payload") >= min_bytes).select(
            "digest", capture.alias("capture")
        )
    )
    originals = eligible.groupBy("digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    )
    duplicates = eligible.join(
        materialize(originals.filter("copies > 1")), "digest"
    ).filter("capture <> original")
    return duplicates.select(
        "capture.record_id", F.col("original.record_id").alias("original")
    ).distinct()


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(start_line), *lines), F.lit(_BLANK_LINE)
    ).cast("binary")


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: str = UNKNOWN_DATE,
    min_revisited_bytes: int = MIN_REVISITED_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row of `pages (page_id, url, html)` to a new archive at a path all executors can access.

    Identical payloads of at least `min_revisited_bytes` are deduplicated: the page with the lowest id becomes a
    response record and the rest become revisit records. Null ids sort last, and ties go to the lowest record id.
    Exact duplicate rows are written as identical records. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and whitespace in URLs is percent-encoded. Other columns are ignored. Empty input produces an
    archive with no bundles.
    """
    captures = _build_captures(pages)
    # Join on record id to avoid skew: duplicates of one payload are spread across all tasks.
    captures = captures.join(
        broadcast_if_small(_find_revisits(captures, min_revisited_bytes)),
        "record_id",
        "left",
    )
    is_revisit = F.isnotnull("original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    blocks = captures.withColumn(
        "block", F.concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original"),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length("block"),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields), "block", F.lit(_BLANK_LINE.encode())
    )
    write_bundles(
        blocks.withColumn("record", record),
        path,
        ".warc.zst",
        frame_bytes,
        bundle_bytes,
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(name: str) -> Column:
        return F.get(F.regexp_extract_all("headers", F.lit(f"\r\n{name}: ([^\r]*)")), 0)

    with_headers = records.withColumn(
        "headers", F.substring_index(F.col("record").cast("string"), _BLANK_LINE, 2)
    )
    header_bytes = F.octet_length("headers") + len(_BLANK_LINE)
    return with_headers.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Refers-To").alias("original"),
        F.substring(
            "record",
            header_bytes + 1,
            F.length("record") - header_bytes - len(_BLANK_LINE),
        ).alias("payload"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records as `(record_id, record_type, page_id, url, original, payload)`.

    Revisit records have an empty payload, and `original` is the id of the record that stores it.
    """
    return _parse_records(read_records(read_index(spark, path), path))


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Look up records by `record_id`, reading only the frames that contain them. The schema matches `read_archive`."""
    entries = read_index(record_ids.sparkSession, path).join(
        record_ids.select("record_id"), "record_id", "semi"
    )
    return _parse_records(
        read_records(
            entries.repartition("bundle", "frame").sortWithinPartitions(
                "bundle", "frame"
            ),
            path,
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's `columns`, such as the payload or derived values, from its original response.

    `refers_to` is that response's page id, or null for response records. The input is scanned three times, so
    materialize it first.
    """
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("original"),
        F.struct("page_id", *columns).alias("response"),
    )
    resolved_cols = {name: F.col("response")[name] for name in columns} | {
        "refers_to": F.col("response.page_id")
    }
    revisits = records.filter("record_type = 'revisit'").join(
        materialize(originals.distinct()), "original", "left"
    )
    return responses.unionByName(
        revisits.withColumns(resolved_cols).drop("response"), allowMissingColumns=True
    )
