"""Round-trip tests for WARC archives, using both the library reader and an independent Zstandard decoder."""

import io
import struct
from collections import Counter
from pathlib import Path
from random import Random

import zstandard
from pyspark import TaskContext

from gradeledger.llm.bundles import read_index, read_records, write_bundles
from gradeledger.llm.warc import (
    fetch_records,
    read_archive,
    resolve_revisits,
    write_archive,
)
from gradeledger.sources.scratch import materialize
from tests.building import values
from tests.llm.corpus import with_conflicting_columns, make_pages_df, random_text

# Synthetic page content that mimics the boundary between two WARC records.
FORGED_HEADER_TEXT = "é\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:forged>\r\n\r\n\0"


def parse_warc_records(bundle: Path) -> list[tuple[dict, bytes]]:
    reader = zstandard.ZstdDecompressor().stream_reader(
        bundle.read_bytes(), read_across_frames=True
    )
    stream, records = io.BytesIO(reader.read()), []
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = dict(
            line.decode().removesuffix("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        records.append(
            (
                headers,
                stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")[2],
            )
        )
        assert stream.read(4) == b"\r\n\r\n"
    return records


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = random_text(Random(1), 200_000)
    rows = [
        (3, "u", large_html),
        (2, "u", large_html),
        (2, "u", large_html),
        (None, "u", large_html),
        (4, "u", small_html),
        (5, "u", small_html),
    ]
    rows += [
        (6, None, None),
        (7, "", ""),
        (8, "ü b\r\nPage-ID: 0", FORGED_HEADER_TEXT),
        (9, "u", huge_html),
    ]
    write_archive(
        with_conflicting_columns(make_pages_df(rows), "record_id", "original"),
        str(tmp_path),
    )
    records_df = resolve_revisits(
        materialize(read_archive(spark, str(tmp_path))), "payload"
    )
    assert values(
        records_df,
        "page_id",
        "url",
        "record_type",
        "refers_to",
        records_df.payload.cast("string"),
    ) == [
        (None, "u", "revisit", 2, large_html),
        (2, "u", "response", None, large_html),
        (2, "u", "response", None, large_html),
        (3, "u", "revisit", 2, large_html),
        (4, "u", "response", None, small_html),
        (5, "u", "response", None, small_html),
        (6, "about:blank", "response", None, ""),
        (7, "", "response", None, ""),
        (8, "ü%20b%0D%0APage-ID:%200", "response", None, FORGED_HEADER_TEXT),
        (9, "u", "response", None, huge_html),
    ]


def test_bundles_are_standard_warc_with_seek_table_for_random_access(spark, tmp_path):
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            random_text(Random(page_id % 50), 40),
        )
        for page_id in range(60)
    ]
    archive_dir = tmp_path / "with space"
    write_archive(
        make_pages_df(rows), str(archive_dir), frame_bytes=2_000, bundle_bytes=3_000
    )
    bundles = sorted((archive_dir / "bundles").glob("*.warc.zst"))
    stored_payloads = {
        int(headers["Page-ID"]): payload
        for bundle in bundles
        for headers, payload in parse_warc_records(bundle)
    }
    assert len(bundles) > 2
    assert stored_payloads == {
        page_id: html.encode() if page_id < 50 else b"" for page_id, _, html in rows
    }

    content = bundles[0].read_bytes()
    frame_count, descriptor, magic = struct.unpack("<IBI", content[-9:])
    frame_sizes = list(struct.iter_unpack("<II", content[-9 - 8 * frame_count : -9]))
    seek_table_offset = sum(compressed_size for compressed_size, _ in frame_sizes)
    assert (descriptor, magic) == (0, 0x8F92EAB1)
    assert struct.unpack_from("<II", content, seek_table_offset) == (
        0x184D2A5E,
        8 * frame_count + 9,
    )

    # Zero out everything before the last frame, so only a reader that seeks can succeed.
    last_frame_offset = seek_table_offset - frame_sizes[-1][0]
    bundles[0].write_bytes(bytes(last_frame_offset) + content[last_frame_offset:])
    index_df = read_index(spark, str(archive_dir)).filter(
        f"bundle = '{bundles[0].name}' AND frame = {frame_count - 1}"
    )
    fetched_payloads = dict(
        values(fetch_records(index_df, str(archive_dir)), "page_id", "payload")
    )
    assert (
        len(fetched_payloads) == index_df.count() > 0
        and fetched_payloads.items() <= stored_payloads.items()
    )


def test_ignores_output_of_failed_task_attempts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    records_df = spark.range(30_000).selectExpr(
        "string(id) AS record_id", "binary(string(id)) AS record"
    )
    write_bundles(
        records_df.mapInArrow(fail_on_first_attempt, records_df.schema),
        str(tmp_path),
        ".zst",
        1_000,
        5_000,
    )
    actual = values(
        read_records(read_index(spark, str(tmp_path)), str(tmp_path)), "record"
    )
    assert Counter(map(int, actual)) == Counter(range(30_000))
