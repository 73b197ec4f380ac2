"""Read and write record bundles in the Zstandard seekable format from Spark tasks.

A bundle is a sequence of independent frames, each containing whole records, followed by a seek table in a
skippable frame. Any Zstandard decoder can read it as a single stream. An index maps each record id to its bundle,
frame and offset within that frame, so a single-record lookup reads only the seek table and one frame.

    <archive>/bundles/*.zst     bundle files
    <archive>/index/            Parquet: record_id, bundle, frame, offset, length

Each task attempt writes bundles under unique names, and only a successful attempt's index rows are committed.
Orphaned files from a lost executor are therefore never read.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gradeledger.llm.batches import map_batches, pickle_module_by_value
from gradeledger.sources.folders import Folder

pickle_module_by_value(__name__)

FRAME_BYTES = 128 << 10
BUNDLE_BYTES = 1 << 30
INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"

# Magic numbers of the seekable format, and struct formats for the seek table's header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_FRAMES_PER_BATCH = 32
_ROWS_PER_BATCH = 1024


def _resolve_bundle_dir(archive_path: str) -> tuple[FileSystem, str]:
    """Resolve an archive's Hadoop path to a PyArrow filesystem and bundle directory."""
    return FileSystem.from_uri(
        f"{archive_path}/bundles".removeprefix("file:").replace("s3a://", "s3://", 1)
    )


def build_seek_table(frame_sizes: list[tuple[int, int]]) -> bytes:
    """Build the trailing skippable frame that lists each frame's compressed and decompressed size."""
    entries = b"".join(struct.pack(_ENTRY, *sizes) for sizes in frame_sizes)
    payload = entries + struct.pack(_FOOTER, len(frame_sizes), 0, SEEKABLE_MAGIC)
    return struct.pack(_HEADER, SKIPPABLE_MAGIC, len(payload)) + payload


def read_frame_offsets(bundle: pa.NativeFile) -> list[int]:
    """Return the start offset of each frame in an open bundle, followed by the end offset of the last frame."""
    footer_offset = bundle.size() - struct.calcsize(_FOOTER)
    n_frames, _, magic = struct.unpack(
        _FOOTER, bundle.read_at(struct.calcsize(_FOOTER), footer_offset)
    )
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle does not end with a seek table")
    entries_size = n_frames * struct.calcsize(_ENTRY)
    entries = struct.iter_unpack(
        _ENTRY, bundle.read_at(entries_size, footer_offset - entries_size)
    )
    return list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _iter_frames(
    records: Iterator[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    frame, size = [], 0
    for record_id, record in records:
        frame.append((record_id, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    archive_path: str, name: str, frames: Iterator[list], bundle_bytes: int
) -> Iterator[dict]:
    """Write frames until the bundle reaches `bundle_bytes`, yielding an index row for each record."""
    fs, bundle_dir = _resolve_bundle_dir(archive_path)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frame_sizes = []
    with fs.open_output_stream(f"{bundle_dir}/{name}", compression=None) as bundle:
        for idx, frame in enumerate(frames):
            offset = 0
            for record_id, record in frame:
                yield {
                    "record_id": record_id,
                    "bundle": name,
                    "frame": idx,
                    "offset": offset,
                    "length": len(record),
                }
                offset += len(record)
            frame_sizes.append(
                (
                    bundle.write(
                        compressor.compress(b"".join(record for _, record in frame))
                    ),
                    offset,
                )
            )
            if bundle.tell() >= bundle_bytes:
                break
        bundle.write(build_seek_table(frame_sizes))


def write_bundles(
    records: DataFrame,
    path: str,
    suffix: str,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write non-null `(record_id, record)` rows to a new archive. Records are never split, regardless of size."""
    folder = Folder(records.sparkSession, path)
    folder.make("bundles")
    archive_path = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _iter_frames(_iter_rows(batches), frame_bytes)
        for first in frames:
            entries = _write_bundle(
                archive_path,
                f"{uuid.uuid4().hex}{suffix}",
                chain([first], frames),
                bundle_bytes,
            )
            yield from (
                pa.RecordBatch.from_pylist(list(chunk))
                for chunk in batched(entries, _ROWS_PER_BATCH)
            )

    map_batches(
        records.select("record_id", "record"), write_partition, INDEX_SCHEMA
    ).write.parquet(f"{archive_path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index. Rows for the same frame are contiguous."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def _read_frames(archive_path: str, entries: Iterator[tuple]) -> Iterator[list[bytes]]:
    fs, bundle_dir = _resolve_bundle_dir(archive_path)
    decompressor = zstandard.ZstdDecompressor()
    for name, bundle_entries in groupby(entries, itemgetter(0)):
        with fs.open_input_file(f"{bundle_dir}/{name}") as bundle:
            bounds = read_frame_offsets(bundle)
            for frame, frame_entries in groupby(bundle_entries, itemgetter(1)):
                decompressed = decompressor.decompress(
                    bundle.read_at(bounds[frame + 1] - bounds[frame], bounds[frame])
                )
                yield [
                    decompressed[offset : offset + length]
                    for _, _, offset, length in frame_entries
                ]


def read_records(entries: DataFrame, path: str) -> DataFrame:
    """Read the `record` for each index row. A frame is decompressed once per run of consecutive rows."""
    archive_path = Folder(entries.sparkSession, path).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frames in batched(
            _read_frames(archive_path, _iter_rows(batches)), _FRAMES_PER_BATCH
        ):
            yield pa.record_batch(
                {"record": pa.array(list(chain.from_iterable(frames)), pa.binary())}
            )

    return entries.select("bundle", "frame", "offset", "length").mapInArrow(
        read_partition, "record binary"
    )
