"""Partitioned Parquet tables with atomic multi-table loads.

* Tables are partitioned by a hash bucket of the student number, and those that grow with traffic also by time
  period. A load reads and rewrites only the affected partitions, always into new folders (copy-on-write).
* Readers use the latest manifest in `_versions/`, which lists the folders of every table. A load publishes
  all of its tables atomically by creating the next manifest.

A warehouse supports one writer at a time. A load fails to publish if another was published after it began.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.functions.clock import DAY, time_bucket
from gradeledger.operators.dealing import PARTITION_ID_COLUMN
from gradeledger.operators.filtering import filter_by_keys
from gradeledger.operators.partitioning import can_broadcast
from gradeledger.settings import BUCKETS, COMPACTED_ROWS, MAX_FOLDERS, PERIOD_DAYS
from gradeledger.sources.folders import Folder
from gradeledger.sources.scratch import ScratchFolder, materialize
from gradeledger.sources.tables import STUDENT, Table

_WRITE_VERSION_COLUMN = "_written_in"
_PARTITION_COLUMN = "part"
_MAX_OPEN_FILES = 100


class ConcurrentLoadError(RuntimeError):
    """Raised when another load was published after this one began. Retry the load."""


class PartitionLayout(NamedTuple):
    """The warehouse's partitioning scheme, fixed by the first load."""

    buckets: int
    period_days: int

    def bucket(self, id_column: str) -> Column:
        """Return the hash bucket of each value in an id column."""
        return F.pmod(F.xxhash64(F.col(id_column).cast("bigint")), self.buckets)

    def partition(self, table: Table) -> Column:
        """Return each row's partition id, `period * buckets + bucket`. Rows without a timestamp use period 0."""
        period = (
            F.zeroifnull(time_bucket(table.time, self.period_days * DAY))
            if table.time
            else F.lit(0)
        )
        return period * self.buckets + (self.bucket(table.owner) if table.owner else 0)

    def cluster(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition. Spark splits any partition that is too large for one task."""
        return (
            df.withColumn(_PARTITION_COLUMN, self.partition(table))
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )


class PartitionFolder(NamedTuple):
    """A folder of data files belonging to one partition."""

    period: int
    bucket: int
    folder: str


class Listing(NamedTuple):
    """A table's manifest entry: the `version` that last wrote it and the folders of its `added` and `kept` rows."""

    version: int = 0
    kept: Sequence[PartitionFolder] = ()
    added: Sequence[PartitionFolder] = ()

    @classmethod
    def from_json(cls, entry: list) -> "Listing":
        """Deserialize a listing from nested JSON lists."""
        version, *part_groups = entry
        return cls(
            version,
            *([PartitionFolder(*part) for part in group] for group in part_groups),
        )


class KeySelection(NamedTuple):
    """Distinct keys with their buckets and count. The first key column is the student number."""

    keys: DataFrame
    buckets: frozenset[int]
    size: int


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"


class Snapshot:
    """A view of the warehouse at one version. A table that was never written reads as empty."""

    def __init__(
        self,
        warehouse: "Warehouse",
        version: int,
        layout: PartitionLayout,
        listings: dict[str, Listing],
    ) -> None:
        self._warehouse = warehouse
        self.version = version
        self.layout = layout
        self.listings = listings

    def last_written(self, table: Table) -> int:
        """Return the version that last wrote the table, or 0 if it does not exist."""
        return self.listings.get(table.name, Listing()).version

    def parts(self, table: Table) -> list[PartitionFolder]:
        """Return all partition folders of the table."""
        listing = self.listings.get(table.name, Listing())
        return [*listing.kept, *listing.added]

    def select(self, keys: DataFrame) -> KeySelection:
        """Materialize the distinct `keys` and find their buckets. Broadcast the keys if there are few enough."""
        keys = materialize(keys.distinct())
        bucket_counts = dict(
            keys.groupBy(self.layout.bucket(keys.columns[0])).count().collect()
        )
        key_count = sum(bucket_counts.values())
        return KeySelection(
            F.broadcast(keys) if can_broadcast(keys, key_count) else keys,
            frozenset(bucket_counts),
            key_count,
        )

    def read(self, table: Table, selection: KeySelection | None = None) -> DataFrame:
        """Read the whole table, or only the rows matching `selection`, with bucket pruning."""
        if selection is None:
            return self.scan(table, self.parts(table))
        df = self.scan(
            table,
            [part for part in self.parts(table) if part.bucket in selection.buckets],
        )
        return filter_by_keys(df, selection.keys, selection.size, "semi")

    def last_added(self, table: Table, after: int) -> DataFrame:
        """Read the rows added by the table's last write, or no rows if that was at or before version `after`."""
        return self.scan(
            table,
            self.listings[table.name].added if self.last_written(table) > after else (),
        )

    def lookup(self, table: Table, students: Collection[int]) -> DataFrame:
        """Read a few students' rows. Predicate pushdown skips most of a bucket where files are sorted by student."""
        students_df = self._warehouse.spark.range(1).select(
            F.explode(F.lit(list(students))).alias(STUDENT)
        )
        buckets = {
            bucket
            for (bucket,) in students_df.select(self.layout.bucket(STUDENT)).collect()
        }
        parts = [
            part
            for part in self.parts(table)
            if table.owner != STUDENT or part.bucket in buckets
        ]
        return self.scan(table, parts).filter(F.col(STUDENT).isin(list(students)))

    def beside(self, table: Table, df: DataFrame, onward: bool = False) -> DataFrame:
        """Read the partitions that the rows of `df` map to and, if `onward`, later periods of the same buckets."""
        parts = self.parts(table)
        partitions = (
            df.select(self.layout.partition(table)).distinct().collect()
            if parts
            else []
        )
        affected = {
            divmod(partition, self.layout.buckets) for (partition,) in partitions
        }
        if not onward:
            return self.scan(
                table,
                [part for part in parts if (part.period, part.bucket) in affected],
            )
        min_periods = {
            bucket: period for period, bucket in sorted(affected, reverse=True)
        }
        return self.scan(
            table,
            [
                part
                for part in parts
                if part.bucket in min_periods
                and part.period >= min_periods[part.bucket]
            ],
        )

    def scan(self, table: Table, parts: Sequence[PartitionFolder]) -> DataFrame:
        """Read the given partition folders of the table."""
        spark = self._warehouse.spark
        paths = [f"{self._warehouse.path}/{part.folder}" for part in parts]
        return (
            spark.read.schema(table.schema).parquet(*paths)
            if paths
            else table.empty(spark)
        )


class Warehouse:
    """Tables stored under one root folder. Defaults to a scratch folder that lasts until the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.folder = ScratchFolder(spark) if path is None else Folder(spark, path)
        self.path = self.folder.path

    def version(self) -> int:
        """Return the latest version. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = 0, 1
        while step:
            if self.folder.exists(_version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published version, isolated from later loads."""
        version = self.version()
        if not version:
            return Snapshot(
                self,
                0,
                PartitionLayout(BUCKETS.get(self.spark), PERIOD_DAYS.get(self.spark)),
                {},
            )
        manifest = self.folder.read_json(_version_file(version))
        listings = {
            name: Listing.from_json(listing)
            for name, listing in manifest["tables"].items()
        }
        return Snapshot(self, version, PartitionLayout(**manifest["layout"]), listings)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table."""
        return self.snapshot().read(table)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the whole table, with an `is_new` flag marking the rows written after `version`."""
        return self.read(_with_write_version(table)).selectExpr(
            *table.columns, f"{_WRITE_VERSION_COLUMN} > {version} AS is_new"
        )

    def has_tried(self, load_id: str) -> bool:
        """Return whether a load with this id has written anything, published or not."""
        return self.folder.exists(f"_loads/{load_id}")

    def has_published(self, load_id: str) -> bool:
        """Return whether a load with this id has been published."""
        manifest_files = (
            _version_file(int(version))
            for version in self.folder.names_in(f"_loads/{load_id}")
        )
        return any(
            self.folder.exists(name)
            and self.folder.read_json(name)["load_id"] == load_id
            for name in manifest_files
        )

    def begin(self, load_id: str | None = None) -> "Load":
        """Begin a load. With a `load_id`, reuse the table writes that an earlier attempt completed."""
        return Load(self, load_id)


def _with_write_version(table: Table) -> Table:
    return table.extended(**{_WRITE_VERSION_COLUMN: "int"})


def _write_unsorted(df: DataFrame, path: str) -> None:
    """Write partitioned Parquet with concurrent output writers to avoid Spark's per-task sort.

    The setting is session-scoped, so the write runs in its own session to leave other writes unaffected.
    """
    spark = df.sparkSession
    view = f"unsorted_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    df.createGlobalTempView(view)
    try:
        shared_df = session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        shared_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)


class Load:
    """A warehouse transaction on top of the snapshot `before`, with at most one write per table.

    As a context manager, it publishes when the block exits without an error. Every write returns its rows
    read back from storage, so later steps use the files instead of recomputing the rows.
    """

    def __init__(self, warehouse: Warehouse, load_id: str | None) -> None:
        if load_id is not None and not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"a load id may hold letters, digits, '_', '.' and '-' only: {load_id!r}"
            )
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.load_id = load_id or uuid.uuid4().hex
        self.before = warehouse.snapshot()
        self.version = self.before.version + 1
        self._journal = f"_loads/{load_id}/{self.version}" if load_id else None
        self._changed = self._read_journal()
        self._resumed = set(self._changed)

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.publish()

    def select(self, keys: DataFrame) -> KeySelection:
        """Build a selection for reading or replacing the rows with these keys."""
        return self.before.select(keys)

    def stored(self, table: Table, selection: KeySelection | None = None) -> DataFrame:
        """Read the table, or a selection of it, as of the start of the load."""
        return self.before.read(table, selection)

    def read(self, table: Table, selection: KeySelection | None = None) -> DataFrame:
        """Read the table, or a selection of it, with this load's write applied."""
        return self._after().read(table, selection)

    def written(self, table: Table) -> DataFrame:
        """Read the rows that this load wrote to the table."""
        return self.before.scan(table, self._changed[table.name].added)

    def last_written(self, table: Table) -> int:
        """Return the version that last wrote the table, possibly this load's, or 0 if it does not exist."""
        return self._after().last_written(table)

    def has_written(self, *tables: Table) -> bool:
        """Return whether this load, or the attempt it resumes, has written all of the tables."""
        return all(table.name in self._changed for table in tables)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        selection: KeySelection | None = None,
        scanned_rows: int = 0,
    ) -> DataFrame:
        """Overwrite the whole table, or only the rows matching `selection`, with `df`.

        See `append` for `scanned_rows`.
        """

        def retain_existing(_: list[PartitionFolder]) -> list[PartitionFolder]:
            if selection is None:
                return []
            return self._rewrite(
                table,
                lambda part: part.bucket in selection.buckets,
                selection.keys,
                selection.size,
            )

        return self._write(table, df, retain_existing, scanned_rows)

    def append(self, table: Table, df: DataFrame, scanned_rows: int = 0) -> DataFrame:
        """Append `df` to the table, compacting any affected partition that has reached the folder limit.

        If `df` comes from a scan and needs no sorting, its approximate row count can be passed as `scanned_rows`.
        """
        folder_counts = Counter(
            (part.period, part.bucket) for part in self.before.parts(table)
        )
        limit = MAX_FOLDERS.get(self.spark)

        def retain_existing(added: list[PartitionFolder]) -> list[PartitionFolder]:
            to_compact = {
                (period, bucket)
                for period, bucket, _ in added
                if folder_counts[period, bucket] >= limit
            }
            return self._rewrite(
                table, lambda part: (part.period, part.bucket) in to_compact
            )

        return self._write(table, df, retain_existing, scanned_rows)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert `df`, replacing existing rows with the same key. A key must always map to the same partition."""

        def retain_existing(added: list[PartitionFolder]) -> list[PartitionFolder]:
            affected = {(period, bucket) for period, bucket, _ in added}
            keys = self.before.scan(table, added).select(*table.key)
            return self._rewrite(
                table,
                lambda part: (part.period, part.bucket) in affected,
                keys,
                keys.count(),
            )

        return self._write(table, df, retain_existing)

    def publish(self) -> None:
        """Commit all of the load's writes atomically. A load without writes creates no version."""
        if not self._changed:
            return
        manifest = {
            "load_id": self.load_id,
            "layout": self.before.layout._asdict(),
            "tables": self._after().listings,
        }
        try:
            self.warehouse.folder.create_json(_version_file(self.version), manifest)
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"version {self.version} was published by another load"
            ) from error

    def _after(self) -> Snapshot:
        return Snapshot(
            self.warehouse,
            self.version,
            self.before.layout,
            self.before.listings | self._changed,
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        retain_existing: Callable[[list[PartitionFolder]], list[PartitionFolder]],
        scanned_rows: int = 0,
    ) -> DataFrame:
        if table.name in self._resumed:
            self._resumed.discard(table.name)
        elif self.has_written(table):
            raise ValueError(f"this load has already written {table.name}")
        else:
            versioned_df = table.conform(df).withColumn(
                _WRITE_VERSION_COLUMN, F.lit(self.version)
            )
            added = self._save(
                table,
                versioned_df,
                scanned_rows,
                is_dealt=PARTITION_ID_COLUMN in df.columns,
            )
            listing = Listing(self.version, retain_existing(added), added)
            if self._journal:
                self.warehouse.folder.create_json(
                    f"{self._journal}/{table.name}", listing
                )
            self._changed[table.name] = listing
        return self.written(table)

    def _rewrite(
        self,
        table: Table,
        is_affected: Callable[[PartitionFolder], bool],
        delete_keys: DataFrame | None = None,
        key_count: int = 0,
    ) -> list[PartitionFolder]:
        """Rewrite the affected folders, dropping rows matching `delete_keys`. Return the unchanged and new folders."""
        existing_parts = self.before.parts(table)
        if not any(map(is_affected, existing_parts)):
            return existing_parts
        df = self.before.scan(
            _with_write_version(table), list(filter(is_affected, existing_parts))
        )
        if delete_keys is None:
            rewritten_parts = self._save(table, df)
        else:
            rewritten_parts = self._save(
                table, filter_by_keys(df, delete_keys, key_count, "anti"), df.count()
            )
        return [
            part for part in existing_parts if not is_affected(part)
        ] + rewritten_parts

    def _save(
        self, table: Table, df: DataFrame, scanned_rows: int = 0, is_dealt: bool = False
    ) -> list[PartitionFolder]:
        """Write a folder per partition, sorted by student. Skip the shuffle if already bucketed (`is_dealt`).

        When `scanned_rows` is large, the rows fill their files without a shuffle and are written in scan order.
        """
        folder = f"{table.name}/{self.version:06d}-{uuid.uuid4().hex[:12]}"
        if not (table.owner or table.time):
            df.write.parquet(f"{self.warehouse.path}/{folder}")
            return [PartitionFolder(0, 0, folder)]
        layout = self.before.layout
        path = f"{self.warehouse.path}/{folder}"
        if (
            scanned_rows > COMPACTED_ROWS.get(self.spark)
            and layout.buckets <= _MAX_OPEN_FILES
        ):
            _write_unsorted(
                df.withColumn(_PARTITION_COLUMN, layout.partition(table)), path
            )
        else:
            partitioned_df = (df if is_dealt else layout.cluster(table, df)).withColumn(
                _PARTITION_COLUMN, layout.partition(table)
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, table.owner or table.time
            )
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        names = (
            name
            for name in self.warehouse.folder.names_in(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return [
            PartitionFolder(
                *divmod(int(name.partition("=")[2]), layout.buckets), f"{folder}/{name}"
            )
            for name in names
        ]

    def _read_journal(self) -> dict[str, Listing]:
        folder = self.warehouse.folder
        names = folder.names_in(self._journal) if self._journal else []
        return {
            name: Listing.from_json(folder.read_json(f"{self._journal}/{name}"))
            for name in names
        }
