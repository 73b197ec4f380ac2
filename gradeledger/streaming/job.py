"""Stream into a warehouse, publishing each micro-batch exactly once as a single load."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gradeledger.sources.folders import Folder
from gradeledger.sources.scratch import discarding_intermediates
from gradeledger.sources.tables import Table
from gradeledger.sources.warehouse import Load, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that loads Parquet files from a landing folder into warehouse tables.

    Each source table's files land, in any layout, under `<landing folder>/<table name>/`. `prepare` combines
    the source streams into one, and `apply` writes each of its micro-batches.
    """

    name: str
    warehouse: Warehouse
    sources: tuple[Table, ...]
    apply: Callable[[Load, DataFrame], object]
    prepare: Callable[..., DataFrame] = lambda stream: stream
    output_mode: str = "append"

    def landing(self, landing_dir: str | None = None) -> Folder:
        """Return the landing folder. It is fixed on the first run and defaults to a folder inside the warehouse."""
        return Folder(self.warehouse.spark, self._registration(landing_dir)["landing"])

    def start(
        self,
        landing_dir: str | None = None,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without an `interval`, it stops after processing the available files."""
        registration = self._registration(landing_dir)
        publish_batch = partial(self._publish, registration["id"])
        landing = Folder(self.warehouse.spark, registration["landing"])
        streams = (
            self._read(landing, table, max_files_per_batch) for table in self.sources
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(publish_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{self.warehouse.path}/_streams/{self.name}"
        )

    def drain(
        self, landing_dir: str | None = None, max_files_per_batch: int | None = None
    ) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start(
            landing_dir, max_files_per_batch=max_files_per_batch
        ).awaitTermination()

    def _publish(self, stream_id: str, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{self.name}-{stream_id}-{batch_id}"
        if self.warehouse.has_tried(load_id):
            # A retry skips completed writes, but the batch must still be consumed to restore the streaming state.
            batch_df.write.format("noop").mode("append").save()
        if not self.warehouse.has_published(load_id):
            with discarding_intermediates(self.warehouse.spark), self.warehouse.begin(
                load_id
            ) as load:
                self.apply(load, batch_df)

    def _read(
        self, landing: Folder, table: Table, max_files_per_batch: int | None
    ) -> DataFrame:
        landing.make(table.name)
        reader = self.warehouse.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # By default Spark ignores files over a week older than the newest, but late files must always be processed.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{landing.path}/{table.name}"
        )

    def _registration(self, landing_dir: str | None) -> dict[str, str]:
        """Get or create the stream's landing path and id, stored with the checkpoint whose batch ids they scope."""
        folder = self.warehouse.folder
        registration_file = f"_streams/{self.name}/registration.json"
        requested_path = (
            Folder(self.warehouse.spark, landing_dir).path if landing_dir else None
        )
        if not folder.exists(registration_file):
            landing_path = requested_path or f"{folder.path}/landing/{self.name}"
            folder.create_json(
                registration_file, {"id": uuid.uuid4().hex, "landing": landing_path}
            )
        registration = folder.read_json(registration_file)
        if requested_path not in (None, registration["landing"]):
            raise ValueError(f"{self.name} already follows {registration['landing']}")
        return registration
