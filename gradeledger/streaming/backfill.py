"""Backfill a streaming job's tables by replaying historical data through the job."""

import math
import uuid
from itertools import pairwise

from pyspark.sql import functions as F

from gradeledger.sources.folders import Folder
from gradeledger.sources.inputs import Inputs, fingerprint
from gradeledger.sources.tables import Table
from gradeledger.streaming.job import StreamJob

DELIVERIES = 3


def backfill(job: StreamJob, input_dir: str, deliveries: int = DELIVERIES) -> None:
    """Land the job's source tables in consecutive slices, running the job to completion after each slice.

    Row order within files is preserved, so late and split sessions are replayed in their original arrival order.
    The stream stops after every slice and resumes from its checkpoint. Slices are named by content fingerprint,
    so the backfill is idempotent: a rerun lands only the missing slices.
    """
    landing = job.landing()
    staged_sources = [
        (table, *_write_slices(job, landing, input_dir, table, deliveries))
        for table in job.sources
    ]
    for delivery in range(deliveries):
        for table, staging_dir, prefix in staged_sources:
            source = f"{staging_dir}/delivery={delivery}"
            target = f"{table.name}/{prefix}-{delivery}-of-{deliveries}"
            if landing.exists(source) and not landing.exists(target):
                landing.move(source, target)
        job.drain()


def _write_slices(
    job: StreamJob, landing: Folder, input_dir: str, table: Table, deliveries: int
) -> tuple[str, str]:
    """Stage a table's slices outside the stream's source path. Return the staging folder and slice name prefix."""
    df = Inputs(job.warehouse.spark, input_dir).read_files(table)
    row_index = F.col("_metadata.row_index")
    max_file_rows = (
        df.select((row_index + 1).alias("length")).agg(F.max("length")).first()[0] or 0
    )
    staging_dir = f"waiting/{uuid.uuid4().hex}"
    bounds = (
        math.ceil(delivery * max_file_rows / deliveries)
        for delivery in range(deliveries + 1)
    )
    # Use one filtered write per slice: a single partitioned write would sort all rows in every task.
    for delivery, (start, end) in enumerate(pairwise(bounds)):
        if start < end:
            df.filter(row_index.between(start, end - 1)).write.parquet(
                f"{landing.path}/{staging_dir}/delivery={delivery}"
            )
    return staging_dir, f"backfill-{fingerprint(df)}"
