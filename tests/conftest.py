import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from gradeledger.sources.warehouse import PartitionFolder, Snapshot, Warehouse
from tests.building import small_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return small_session()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark configuration values for one test and restore them afterwards."""
    previous_values = []

    def set_value(key: str, value: object) -> None:
        previous_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_value
    for key, previous_value in reversed(previous_values):
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@pytest.fixture
def opened(monkeypatch: pytest.MonkeyPatch) -> dict[str, set[PartitionFolder]]:
    """Record, per table, the partition folders included in any query plan since the mapping was last cleared."""
    original_scan = Snapshot.scan
    scanned_partitions = defaultdict(set)

    def spy_scan(snapshot, table, partitions):
        df = original_scan(snapshot, table, partitions)
        assert all(
            any(f"/{partition.folder}/" in file for partition in partitions)
            for file in df.inputFiles()
        )
        scanned_partitions[table.name].update(partitions)
        return df

    monkeypatch.setattr(Snapshot, "scan", spy_scan)
    return scanned_partitions


class WritePlans(NamedTuple):
    """The query plan of every Parquet write, keyed by output path."""

    plans: dict[str, str]

    def shuffles_of(self, column: str, folder: str = "") -> int:
        """Count the shuffles that include `column` in writes whose output path contains `folder`."""
        plans = "".join(plan for path, plan in self.plans.items() if folder in path)
        return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plans))


@pytest.fixture
def writes(
    spark: SparkSession,
    monkeypatch: pytest.MonkeyPatch,
    configure: Callable[[str, object], None],
) -> WritePlans:
    """Capture the plan of every Parquet write, with automatic broadcast joins disabled to mimic large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original_parquet = DataFrameWriter.parquet
    captured = WritePlans({})

    def spy_parquet(writer, path):
        captured.plans[path] = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured
