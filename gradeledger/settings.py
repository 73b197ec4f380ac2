"""Settings read from the Spark session, so any job can override them with `--conf`."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration value with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# School years covered by the versioned design's silver and gold tables.
FIRST_REPORTED_YEAR = Setting("spark.gradeledger.reportedYears.first", 2022)
LAST_REPORTED_YEAR = Setting("spark.gradeledger.reportedYears.last", 2026)

# School years covered by the first-write design's yearly history.
FIRST_HISTORY_YEAR = Setting("spark.gradeledger.historyYears.first", 2024)
LAST_HISTORY_YEAR = Setting("spark.gradeledger.historyYears.last", 2025)

# Skew threshold: ordered operations are split into parallel blocks for students with more rows than this.
LARGE_GROUP_ROWS = Setting("spark.gradeledger.largeGroupRows", 100_000)

# Approximate maximum number of narrow rows per task, used to choose partition counts for sorts and aggregations.
TASK_ROWS = Setting("spark.gradeledger.taskRows", 500_000)

# Imported, received or copied batches up to this many rows are compacted into a few files. Larger ones skip the shuffle.
COMPACTED_ROWS = Setting("spark.gradeledger.compactedRows", 200_000)

# Maximum actual row count for broadcasting a narrow lookup table. Larger tables use a shuffle join.
BROADCAST_ROWS = Setting("spark.gradeledger.broadcastRows", 500_000)

# Partitioning for a new warehouse: the number of student buckets and the days per period of traffic history.
BUCKETS = Setting("spark.gradeledger.buckets", 8)
PERIOD_DAYS = Setting("spark.gradeledger.periodDays", 28)

# Appending to a partition with this many directories compacts them into one.
MAX_FOLDERS = Setting("spark.gradeledger.maxFolders", 8)


def reported_years(spark: SparkSession) -> tuple[int, int]:
    """Return the first and last school year of the silver and gold tables."""
    return FIRST_REPORTED_YEAR.get(spark), LAST_REPORTED_YEAR.get(spark)


def history_years(spark: SparkSession) -> tuple[int, int]:
    """Return the first and last school year of the first-write design's history table."""
    return FIRST_HISTORY_YEAR.get(spark), LAST_HISTORY_YEAR.get(spark)
