"""Tests for global row numbering."""

from pyspark.sql import functions as F

from gradeledger.llm.ordering import with_position
from tests.building import values


def test_row_numbering_preserves_input_partition_count(spark, configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.adaptive.enabled", "false")
    numbered_df, row_count = with_position(
        spark.range(120, numPartitions=12), "position", -F.col("id")
    )
    assert row_count == 120
    expected = [(position, 119 - position, position // 10) for position in range(120)]
    assert values(numbered_df, "position", "id", F.spark_partition_id()) == expected
