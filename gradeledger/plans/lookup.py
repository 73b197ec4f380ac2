"""Point lookups of student result pages from the stored tables, without a full scan."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.loads.common import open_warehouse
from gradeledger.loads.first_write import prepare_facts
from gradeledger.loads.versioned import prepare_layers
from gradeledger.reports.students import result_pages
from gradeledger.sources.inputs import Inputs
from gradeledger.sources.tables import (
    GRADE_VERSIONS,
    LEGACY_GRADES,
    LOGIN_REQUESTS,
    SEMESTRAL_GRADES,
    STUDENT,
    STUDENT_METRICS,
)
from gradeledger.sources.warehouse import Warehouse

LATEST_STUDENTS = 10
# Maps each design to its (semester table, grade store).
DESIGNS = {
    "versioned": (SEMESTRAL_GRADES, GRADE_VERSIONS),
    "insert_only": (STUDENT_METRICS, LEGACY_GRADES),
}


def look_up_pages(
    spark: SparkSession, warehouse_dir: str, students: Collection[int]
) -> DataFrame:
    """Return each student's result page per `design` from the latest snapshot. Unknown students get empty pages.

    Only the requested students' buckets are read. Nothing is recomputed or written.
    """
    snapshot = Warehouse(spark, warehouse_dir).snapshot()
    student_ids = spark.range(1).select(
        F.explode(F.lit(sorted(set(students))).cast("array<bigint>")).alias(STUDENT)
    )

    def get_design_pages(design: str) -> DataFrame:
        pages = result_pages(
            student_ids,
            *(snapshot.lookup(table, students) for table in DESIGNS[design])
        )
        return pages.select(
            STUDENT, F.lit(design).alias("design"), "semesters", "subjects"
        )

    return reduce(DataFrame.union, map(get_design_pages, DESIGNS))


def result_page_lookup(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    students: Collection[int] | None = None,
) -> DataFrame:
    """Return both designs' result pages for `students`, defaulting to the ten who logged in most recently.

    Tables missing from the warehouse are first populated for all students.
    """
    inputs = Inputs(spark, input_dir, warehouse_dir)
    warehouse = open_warehouse(inputs, GRADE_VERSIONS, LEGACY_GRADES)
    snapshot = warehouse.snapshot()
    if not snapshot.last_written(SEMESTRAL_GRADES):
        prepare_layers(warehouse, [SEMESTRAL_GRADES])
    if not snapshot.last_written(STUDENT_METRICS):
        prepare_facts(warehouse)
    if students is None:
        logins = inputs.read(LOGIN_REQUESTS).filter("connect_error IS NULL")
        latest_logins = (
            logins.groupBy(STUDENT)
            .agg(F.max("requested_at").alias("at"))
            .orderBy(F.desc("at"), STUDENT)
        )
        students = [login[STUDENT] for login in latest_logins.take(LATEST_STUDENTS)]
    return look_up_pages(spark, warehouse.path, students)
