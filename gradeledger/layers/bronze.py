"""The append-only, versioned grade store, where a changed grade gets the next entry number.

Versions are numbered per student and subject code, across terms. A retake therefore looks like a
correction; see `gradeledger.layers.corrected` for the rules that distinguish them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.layers.sessions import Backlog
from gradeledger.layers.validation import (
    NULL_GRADE,
    TEXT_OVER_100,
    passes_rules,
    split_valid_invalid,
)
from gradeledger.operators.dealing import (
    PARTITION_ID_COLUMN,
    Dealer,
    conform_partitioned,
    copartitioned_join_key,
)
from gradeledger.operators.merging import rows_with_new_keys
from gradeledger.operators.picking import first_per_key
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import ATTEMPT, BRONZE, STUDENT, STUDENT_SUBJECT

VALIDATION_RULES = (NULL_GRADE, TEXT_OVER_100)

# When several rows share a key, the one that sorts first by these columns is stored.
TIE_BREAK_COLUMNS = (
    "code",
    "program",
    "descriptive",
    "units",
    "final_average",
    "equivalent_grade",
    "remarks",
)


class VersionStore:
    """Stored `versions`, with an index of revised subjects used to distinguish current rows from superseded ones.

    Most subjects have only one entry, so the index is small, and filtering against it avoids sorting the
    versions. `versions` is scanned several times, so it should be backed by files rather than recomputed.
    """

    def __init__(self, versions: DataFrame) -> None:
        self.versions = versions
        self._revised = self._index(versions.filter("entry_number <> 1"))
        if not self._revised.filter("lowest_entry < 1").isEmpty():
            # Entry numbers in this store start below 1, so entry 1 may also supersede other versions.
            self._revised = self._index(versions)

    @staticmethod
    def _index(versions: DataFrame) -> DataFrame:
        return materialize(
            versions.groupBy(*STUDENT_SUBJECT)
            .agg(
                F.max(F.struct("entry_number", "term_code")).alias("latest"),
                F.min("entry_number").alias("lowest"),
            )
            .select(*STUDENT_SUBJECT, "latest.*", "lowest")
            .toDF(
                "revised_student",
                "revised_code",
                "highest_entry",
                "superseded_in",
                "lowest_entry",
            )
        )

    def current(self) -> DataFrame:
        """Return the rows with the highest entry number per student and subject code, including ties."""
        return self._join_later_entries("anti")

    def flagged(self) -> DataFrame:
        """Return all rows with `superseded_in`: null if current, otherwise the latest term with a current version."""
        return self._join_later_entries("left").select(
            *self.versions.columns, "superseded_in"
        )

    def _join_later_entries(self, how: str) -> DataFrame:
        join_condition = f"{STUDENT} = revised_student AND code = revised_code AND entry_number < highest_entry"
        return self.versions.join(self._revised, F.expr(join_condition), how)


class BucketedStore(VersionStore):
    """A store that returns rows partitioned by student, so deriving and writing a table takes a single shuffle."""

    def __init__(self, versions: DataFrame, partitioner: Dealer) -> None:
        super().__init__(versions)
        self.dealer = partitioner

    def current(self) -> DataFrame:
        """Return the current rows, always partitioned. If any student is skewed, superseded rows are dropped first."""
        if not self.dealer.students_fit:
            return self.dealer.deal(super().current())
        # Spark would push an anti join below the repartition, where it would need its own shuffle.
        return (
            self._with_index()
            .filter("NOT is_superseded")
            .select(*self.versions.columns, PARTITION_ID_COLUMN)
        )

    def flagged(self) -> DataFrame:
        """Return all rows with `superseded_in`, partitioned if each student's rows fit in a single task."""
        if not self.dealer.students_fit:
            return super().flagged()
        superseded_in = F.expr(
            "if(is_superseded, superseded_in, NULL) AS superseded_in"
        )
        return self._with_index().select(
            *self.versions.columns, superseded_in, PARTITION_ID_COLUMN
        )

    def _with_index(self) -> DataFrame:
        index = self.dealer.deal(
            self._revised.withColumnsRenamed(
                {"revised_student": STUDENT, "revised_code": "code"}
            )
        )
        joined = self.dealer.deal(self.versions).join(
            index.hint("shuffle_hash"), [*STUDENT_SUBJECT, PARTITION_ID_COLUMN], "left"
        )
        return joined.withColumn(
            "is_superseded", F.expr("(entry_number < highest_entry) IS TRUE")
        )


class BronzeLoadResult(NamedTuple):
    """The result of loading staged rows. Rejected rows include a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame
    added: DataFrame


def load_latest_sessions(
    existing: DataFrame, staged: DataFrame, num_buckets: int | None = None
) -> BronzeLoadResult:
    """Compute the load result for each student's latest session without writing to the store.

    If the warehouse's `num_buckets` is given, the added rows stay partitioned, so writing them needs no extra shuffle.
    """
    backlog = Backlog(staged, counted=passes_rules(VALIDATION_RULES))
    accepted, rejected = split_valid_invalid(backlog.newest_rows(), VALIDATION_RULES)
    existing = backlog.narrow(existing)
    partitioner = Dealer.for_students(
        existing.select(STUDENT).union(accepted.select(STUDENT)), num_buckets or 1
    )
    added = _build_new_versions(
        partitioner.gather(existing),
        backlog.newest_rows(partitioner).filter(passes_rules(VALIDATION_RULES)),
    )
    return BronzeLoadResult(
        accepted, rejected, added if num_buckets else added.drop(PARTITION_ID_COLUMN)
    )


def _build_new_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to append to the store, given one incoming session per student.

    A grade that differs from any current grade for its subject gets the next entry number. An unchanged grade
    keeps the current number, so it is appended only if its position on the page changed and the same term has
    no changed grade for the subject.
    """
    join_key = copartitioned_join_key(STUDENT_SUBJECT, incoming)
    # Reduce each subject's current versions to the best and the worst, so the join never fans out.
    grade_struct = "struct(equivalent_grade, term_code, subject_number)"
    current_bounds = existing.groupBy(join_key).agg(
        F.max("entry_number").alias("highest"),
        F.expr(f"min(struct(-entry_number, {grade_struct} AS mark)).mark AS best"),
        F.expr(f"max(struct(entry_number, {grade_struct} AS mark)).mark AS worst"),
    )
    is_changed = "(equivalent_grade <> best.equivalent_grade OR equivalent_grade <> worst.equivalent_grade) IS TRUE"
    # Force a sort-merge join: the store compresses so well that Spark would broadcast millions of rows based on file size.
    candidates = (
        incoming.join(current_bounds.hint("merge"), join_key, "left")
        .filter(
            f"{grade_struct} IS DISTINCT FROM best OR {grade_struct} IS DISTINCT FROM worst"
        )
        .withColumn("is_changed", F.expr(is_changed))
        .withColumn(
            "attempt_changed",
            F.max("is_changed").over(
                Window.partitionBy(copartitioned_join_key(ATTEMPT, incoming))
            ),
        )
        .filter("is_changed OR NOT attempt_changed")
        .withColumn("entry_number", F.expr("coalesce(highest, 1) + int(is_changed)"))
    )
    deduplicated = first_per_key(
        conform_partitioned(BRONZE, candidates),
        copartitioned_join_key(BRONZE.key, candidates),
        TIE_BREAK_COLUMNS,
    )
    return rows_with_new_keys(BRONZE, existing.hint("merge"), deduplicated)
