"""Extraction session summaries, aggregated from staged rows before any sort or join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.functions.grading import academic_level
from gradeledger.operators.dealing import Dealer, copartitioned_join_key
from gradeledger.operators.filtering import KeyBloomFilter, filter_by_keys
from gradeledger.operators.partitioning import can_broadcast
from gradeledger.operators.running import blocks_for_skewed_keys
from gradeledger.settings import LARGE_GROUP_ROWS
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import SESSION, SESSION_ORDER, STUDENT


class Backlog:
    """Staged `rows` and a summary of their `sessions`, whose sizes determine the shuffle strategy."""

    def __init__(self, staged: DataFrame, counted: Column | None = None) -> None:
        self.sessions = materialize(summarize_sessions(staged, counted))
        large_id_sql = f"if(row_count > {LARGE_GROUP_ROWS.get(staged.sparkSession)}, session_id, NULL)"
        count_exprs = (f"count(DISTINCT {STUDENT})", "coalesce(sum(row_count), 0)")
        stats = self.sessions.selectExpr(
            *count_exprs, f"min({large_id_sql})", f"max({large_id_sql})"
        )
        self._student_count, self.row_count, min_large_id, max_large_id = stats.first()
        self.rows = staged
        if min_large_id is not None:
            # Duplicate rows share every key and compress so well that Spark can miss the skew they cause.
            # No rule depends on their count, so deduplicate early wherever they could overload a task.
            may_be_large = F.col("session_id").between(min_large_id, max_large_id)
            self.rows = staged.filter(~may_be_large).union(
                staged.filter(may_be_large).distinct()
            )

    def newest_rows(self, partitioner: Dealer | None = None) -> DataFrame:
        """Return the rows of each student's latest session, with their `academic_level`.

        Other rows are filtered out during the scan. If given, `partitioner` repartitions the rows, and that is
        their only shuffle.
        """

        def maybe_repartition(df: DataFrame) -> DataFrame:
            return partitioner.gather(df) if partitioner else df

        latest_sessions = self._newest_sessions()
        if can_broadcast(latest_sessions, self._student_count):
            return maybe_repartition(
                with_session_level(self.rows, F.broadcast(latest_sessions))
            )
        candidates = KeyBloomFilter(
            latest_sessions.select(*SESSION), self._student_count
        ).passing(self.rows)
        return with_session_level(
            maybe_repartition(candidates),
            maybe_repartition(latest_sessions).hint("merge"),
        )

    def newest_as_staged(self) -> DataFrame:
        """Return the same rows as `newest_rows` without `academic_level`, which avoids shuffling them."""
        return self._matching(self.rows, self._newest_sessions().select(*SESSION))

    def time_blocks(self) -> Column | None:
        """Return a block expression for running aggregates that splits skewed students' sessions by `staged_at`."""
        return blocks_for_skewed_keys(
            self.sessions, STUDENT, "unix_micros(staged_at)", weight="row_count"
        )

    def narrow(self, stored: DataFrame) -> DataFrame:
        """Filter a stored table to this backlog's students. Other rows are dropped during the scan."""
        return self._matching(stored, get_distinct_students(self.sessions))

    def _newest_sessions(self) -> DataFrame:
        latest_sessions = self.sessions.groupBy(STUDENT).agg(
            F.max(F.struct(*SESSION_ORDER, "first_year")).alias("newest")
        )
        return latest_sessions.select(STUDENT, "newest.*")

    def _matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join `df` with `keys`, which must have one row per student."""
        keys = keys if can_broadcast(keys, self._student_count) else materialize(keys)
        return filter_by_keys(df, keys, self._student_count, "semi")


def summarize_sessions(staged: DataFrame, counted: Column | None = None) -> DataFrame:
    """Return each session's `row_count` and `first_year`, the earliest school year among rows matching `counted`."""
    school_year = F.expr("int(term_code DIV 10)")
    first_year = F.min(school_year if counted is None else F.when(counted, school_year))
    return staged.groupBy(*SESSION).agg(
        F.count("*").alias("row_count"), first_year.alias("first_year")
    )


def with_session_level(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner-join rows to their session summaries and add `academic_level` relative to the session's first year."""
    join_key = copartitioned_join_key(SESSION, df, sessions)
    joined = df.join(sessions.select(*join_key, "first_year"), join_key)
    return joined.withColumn("academic_level", academic_level()).drop("first_year")


def with_synthetic_sessions(versions: DataFrame) -> DataFrame:
    """Assign stored versions one synthetic session per entry number, ordered before all real sessions."""
    min_timestamp = "timestamp'0001-01-01 00:00:00Z'"
    return versions.withColumns(
        {
            "staged_at": F.expr(min_timestamp),
            "session_id": F.col("entry_number").cast("bigint"),
        }
    )


def get_first_years(grades: DataFrame, *other_grades: DataFrame) -> DataFrame:
    """Return each student's earliest school year across all the given tables as `first_year`."""
    years = grades.select(STUDENT, "school_year")
    for other_df in other_grades:
        years = years.union(other_df.select(STUDENT, "school_year"))
    return years.groupBy(STUDENT).agg(F.min("school_year").alias("first_year"))


def get_distinct_students(df: DataFrame) -> DataFrame:
    """Return the distinct student numbers in a table."""
    return df.select(STUDENT).distinct()


def filter_by_students(df: DataFrame, students: DataFrame) -> DataFrame:
    """Filter a table to the given students. Every rule applies per student, so their results are unaffected."""
    return df.join(students, STUDENT, "semi")
