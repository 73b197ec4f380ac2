"""Audit reports for the grade store, its source extractions and its derived tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.functions.grading import LOWEST_PASSING_GRADE
from gradeledger.layers import gold, silver
from gradeledger.layers.bronze import VersionStore
from gradeledger.layers.corrected import (
    VERSION_ORDER,
    version_skew_block,
    latest_version_struct,
)
from gradeledger.layers.first_write import semester_metrics
from gradeledger.layers.gold import AVERAGE_COLUMN, YEARLY_TOLERANCE
from gradeledger.layers.sessions import Backlog
from gradeledger.operators.dealing import estimate_task_count
from gradeledger.operators.picking import max_rows_per_key
from gradeledger.operators.running import running
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import (
    ATTEMPT,
    SESSION,
    SESSION_ORDER,
    STUDENT,
    STUDENT_SUBJECT,
    STUDENT_TERM,
    Table,
)

_SESSIONS_PER_BLOCK = 64


def current_with_ties(versions: DataFrame) -> DataFrame:
    """Return the current versions with a `tied_rows` count per student and subject."""
    current = max_rows_per_key(versions, STUDENT_SUBJECT, "entry_number")
    return current.withColumn(
        "tied_rows", F.count("*").over(Window.partitionBy(*STUDENT_SUBJECT))
    )


def pending_changes(versions: DataFrame, staged: DataFrame) -> DataFrame:
    """Join each grade from the latest sessions to every differing current grade for that student and subject."""
    backlog = Backlog(staged)
    incoming = backlog.newest_rows().selectExpr(
        *STUDENT_SUBJECT, "term_code", "equivalent_grade AS new_grade"
    )
    current = max_rows_per_key(
        backlog.narrow(versions), STUDENT_SUBJECT, "entry_number"
    )
    stored = current.selectExpr(
        *STUDENT_SUBJECT,
        "term_code AS stored_term_code",
        "equivalent_grade AS stored_grade",
        "entry_number + 1 AS next_entry",
    )
    changes = incoming.join(stored.hint("merge"), list(STUDENT_SUBJECT)).filter(
        "new_grade <> stored_grade"
    )
    return changes.distinct().withColumn(
        "same_term", F.expr("term_code = stored_term_code")
    )


def displaced_attempts(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a loaded batch's attempts that are missing from the store, with the conflicting subject code.

    The store's key includes a row's position and grade but not its subject, so a subject is dropped as a
    duplicate if it moves to a position where another subject previously had the same grade.
    """
    dedup_key = [*STUDENT_TERM, "subject_number", "equivalent_grade"]
    # Force a sort-merge join: the store compresses so well that Spark would otherwise broadcast millions of rows.
    versions = versions.hint("merge")
    missing = (
        batch.join(versions, list(ATTEMPT), "anti")
        .select(*dedup_key, "code", "session_id")
        .distinct()
    )
    existing = versions.selectExpr(*dedup_key, "code AS holder")
    return (
        missing.join(existing, dedup_key)
        .groupBy(*missing.columns)
        .agg(F.min("holder").alias("displaced_by"))
    )


def unapplied_regrades(grades: DataFrame, staged: DataFrame) -> DataFrame:
    """Return first-write rows whose grade differs from the latest staged grade for the same attempt."""
    latest = (
        staged.filter("equivalent_grade IS NOT NULL")
        .groupBy(*ATTEMPT)
        .agg(
            F.expr(
                "max(struct(staged_at, session_id, -equivalent_grade AS negated_grade)) AS newest"
            )
        )
    )
    compared = grades.join(latest, list(ATTEMPT)).selectExpr(
        *STUDENT_TERM,
        "subject_number",
        "code",
        "equivalent_grade AS stored_grade",
        "-newest.negated_grade AS newest_grade",
        "newest.session_id",
        "newest.staged_at",
    )
    flips_outcome = (F.col("stored_grade") > LOWEST_PASSING_GRADE) != (
        F.col("newest_grade") > LOWEST_PASSING_GRADE
    )
    return compared.filter("stored_grade IS DISTINCT FROM newest_grade").withColumn(
        "flips_outcome", flips_outcome
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Return each version with its position in the attempt's history, previous grade and `is_current` flag."""
    history = running(
        VersionStore(versions).flagged(),
        ATTEMPT,
        VERSION_ORDER,
        version_skew_block(versions),
        totals={"chain_position": "1"},
        previous={"previous_grade": "equivalent_grade"},
    )
    change_expr = """
        CASE WHEN previous_grade IS NULL THEN 'first'
             WHEN equivalent_grade < previous_grade THEN 'improved'
             WHEN equivalent_grade > previous_grade THEN 'worsened'
             ELSE 'same' END"""
    return history.selectExpr(
        *ATTEMPT,
        "subject_number",
        "entry_number",
        "equivalent_grade",
        "int(chain_position) AS chain_position",
        "previous_grade",
        f"{change_expr} AS change",
        "superseded_in IS NULL AS is_current",
    )


def miscounted_attempts(versions: DataFrame) -> DataFrame:
    """Return attempts with no current version (superseded by another term) or with more than one."""
    return (
        VersionStore(versions)
        .flagged()
        .groupBy(*ATTEMPT)
        .agg(
            F.count_if(F.isnull("superseded_in")).alias("current_rows"),
            F.max("superseded_in").alias("superseded_in"),
            latest_version_struct("equivalent_grade", "units").alias("counted"),
        )
        .filter("current_rows <> 1")
        .selectExpr(
            *ATTEMPT,
            "if(current_rows = 0, 'hidden', 'double_counted') AS problem",
            "current_rows",
            "counted.*",
            "if(current_rows = 0, superseded_in, NULL) AS hidden_by_term",
        )
    )


def record_as_of(versions: DataFrame, staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each attempt's latest grade staged before `cutoff`, falling back to the stored grade."""
    before_cutoff = staged.filter(
        F.isnotnull("equivalent_grade") & (F.col("staged_at") < F.lit(cutoff))
    )
    candidates = before_cutoff.select(
        *ATTEMPT, "equivalent_grade", *SESSION_ORDER
    ).unionByName(
        versions.select(*ATTEMPT, "equivalent_grade", "entry_number"),
        allowMissingColumns=True,
    )
    # Stored rows have a null `staged_at`, which sorts first, so any staged row takes precedence.
    latest = F.expr(
        "max(struct(staged_at, session_id, entry_number, -equivalent_grade AS negated_grade)) AS newest"
    )
    return (
        candidates.groupBy(*ATTEMPT)
        .agg(latest)
        .selectExpr(
            *ATTEMPT,
            "-newest.negated_grade AS equivalent_grade",
            "newest.session_id",
            "newest.staged_at",
        )
    )


def session_differences(staged: DataFrame) -> DataFrame:
    """Count each session's added, missing, regraded and renumbered attempts against the student's previous session.

    Each row is exploded into two comparisons, one for its own session and one for the next, to avoid a self-join.
    Rows are partitioned by student and block of consecutive comparisons; the partition count scales with row count.
    """
    backlog = Backlog(staged)
    sessions = running(
        backlog.sessions.select(*SESSION),
        [STUDENT],
        SESSION_ORDER,
        backlog.time_blocks(),
        totals={"position": "1"},
        previous={"previous_session_id": "session_id"},
    )
    num_partitions = estimate_task_count(staged.sparkSession, 2 * backlog.row_count)
    session_rows = backlog.rows.repartition(num_partitions, *SESSION).join(
        sessions.hint("merge"), list(SESSION)
    )
    start_block, end_block = (
        f"(position + {offset}) DIV {_SESSIONS_PER_BLOCK}" for offset in (0, 1)
    )
    comparison_rows = (
        session_rows.withColumn(
            "stretch", F.expr(f"explode(sequence({start_block}, {end_block}))")
        )
        .repartition(num_partitions, STUDENT, "stretch")
        .selectExpr("*", "posexplode(array(position, position + 1)) AS (age, compared)")
        .filter(f"compared > 1 AND compared DIV {_SESSIONS_PER_BLOCK} = stretch")
    )
    subjects = comparison_rows.groupBy(*ATTEMPT, "stretch", "compared").agg(
        F.expr("min(if(age = 0, equivalent_grade, NULL)) AS grade"),
        F.expr("min(if(age = 1, equivalent_grade, NULL)) AS earlier_grade"),
        F.expr("min(if(age = 0, subject_number, NULL)) AS ordinal"),
        F.expr("min(if(age = 1, subject_number, NULL)) AS earlier_ordinal"),
    )
    in_both = "ordinal IS NOT NULL AND earlier_ordinal IS NOT NULL"
    differences = subjects.groupBy(
        STUDENT, "stretch", F.col("compared").alias("position")
    ).agg(
        F.expr("count_if(earlier_ordinal IS NULL) AS added"),
        F.expr("count_if(ordinal IS NULL) AS missing"),
        F.expr(
            f"count_if({in_both} AND grade IS DISTINCT FROM earlier_grade) AS regraded"
        ),
        F.expr("count_if(ordinal <> earlier_ordinal) AS renumbered"),
    )
    compared = sessions.filter("position > 1").join(differences, [STUDENT, "position"])
    return compared.select(
        STUDENT,
        "session_id",
        "staged_at",
        "previous_session_id",
        "added",
        "missing",
        "regraded",
        "renumbered",
    )


def stale_rows(
    table: Table, merged: DataFrame, rebuilt: DataFrame, served_column: str
) -> DataFrame:
    """Return merged rows that are orphaned or outdated compared with a rebuild, including `served_column`."""

    def name_if_stale(column: str) -> Column:
        old = F.col(f"merged.{column}")
        new = F.col(f"rebuilt.{column}")
        is_stale = (
            F.abs(old - new) > YEARLY_TOLERANCE
            if table.columns[column] == "double"
            else ~old.eqNullSafe(new)
        )
        return F.when(is_stale, column)

    stale_columns = F.array_compact(
        F.array(*map(name_if_stale, sorted(table.columns.keys() - table.key)))
    )
    is_orphan = F.isnull(f"rebuilt.{AVERAGE_COLUMN}")
    return (
        merged.alias("merged")
        .join(rebuilt.alias("rebuilt"), list(table.key), "left")
        .select(
            *table.key,
            F.when(is_orphan, "orphan").otherwise("outdated").alias("problem"),
            F.when(is_orphan, F.array())
            .otherwise(stale_columns)
            .alias("stale_columns"),
            f"merged.{served_column}",
        )
        .filter("problem = 'orphan' OR size(stale_columns) > 0")
    )


def stale_metrics(grades: DataFrame, new_grades: DataFrame) -> DataFrame:
    """Return served and recomputed first-write metrics for terms that gain units from `new_grades`."""
    existing = grades.join(new_grades, list(STUDENT_TERM), "semi")
    served = semester_metrics(existing)
    rebuilt = semester_metrics(existing.union(new_grades.select(*existing.columns)))
    compared = served.alias("served").join(rebuilt.alias("rebuilt"), list(STUDENT_TERM))
    return compared.selectExpr(
        *STUDENT_TERM,
        f"served.{AVERAGE_COLUMN} AS served_average",
        f"rebuilt.{AVERAGE_COLUMN} AS true_average",
        "served.academic_honors AS served_honors",
        "rebuilt.academic_honors AS true_honors",
        "rebuilt.total_units - served.total_units AS missing_units",
    ).filter("missing_units <> 0")


def reconcile_designs(legacy: DataFrame, versioned: DataFrame) -> DataFrame:
    """Full outer join the legacy and versioned semester tables and report each term's first mismatch, if any."""
    finding_expr = f"""
        CASE WHEN versioned.{AVERAGE_COLUMN} IS NULL THEN 'legacy_only'
             WHEN legacy.{AVERAGE_COLUMN} IS NULL THEN 'versioned_only'
             WHEN legacy.academic_honors <> versioned.academic_honors THEN 'honors_differ'
             WHEN legacy.{AVERAGE_COLUMN} <> versioned.{AVERAGE_COLUMN} THEN 'average_differs'
             ELSE 'equal' END"""
    in_both = f"legacy.{AVERAGE_COLUMN} IS NOT NULL AND versioned.{AVERAGE_COLUMN} IS NOT NULL"
    return (
        legacy.alias("legacy")
        .join(versioned.alias("versioned"), list(STUDENT_TERM), "full")
        .selectExpr(
            *STUDENT_TERM,
            f"legacy.{AVERAGE_COLUMN} AS legacy_average",
            f"versioned.{AVERAGE_COLUMN} AS versioned_average",
            "legacy.academic_honors AS legacy_honors",
            "versioned.academic_honors AS versioned_honors",
            f"{finding_expr} AS finding",
            f"if({in_both}, legacy.year_level IS DISTINCT FROM versioned.year_level, NULL) AS level_differs",
        )
    )


def term_inventory(versions: DataFrame, semesters: DataFrame) -> DataFrame:
    """Return the version count, highest entry number and any published result per student and term."""
    terms = versions.groupBy(*STUDENT_TERM).agg(
        F.count("*").alias("version_rows"), F.max("entry_number").alias("highest_entry")
    )
    return terms.join(
        semesters.select(*STUDENT_TERM, AVERAGE_COLUMN, "academic_honors"),
        list(STUDENT_TERM),
        "left",
    )


def insert_only_overview(
    metrics: DataFrame, grades: DataFrame, history: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Enrich each term's metrics with its `grade_rows` count, yearly history and the account's last term."""
    row_counts = grades.groupBy(*STUDENT_TERM).agg(F.count("*").alias("grade_rows"))
    year_exprs = (
        f"{AVERAGE_COLUMN} AS year_average",
        "cumulative_average",
        "semester_status",
    )
    years = history.selectExpr(
        STUDENT, "school_year", *year_exprs, "size(student_stats) AS history_terms"
    )
    metric_columns = (
        "year_level",
        AVERAGE_COLUMN,
        "total_units",
        "academic_honors",
        "session_id",
        "grade_rows",
    )
    return (
        metrics.join(row_counts, list(STUDENT_TERM))
        .join(years, [STUDENT, "school_year"], "left")
        .join(accounts, STUDENT, "left")
        .select(*STUDENT_TERM, *metric_columns, *years.columns[2:], "last_term")
    )


def with_bronze_row_counts(years: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the student's total number of stored versions to each yearly row as `bronze_rows`."""
    return years.join(
        versions.groupBy(STUDENT).agg(F.count("*").alias("bronze_rows")), STUDENT
    )


def layer_sizes(versions: DataFrame) -> DataFrame:
    """Return one row of layer sizes and the bronze-to-yearly row ratio, computed from one term-level table."""
    aggregations = (
        F.expr("count(*) AS version_rows"),
        F.expr("count_if(counts) AS subjects"),
        F.expr("collect_set(if(counts, academic_level, NULL)) AS levels"),
    )
    terms = materialize(
        gold.compute_term_results(VersionStore(versions), *aggregations)
    )
    bronze_sizes = (
        "coalesce(sum(version_rows), 0) AS bronze_rows",
        f"count(DISTINCT {STUDENT}) AS students",
    )
    silver_sizes = (
        "count(*) AS silver_rows",
        "coalesce(sum(elements), 0) AS silver_elements",
    )
    sizes = _combine_single_rows(
        [
            terms.selectExpr(*bronze_sizes),
            silver.compute_history_lengths(terms).selectExpr(*silver_sizes),
            gold.filter_terms_with_average(terms).selectExpr(
                "count(*) AS semester_rows"
            ),
            gold.roll_up_years(terms).selectExpr("count(*) AS yearly_rows"),
        ]
    )
    return sizes.withColumn(
        "compression_ratio", F.try_divide("bronze_rows", "yearly_rows")
    )


def _combine_single_rows(single_row_dfs: Sequence[DataFrame]) -> DataFrame:
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), single_row_dfs
    )
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )
