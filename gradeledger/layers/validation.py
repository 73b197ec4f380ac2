"""Validation rules that staged rows must pass before they are written to a grade store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.settings import LARGE_GROUP_ROWS
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import RULE_VIOLATIONS, STUDENT

NULL_GRADE = "null_grade"
NULL_UNITS = "null_units"
TEXT_OVER_100 = "text_over_100"
TEXT_OVER_50 = "text_over_50"
UNKNOWN_TERM = "unknown_term"
KEY_CONFLICT = "key_conflict"


def _any_exceeds_length(max_length: int, *columns: str) -> str:
    # Check the byte length first: it is cheap and short-circuits the character count for nearly every value.
    too_long = " OR ".join(
        f"(octet_length({column}) > {max_length} AND length({column}) > {max_length})"
        for column in columns
    )
    return f"coalesce({too_long}, false)"


# SQL condition under which a row violates each row-level rule.
_VIOLATION_CONDITIONS = {
    NULL_GRADE: "equivalent_grade IS NULL",
    NULL_UNITS: "units IS NULL",
    TEXT_OVER_100: _any_exceeds_length(
        100, "program", "code", "descriptive", "remarks"
    ),
    TEXT_OVER_50: _any_exceeds_length(50, "program", "code", "remarks"),
}


def passes_rules(rules: Sequence[str]) -> Column:
    """Return a predicate that is true for staged rows that pass all `rules`."""
    return ~F.expr(" OR ".join(_VIOLATION_CONDITIONS[rule] for rule in rules))


def split_valid_invalid(
    staged: DataFrame, rules: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. Invalid rows get the first violated rule as `reason`."""
    when_clauses = " ".join(
        f"WHEN {_VIOLATION_CONDITIONS[rule]} THEN '{rule}'" for rule in rules
    )
    return staged.filter(passes_rules(rules)), staged.filter(
        ~passes_rules(rules)
    ).withColumn("reason", F.expr(f"CASE {when_clauses} END"))


def deduplicate_with_counts(staged: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in `copies`."""
    return staged.groupBy(*staged.columns).agg(F.count("*").alias("copies"))


def find_invalid_rows(staged: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each distinct invalid staged row, with its number of `copies` and all the `rules` it violates."""
    violations = {
        rule: F.expr(condition) for rule, condition in _VIOLATION_CONDITIONS.items()
    }
    violations[UNKNOWN_TERM] = ~F.array_contains(calendar.codes(), F.col("term_code"))
    violates_row_rule = F.greatest(*violations.values())

    # Compare full rows only where the key (a position on a page) is duplicated, which is rare.
    key_columns = ["session_id", STUDENT, "term_code", "subject_number"]
    duplicate_keys = materialize(
        staged.groupBy(key_columns)
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    has_skewed_keys = not duplicate_keys.filter(
        F.col("rivals") > LARGE_GROUP_ROWS.get(staged.sparkSession)
    ).isEmpty()
    rows_with_counts = (
        deduplicate_with_counts(staged)
        if has_skewed_keys
        else staged.withColumn("copies", F.lit(1))
    )
    candidates = rows_with_counts.join(duplicate_keys, key_columns, "left").filter(
        F.isnotnull("rivals") | violates_row_rule
    )
    distinct_candidates = candidates.groupBy(*staged.columns).agg(
        F.sum("copies").alias("copies")
    )

    violations[KEY_CONFLICT] = F.count("*").over(Window.partitionBy(key_columns)) > 1
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in violations.items()))
    )
    return RULE_VIOLATIONS.conform(
        distinct_candidates.withColumn("rules", violated_rules).filter(
            "size(rules) > 0"
        )
    )
