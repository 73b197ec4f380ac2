"""Tests for the silver history, semester and yearly results, and their merge rules."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from gradeledger.functions.grading import DEANS_LIST
from gradeledger.layers import corrected, gold, silver
from gradeledger.layers.bronze import VersionStore
from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.layers.silver import is_reported
from gradeledger.operators.merging import apply_changes
from gradeledger.reports.records import stale_rows
from gradeledger.settings import LAST_REPORTED_YEAR
from gradeledger.sources.scratch import materialize
from gradeledger.sources.tables import ATTEMPT, GRADE_VERSIONS, SEMESTRAL_GRADES
from tests.building import make_table_df, stored, values
from tests.comparing import assert_same_rows, require_sample_dir


def make_versions_df(*versions: dict) -> DataFrame:
    return make_table_df(GRADE_VERSIONS, versions)


def build_history_df(*versions: dict) -> DataFrame:
    return silver.build_nested_history(
        VersionStore(make_versions_df(*versions)).current()
    )


def test_silver_history_accumulates_grades_across_terms(spark):
    history_df = build_history_df(
        stored("too early", 1.0, 20211, program="Zoology"),
        stored("B", 1.0, 20221, ordinal=2),
        stored("A", 3.0, 20221, ordinal=10),
        stored("A", 2.0, 20221, ordinal=10, entry=2),
        stored("C", 1.0, 20222),
        stored("D", 1.0, 20231, level=2),
        stored("no level", 1.0, 20232, level=None),
        stored("E", 1.0, 20241, level=2),
    )
    assert values(
        history_df,
        "year_level",
        "semester",
        "school_year",
        "program",
        "student_stats.code",
    ) == [
        (1, 1, 2022, "Zoology", ["B", "A"]),
        (1, 2, 2022, "Zoology", ["B", "A", "C"]),
        (2, 1, 2024, "Zoology", ["B", "A", "C", "D", "E"]),
    ]


def test_unnested_silver_matches_bronze_rows_and_averages(spark):
    versions_df = spark.read.parquet(
        f"{require_sample_dir('sf0.001')}/grade_versions.parquet"
    )
    current_df = VersionStore(versions_df).current()
    history_df = materialize(silver.build_nested_history(current_df))
    columns = (*ATTEMPT, "subject_number", "entry_number", "units")
    reported_df = current_df.filter(is_reported(spark))
    assert_same_rows(
        silver.unnest_history(history_df).select(*columns), reported_df.select(*columns)
    )
    assert_same_rows(
        gold.compute_semesters_from_history(history_df, versions_df),
        gold.semester_results(versions_df),
    )


def test_silver_merge_updates_only_changed_arrays(spark):
    unchanged_version = stored("A", 1.0, 20231)
    source_df = build_history_df(
        unchanged_version, stored("B", 1.5, 20232, program="Zoology")
    )
    changes_df = silver.history_changes(
        build_history_df(unchanged_version, stored("B", 2.0, 20232)), source_df
    )
    assert values(
        changes_df, "semester", "action", "program", "student_stats.equivalent_grade"
    ) == [(2, "updated", "Bachelor of Testing", [Decimal("1.00"), Decimal("1.50")])]


def test_semester_average_uses_current_versions_and_labels_use_all_versions(spark):
    semesters_df = gold.semester_results(
        make_versions_df(
            stored("A", 5.0, units=5, remarks="Withdrawn", level=2),
            stored("A", 1.0, units=5, entry=2),
            stored("B", 2.0, units=3, ordinal=2),
            stored("C", 5.0, units=None, ordinal=3),
        )
    )
    actual = values(
        semesters_df,
        AVERAGE_COLUMN,
        "total_units",
        "academic_honors",
        "remarks",
        "year_level",
    )
    assert actual == [(1.375, 8, DEANS_LIST, "Withdrawn", 2)]


def test_terms_without_units_are_rejected_and_superseded_terms_are_silently_dropped(
    spark,
):
    versions_df = make_versions_df(
        stored("A", 5.0, 20231),
        stored("A", 2.0, 20232, entry=2),
        stored("B", 1.0, 20241, units=0),
    )
    terms_df = gold.compute_term_results(VersionStore(versions_df)).filter("is_counted")
    assert values(gold.filter_terms_with_average(terms_df), "term_code") == [20232]
    assert values(
        gold.filter_terms_without_average(terms_df), "term_code", "reason"
    ) == [(20241, "no_units")]


def test_reported_year_range_is_configurable(spark, configure):
    versions_df = make_versions_df(
        stored("A", 1.0, 20191), stored("B", 1.0, 20231), stored("C", 1.0, 20271)
    )
    assert values(gold.semester_results(versions_df), "term_code") == [20231]
    configure(LAST_REPORTED_YEAR.key, 2030)
    assert values(gold.semester_results(versions_df), "term_code") == [20231, 20271]


def test_year_without_first_semester_is_included_only_in_corrected_design(spark):
    versions_df = make_versions_df(
        stored("A", 1.0, 20221, units=1),
        stored("B", 2.0, 20222, units=3),
        stored("C", 5.0, 20232, units=4, level=2),
        stored("D", 2.5, 20251, units=2, level=4),
    )
    columns = (
        "year_level",
        "cumulative_average",
        "academic_awards",
        "school_year_status",
    )
    assert values(gold.yearly_results(versions_df), *columns, "academic_level") == [
        (1, 1.5, "President's lister : None", "Finished", "Undergraduate"),
        (4, 2.0, "None : On-going", "On-going", "Graduate"),
    ]
    corrected_years_df = corrected.roll_up_years(
        corrected.compute_semester_results(versions_df)
    )
    assert values(corrected_years_df, *columns, "weighted_cumulative_average") == [
        (1, 1.5, "President's lister : None", "Finished", 1.75),
        (2, 3.25, "On-going : None", "Finished", 3.375),
        (4, 3.0, "None : On-going", "On-going", 3.2),
    ]


def test_semester_is_updated_only_when_average_changes(spark):
    target_df = gold.semester_results(
        make_versions_df(
            stored("A", 1.0, 20231), stored("B", 2.0, 20232), stored("C", 1.0, 20241)
        )
    )
    overrides = {"units": 5, "program": "Zoology"}
    source_df = gold.semester_results(
        make_versions_df(
            stored("A", 1.0, 20231, **overrides), stored("B", 1.5, 20232, **overrides)
        )
    )
    changes_df = gold.semester_changes(target_df, source_df)
    assert values(changes_df, "term_code", "total_units", "program") == [
        (20232, 5, "Bachelor of Testing")
    ]

    stale_df = stale_rows(
        SEMESTRAL_GRADES,
        apply_changes(SEMESTRAL_GRADES, target_df, changes_df),
        source_df,
        "academic_honors",
    )
    assert values(stale_df, "term_code", "problem", "stale_columns") == [
        (20231, "outdated", ["program", "total_units"]),
        (20232, "outdated", ["program"]),
        (20241, "orphan", []),
    ]
