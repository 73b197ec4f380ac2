"""Tests for the insert-only design: portal fetch planning, first-write-wins inserts and legacy store migration."""

from decimal import Decimal

from pyspark.sql import DataFrame

from gradeledger.layers import fetching, first_write
from gradeledger.layers.gold import AVERAGE_COLUMN
from gradeledger.plans.upkeep import legacy_store_migration
from gradeledger.sources.tables import (
    BRONZE,
    LEGACY_GRADES,
    LOGIN_REQUESTS,
    STAGING,
    STUDENT,
    STUDENT_ACCOUNTS,
    UNMIGRATED_GRADES,
)
from tests.building import (
    CALENDAR,
    make_table_df,
    login_row,
    staged_row,
    stored,
    values,
    write_inputs,
)


def make_accounts_df(last_terms: dict[int, str | None]) -> DataFrame:
    return make_table_df(
        STUDENT_ACCOUNTS,
        [{STUDENT: student, "last_term": term} for student, term in last_terms.items()],
    )


def test_fetches_only_missing_terms_after_watermark(spark):
    grades_df = make_table_df(LEGACY_GRADES, [stored("A", 1.0, 20251)])
    plans_df = fetching.build_fetch_plans(
        make_table_df(LOGIN_REQUESTS, [login_row(1), login_row(2)]),
        make_accounts_df({1: "20241"}),
        grades_df,
        CALENDAR,
    )
    assert values(fetching.explode_planned_terms(plans_df), "fetch_order", "term") == [
        (1, "t20252"),
        (2, "t20242"),
    ]


def test_categorizes_login_requests(spark):
    connect_errors = {1: None, 2: "made up", 3: "", 4: None, 5: None}
    requests_df = make_table_df(
        LOGIN_REQUESTS,
        [login_row(i, i, connect_error=error) for i, error in connect_errors.items()],
    )
    accounts_df = make_accounts_df({2: "20251", 3: "20242", 4: "20252", 5: "20252.0"})
    plans_df = fetching.build_fetch_plans(
        requests_df,
        accounts_df,
        make_table_df(LEGACY_GRADES, [stored("A", 1.0, student=1)]),
        CALENDAR,
    )
    logins_df = fetching.categorize_requests(
        requests_df.union(requests_df), plans_df, CALENDAR
    )
    assert values(
        logins_df, "session_id", "user_category", "terms_outstanding", "terms_to_fetch"
    ) == [
        (1, "NEW_USER", 10, 10),
        (2, "CACHED_USER", 1, 0),
        (3, "PORTAL_ERROR", 2, 0),
        (4, "RETURNING_USER", 0, 0),
        (5, "RETURNING_USER", 10, 10),
    ]


def test_gap_before_watermark_is_reported_only_with_evidence_of_data_loss(spark):
    grades_df = make_table_df(
        LEGACY_GRADES, [stored("A", 1.0, 20222), stored("B", 1.0, 20232)]
    )
    skipped_terms_df = fetching.find_skipped_terms(
        make_accounts_df({1: "20232"}),
        grades_df,
        make_table_df(STAGING, [staged_row("C", 1.0, 20211)]),
        CALENDAR,
    )
    assert values(skipped_terms_df, "term_code", "staged_subjects") == [
        (20211, 1),
        (20231, 0),
    ]


def test_first_write_wins_and_levels_are_computed_per_session(spark):
    rows = [
        staged_row("later", 1.0, 20241, session=2),
        staged_row("earlier", None, 20241, session=1),
        staged_row("regraded", 1.0, 20211, session=2),
    ]
    new_grades_df = first_write.get_new_grades(
        make_table_df(LEGACY_GRADES, [stored("regraded", 5.0, 20211)]),
        make_table_df(STAGING, rows),
    )
    assert values(new_grades_df, "code", "equivalent_grade", "academic_level") == [
        ("earlier", None, 1)
    ]


def test_account_upsert_uses_latest_session_even_if_watermark_regresses(spark):
    rows = [
        staged_row("A", 1.0, term, student=student, session=session, program=program)
        for student in (1, 2)
        for session, term, program in [(1, 20252, "First"), (2, 20231, "Second")]
    ]
    changes_df = first_write.compute_account_changes(
        make_accounts_df({1: "20241", 3: "nan"}), make_table_df(STAGING, rows)
    )
    columns = (*STUDENT_ACCOUNTS.columns, "action")
    assert values(changes_df, *columns) == [
        (1, None, "20231", "updated"),
        (2, "First", "20231", "inserted"),
    ]


def test_yearly_history_averages_raw_grades_and_derives_status_from_total_term_count(
    spark,
):
    averages_by_term = {20211: 3.0, 20242: 1.255, 20251: 2.0, 20252: 3.0}
    grades_df = make_table_df(
        LEGACY_GRADES,
        [
            stored("A", 5.0, term, final_average=average)
            for term, average in averages_by_term.items()
        ],
    )
    history_df = first_write.build_yearly_history(
        first_write.semester_metrics(grades_df)
    )
    assert values(
        history_df,
        "school_year",
        AVERAGE_COLUMN,
        "semester_status",
        "academic_level",
        f"student_stats.{AVERAGE_COLUMN}",
    ) == [
        (2024, 1.255, "On-going", "Undergraduate", [Decimal("1.26")]),
        (2025, 2.5, "On-going", "Graduate", [Decimal("1.26"), Decimal(2), Decimal(3)]),
    ]


def test_migration_inserts_missing_attempts_idempotently(spark, warehouse, tmp_path):
    legacy_rows = [
        stored("known", 3.0, 20241, ordinal=5),
        stored("retaken", 5.0, 20221),
        stored("ungraded", None, 20231),
        stored("in the way", 1.0, 20241, ordinal=2),
    ]
    version_rows = [
        stored("retaken", 2.0, 20241, entry=3),
        stored("known", 1.0, 20241, ordinal=2),
    ]
    input_dir = write_inputs(
        tmp_path, legacy_grades=legacy_rows, grade_versions=version_rows
    )
    outcomes_df = legacy_store_migration(spark, input_dir, warehouse.path)
    assert values(outcomes_df, "code", "entry_number", "academic_level", "outcome") == [
        ("in the way", 1, 3, "key_taken"),
        ("retaken", 3, 1, "migrated"),
        ("ungraded", 1, 2, "null_grade"),
    ]
    assert "migrated" not in values(
        legacy_store_migration(spark, input_dir, warehouse.path), "outcome"
    )
    assert values(warehouse.read(BRONZE), "code") == ["known", "retaken", "retaken"]
    assert values(warehouse.read(UNMIGRATED_GRADES), "reason") == [
        "key_taken",
        "null_grade",
    ]
