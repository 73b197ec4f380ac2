"""Tests for grade version numbering in the versioned and corrected designs."""

from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import DataFrame

from gradeledger.layers.bronze import BronzeLoadResult, load_latest_sessions
from gradeledger.layers.corrected import (
    detect_grade_changes,
    get_latest_versions,
    repair_versions,
)
from gradeledger.layers.sessions import Backlog
from gradeledger.reports.records import (
    displaced_attempts,
    miscounted_attempts,
    record_as_of,
)
from gradeledger.sources.tables import (
    ATTEMPT,
    GRADE_VERSIONS,
    SESSION,
    STAGING,
    STUDENT,
    VERSION_KEY,
)
from tests.building import at, make_table_df, staged_row, stored, values
from tests.comparing import assert_same_rows

VERSION_COLUMNS = (
    "code",
    "term_code",
    "subject_number",
    "equivalent_grade",
    "entry_number",
)


def run_bronze_load(versions: list[dict], staged_rows: list[dict]) -> BronzeLoadResult:
    return load_latest_sessions(
        make_table_df(GRADE_VERSIONS, versions), make_table_df(STAGING, staged_rows)
    )


def brute_force_replay(versions: list[dict], staged_rows: list[dict]) -> list[dict]:
    """Replay sessions in order, comparing each staged row with the full store, and return the added rows."""
    store = {itemgetter(*VERSION_KEY)(row): row for row in versions}
    added_rows = []
    for _, session_rows in groupby(
        sorted(staged_rows, key=itemgetter(*SESSION, "code")), itemgetter(*SESSION)
    ):
        candidates = []
        for row in session_rows:
            history = [
                version
                for version in store.values()
                if (version[STUDENT], version["code"]) == (row[STUDENT], row["code"])
            ]
            max_entry_number = max(
                (version["entry_number"] for version in history), default=1
            )
            current_grades = {
                version["equivalent_grade"]
                for version in history
                if version["entry_number"] == max_entry_number
            }
            is_changed = bool(current_grades - {row["equivalent_grade"]})
            candidates.append(
                row
                | {"entry_number": max_entry_number + is_changed, "changed": is_changed}
            )
        changed_attempts = {
            itemgetter(*ATTEMPT)(candidate)
            for candidate in candidates
            if candidate["changed"]
        }
        for candidate in candidates:
            key = itemgetter(*VERSION_KEY)(candidate)
            if key not in store and (
                candidate["changed"]
                or itemgetter(*ATTEMPT)(candidate) not in changed_attempts
            ):
                store[key] = candidate
                added_rows.append(candidate)
    return added_rows


def test_load_adds_only_changed_moved_and_new_grades(spark):
    versions = [
        stored("same", 1.5, ordinal=1),
        stored("changed", 2.0, ordinal=2),
        stored("changed", 2.5, ordinal=2, entry=3),
        stored("moved", 3.0, ordinal=3, entry=2),
    ]
    staged_rows = [
        staged_row("same", 1.5, ordinal=1, final_average=1.6, remarks="Amended"),
        staged_row("changed", 2.0, ordinal=2),
        staged_row("changed", 2.5, ordinal=6),
        staged_row("moved", 3.0, ordinal=4),
        staged_row("new", 1.0, ordinal=5),
    ]
    assert values(
        run_bronze_load(versions, staged_rows).added, "code", "entry_number"
    ) == [("changed", 4), ("moved", 2), ("new", 1)]


def test_only_latest_session_is_loaded_and_rejected_rows_do_not_affect_academic_level(
    spark,
):
    staged_rows = [
        staged_row("older session", 1.0, 20191, session=1),
        staged_row("ungraded", None, 20201, session=2),
        staged_row("wordy", 1.0, 20201, session=2, remarks="x" * 101),
        *(
            staged_row(f"year {year}", 1.0, year * 10 + 1, session=2)
            for year in (2021, 2024, 2025)
        ),
    ]
    result = run_bronze_load([], staged_rows)
    assert values(result.added, "code", "academic_level") == [
        ("year 2021", 1),
        ("year 2024", 4),
        ("year 2025", None),
    ]
    assert values(result.rejected, "code", "reason") == [
        ("ungraded", "null_grade"),
        ("wordy", "text_over_100"),
    ]


def test_key_collision_prefers_stored_row_then_lowest_code(spark):
    versions = [stored("Z", 1.0, ordinal=1)]
    result = run_bronze_load(
        versions,
        [
            staged_row("A", 1.0, ordinal=1),
            staged_row("b", 2.0, ordinal=2),
            staged_row("C", 2.0, ordinal=2),
        ],
    )
    assert values(result.added, "code") == ["C"]

    store_df = make_table_df(GRADE_VERSIONS, versions).union(
        GRADE_VERSIONS.conform(result.added)
    )
    assert values(
        displaced_attempts(store_df, result.accepted), "code", "displaced_by"
    ) == [("A", "Z"), ("b", "C")]


def test_attempt_version_numbers_continue_from_stored_history(spark):
    versions_df = make_table_df(
        GRADE_VERSIONS,
        [stored("A", 3.0), stored("A", 2.5, entry=4), stored("A", 2.0, entry=4)],
    )
    staged_rows = [
        staged_row("A", 2.0, session=1, ordinal=7),
        staged_row("A", 2.0, session=2),
        staged_row("A", 1.0, session=2),
        staged_row("A", 2.0, session=3),
    ]
    changes_df = detect_grade_changes(
        get_latest_versions(versions_df), Backlog(make_table_df(STAGING, staged_rows))
    )
    assert values(changes_df, "entry_number", "previous_grade", "equivalent_grade") == [
        (5, 2.0, 1.0),
        (6, 1.0, 2.0),
    ]


def test_repair_merges_consecutive_duplicates_and_is_idempotent(spark):
    versions = [
        stored("A", grade, entry=2 * index + 1)
        for index, grade in enumerate([5.0, 5.0, 5.0, 3.0, 5.0])
    ]
    repaired_df = repair_versions(make_table_df(GRADE_VERSIONS, versions))
    assert values(repaired_df, "entry_number", "old_entry_number", "merged_rows") == [
        (1, 5, 3),
        (2, 7, 1),
        (3, 9, 1),
    ]

    first_pass_df = GRADE_VERSIONS.conform(repaired_df)
    assert_same_rows(
        GRADE_VERSIONS.conform(repair_versions(first_pass_df)), first_pass_df
    )


def test_detects_hidden_and_double_counted_attempts(spark):
    versions = [
        stored("retaken", 5.0, 20231),
        stored("retaken", 2.0, 20241, entry=2),
        stored("moved", 1.0, ordinal=2),
        stored("moved", 1.0, ordinal=3),
    ]
    actual = values(
        miscounted_attempts(make_table_df(GRADE_VERSIONS, versions)),
        "code",
        "term_code",
        "problem",
        "hidden_by_term",
    )
    assert actual == [
        ("moved", 20231, "double_counted", None),
        ("retaken", 20231, "hidden", 20241),
    ]


def test_record_as_of_includes_only_grades_known_before_cutoff(spark):
    versions_df = make_table_df(
        GRADE_VERSIONS, [stored("A", 3.0), stored("B", 2.0, ordinal=2)]
    )
    staged_df = make_table_df(
        STAGING,
        [
            staged_row("A", 2.5, session=1),
            staged_row("A", None, session=2),
            staged_row("A", 1.0, session=3),
        ],
    )
    as_of_df = record_as_of(versions_df, staged_df, cutoff=at(3))
    assert values(as_of_df, "code", "equivalent_grade", "session_id") == [
        ("A", 2.5, 1),
        ("B", 2.0, None),
    ]
