"""Builders for test rows and small tables. All students, grades and portal pages are synthetic."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeledger.session import build_session
from gradeledger.settings import BUCKETS
from gradeledger.sources.calendar import Calendar
from gradeledger.sources.tables import (
    LOGIN_REQUESTS,
    PORTAL_RESPONSES,
    STAGED_GRADES,
    STORED_INPUTS,
    TERM_CALENDAR,
    Table,
)

TERM_CODES = [year * 10 + semester for year in range(2021, 2026) for semester in (1, 2)]
CALENDAR = Calendar({f"t{code}": code for code in TERM_CODES})
HEADERS = (
    "#",
    "Code",
    "Descriptive",
    "Units",
    "Section",
    "Final Average",
    "Equivalent Grade",
    "Remarks",
)
CAPTION = "T1 - Bachelor of Testing"
INPUTS = (
    PORTAL_RESPONSES,
    LOGIN_REQUESTS,
    TERM_CALENDAR,
    STAGED_GRADES,
    *STORED_INPUTS,
)


@cache
def small_session() -> SparkSession:
    """Return a local SparkSession that is tuned for many tiny jobs and retries failed tasks like a cluster."""
    conf = {
        "spark.master": "local[4,2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        BUCKETS.key: "2",
    }
    session = build_session("gradeledger-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def at(seconds: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2026-11-01 00:00 UTC."""
    return datetime(2026, 11, 1, tzinfo=timezone.utc) + timedelta(
        days=days, seconds=seconds
    )


def _grade_row(
    code: str, grade: float | None, term: int, student: int, ordinal: int
) -> dict:
    return {
        "student_number": student,
        "program": "Bachelor of Testing",
        "subject_number": ordinal,
        "code": code,
        "descriptive": f"Subject {code}",
        "units": 3,
        "final_average": grade,
        "equivalent_grade": grade,
        "remarks": "Passed",
        "semester": term % 10,
        "school_year": term // 10,
        "term_code": term,
    }


def staged_row(
    code: str,
    grade: float | None,
    term=20231,
    *,
    session=1,
    student=1,
    ordinal=1,
    **overrides,
) -> dict:
    """Build a staged grade row. Consecutive sessions are staged one second apart."""
    return {
        "session_id": session,
        "staged_at": at(session),
        **_grade_row(code, grade, term, student, ordinal),
        **overrides,
    }


def stored(
    code: str,
    grade: float | None,
    term=20231,
    *,
    entry=1,
    level=1,
    student=1,
    ordinal=1,
    **overrides,
) -> dict:
    """Build a row for either `grade_versions` or `legacy_grades`."""
    return {
        **_grade_row(code, grade, term, student, ordinal),
        "academic_level": level,
        "entry_number": entry,
        **overrides,
    }


def grade_cells(
    ordinal: int,
    code: str,
    grade: str = "1.50",
    units: str = "3",
    average: str | None = None,
) -> list[str]:
    return [
        f"{ordinal}.",
        code,
        f"Subject {code}",
        units,
        "S1",
        grade if average is None else average,
        grade,
        "Passed",
    ]


def page_body(
    *rows: Sequence[str],
    headers: Sequence[str] = HEADERS,
    program: str | None = CAPTION,
) -> str:
    """Build a JSON response body containing an HTML grade page."""
    caption = (
        f'<div class="form-control">{program}</div>' if program is not None else ""
    )
    header_html = "".join(f"<th>{header}</th>" for header in headers)
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return json.dumps(
        {
            "ok": True,
            "list": f"{caption}<table><tr>{header_html}</tr>{rows_html}</table>",
        }
    )


def response_row(
    response_id: int,
    body: str | None,
    term="t20231",
    *,
    session=1,
    student=1,
    **overrides,
) -> dict:
    ids = {"response_id": response_id, "session_id": session, "student_number": student}
    return {
        **ids,
        "term": term,
        "fetched_at": at(response_id),
        "body": body,
        **overrides,
    }


def login_row(session: int, student: int = 1, **overrides) -> dict:
    return {
        "session_id": session,
        "student_number": student,
        "requested_at": at(),
        "portal_latency_sec": 0.5,
        **overrides,
    }


def _to_arrow(table: Table, rows: Sequence[dict]) -> pa.Table:
    small_session()
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_table_df(table: Table, rows: Sequence[dict]) -> DataFrame:
    return (
        small_session().createDataFrame(_to_arrow(table, rows))
        if rows
        else table.empty(small_session())
    )


def make_df(schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. The schema must not contain nested types."""
    table = Table("rows", dict(column.split() for column in schema.split(", ")))
    return make_table_df(table, [dict(zip(table.columns, row)) for row in rows])


def write_rows(path: Path, table: Table, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)


def write_inputs(input_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except `term_calendar`, which defaults to the test calendar."""
    terms = [
        {
            "term": term,
            "semester": code % 10,
            "school_year": code // 10,
            "term_code": code,
        }
        for term, code in CALENDAR.term_codes.items()
    ]
    for table in INPUTS:
        write_rows(
            input_dir / f"{table.name}.parquet",
            table,
            {"term_calendar": terms, **rows_by_table}.get(table.name, []),
        )
    return str(input_dir)


def values(df: DataFrame, *columns: Column | str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows
