"""Random test data for a tiny synthetic campus, with far more edge cases than real data.

Low-cardinality students, codes, grades and timestamps make ties, retakes, key collisions and overlaps common.
Every nullable column contains nulls, and every table that allows duplicate rows contains them.
"""

from random import Random

from tests.building import (
    HEADERS,
    TERM_CODES,
    at,
    grade_cells,
    login_row,
    page_body,
    response_row,
    staged_row,
    stored,
)

SKEWED_STUDENT = 3_000_000_001
_STUDENTS = [SKEWED_STUDENT + offset for offset in range(12)]
_CODES = ["A", "a", "A ", "B", "C", "D", "É", "F", "G", "H"]
_GRADES = [1.0, 1.0, 1.25, 1.25, 1.5, 1.75, 3.0, 5.0]
_PROGRAMS = [
    "Bachelor of Tides",
    "Bachelor of Tides",
    "Bachelor of Ñ",
    "Bachelor of " + "x" * 45,
    None,
]
_TERMS = [*TERM_CODES, 20261, 20271]
_ERRORS = [
    "Status 502 from host",
    "STATUS  7 from host \nTrace 1",
    "\tÉchec 12 ",
    "",
    None,
]


def generate_messy_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the calendar."""
    rng = Random(seed)
    requests, responses = _random_portal_traffic(rng)
    last_terms = ["20251", "20251", "20232", "20252", "20252.0", "nan", "", None]
    return {
        "grade_versions": _random_store_rows(
            rng, ("subject_number", "equivalent_grade", "entry_number"), _GRADES
        ),
        "legacy_grades": _random_store_rows(rng, ("subject_number",), [*_GRADES, None]),
        "staged_grades": _shuffle_with_duplicates(rng, _random_staged_rows(rng)),
        "login_requests": _shuffle_with_duplicates(rng, requests),
        "portal_responses": _shuffle_with_duplicates(rng, responses),
        "student_accounts": [
            {
                "student_number": student,
                "program": rng.choice(_PROGRAMS),
                "last_term": last_term,
            }
            for student, last_term in zip(
                rng.sample(_STUDENTS, len(last_terms)), last_terms
            )
        ],
        "session_logs": [
            _random_session_log(rng, log_id) for log_id in rng.sample(range(999), 160)
        ],
        "error_logs": [
            {**_random_log(rng, log_id), "error": rng.choice(_ERRORS)}
            for log_id in range(70)
        ],
    }


def _random_student(rng: Random) -> int:
    return SKEWED_STUDENT if rng.random() < 1 / 3 else rng.choice(_STUDENTS)


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_grade_details(rng: Random, code: str) -> dict:
    return {
        "ordinal": rng.randint(1, 3),
        "program": rng.choice(_PROGRAMS),
        "descriptive": rng.choice(
            [f"On {code}", f" ON  {code}", "Shared" if code in "BC" else "", None]
        ),
        "units": rng.choice([0, 1, 3, 3, 4, 6, None]),
        "final_average": rng.choice([1.0, 1.24, 1.255, 1.76, 2.5, 92.5, None]),
        "remarks": rng.choice(["Passed", "passed", "Failed", "", None]),
    }


def _random_store_rows(
    rng: Random, key_columns: tuple[str, ...], grades: list
) -> list[dict]:
    rows_by_key = {}
    for student in rng.sample(_STUDENTS, 9):
        terms = rng.sample(_TERMS, rng.randint(1, 9))
        for code in rng.choices(_CODES, k=3 * len(terms)):
            entry = rng.choice([1, 1, 1, 1, 1, 2, 4])
            level = rng.choice([1, 1, 2, 3, 4, None])
            row = stored(
                code,
                rng.choice(grades),
                rng.choice(terms),
                student=student,
                **_random_grade_details(rng, code),
            )
            row |= {"entry_number": entry, "academic_level": level}
            rows_by_key[
                (student, row["term_code"], *(row[column] for column in key_columns))
            ] = row
    return list(rows_by_key.values())


def _random_staged_rows(rng: Random) -> list[dict]:
    transcripts = {student: [] for student in _STUDENTS}
    rows = []
    for step, session in enumerate(rng.choices(range(50), k=70)):
        student = _random_student(rng)
        # Keep most of the transcript unchanged, so that consecutive sessions are sometimes identical.
        transcript = [row for row in transcripts[student] if rng.random() < 0.8]
        for code in rng.choices(_CODES, k=rng.choice([0, 1, 2]) if transcript else 7):
            grade = rng.choice([*_GRADES, None])
            transcript.append(
                staged_row(
                    code,
                    grade,
                    rng.choice(_TERMS),
                    student=student,
                    **_random_grade_details(rng, code),
                )
            )
        transcripts[student] = transcript
        changes = [
            {"equivalent_grade": rng.choice(_GRADES)},
            {"subject_number": 2},
            {"code": "B"},
            {"units": 2},
        ]
        variants = [
            row | rng.choice([*changes, {"remarks": "é" * rng.choice([100, 101])}])
            for row in transcript
        ]
        extracted = [
            rng.choice([row, row, row, row, variant])
            for row, variant in zip(transcript, variants)
        ]
        extracted += [variant for variant in variants if rng.random() < 0.1]
        rows += [
            row | {"session_id": session, "staged_at": at(days=step // 2)}
            for row in extracted
        ]
    return rows


def _random_response_body(rng: Random) -> str | None:
    rows = [
        grade_cells(
            rng.randint(1, 3),
            rng.choice(["A", " <b>B</b>&nbsp;", "C&amp;D", "&#201;"]),
            rng.choice(["1.00", "1.25", "1.25", "1.75", "5", "INC"]),
            rng.choice(["3", "3", "3", "4", "0", "3.0"]),
            rng.choice([None, None, None, None, "", "1,75"]),
        )
        for _ in range(rng.randint(0, 4))
    ]
    rows += rng.choices([["Total", "9"], grade_cells(1, "A")[:7], *rows], k=2)
    program = rng.choice(
        ["X - Bachelor of Tides", "Diploma", "Bachelor or Bachelor of &ntilde;", None]
    )
    reordered = [[row[0], *row[:0:-1]] for row in (HEADERS, *rows)]
    valid_body = page_body(*rows, program=program)
    edge_cases = [
        page_body(*reordered[1:], headers=reordered[0]),
        page_body(*rows, headers=HEADERS[:7]),
        valid_body[:-9],
        '{"list":""}',
    ]
    return rng.choice(
        [valid_body] * 14
        + edge_cases
        + ['{"ok":false}', "[]", '{"list":null}', "", None]
    )


def _random_portal_traffic(rng: Random) -> tuple[list[dict], list[dict]]:
    requests, responses = [], []
    for session in range(36):
        student = _random_student(rng)
        day = rng.randint(0, 35)
        error = rng.choice([None] * 8 + ["", "timed out " + "é" * 60])
        outcome = {
            "connect_error": error,
            "portal_latency_sec": rng.choice([0.25, None]),
        }
        requests.append(
            login_row(session, student, requested_at=at(days=day), **outcome)
        )
        terms = [
            f"t{code}"
            for code in rng.sample(
                TERM_CODES, rng.choice([0, 1, 2, 4, len(TERM_CODES)])
            )
        ]
        delays = rng.choice([[0, 1, 300], [-1, 2, 301]])
        for term in terms + rng.choices([None, "T20231", *terms], k=len(terms) // 2):
            fetched_at = at(rng.choice(delays), day)
            response = response_row(
                len(responses),
                _random_response_body(rng),
                term,
                session=session,
                student=student,
            )
            responses.append(response | {"fetched_at": fetched_at})
    return requests, responses


def _random_log(rng: Random, log_id: int) -> dict:
    logged_at = at(
        rng.randrange(-8, 8) * 300 + rng.choice([0, 0, 1, 2.5]),
        rng.choice([0, 0, 0, 1, 31]),
    )
    return {
        "log_id": log_id,
        "logged_at": logged_at,
        "student_number": _random_student(rng),
    }


def _random_session_log(rng: Random, log_id: int) -> dict:
    category = rng.choice(
        ["NEW_USER", "RETURNING_USER", "CACHED_USER", "PORTAL_ERROR", "PORTAL_ERROR"]
    )
    return {
        **_random_log(rng, log_id),
        "user_category": category,
        "portal_latency_sec": rng.choice([0.0, 0.4, 10.0, 12.5, None]),
        "total_session_sec": rng.choice(
            [-3.0, 0.0, 0.9996, 1.5, 2.5, 300.0, 1e5, None]
        ),
        "rows_processed": rng.choice([0, 4, None]),
        "last_term": rng.choice([20252, None]),
        "status": (
            "Connection Failed: made up" if category == "PORTAL_ERROR" else "SUCCESS"
        ),
    }
