"""The calendar of terms requested from the portal."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.sources.tables import TERM_CALENDAR

# The calendar grows by two terms a year regardless of university size, so exceeding this indicates a bad input file.
MAX_TERMS = 1_000


def _typed_literal(value: object, sql_type: str) -> Column:
    """Build a literal of type `sql_type`. Supports empty collections."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


@dataclass(frozen=True)
class Calendar:
    """A mapping from portal key to term code. It is small and bounded, so lookups use literals instead of joins."""

    term_codes: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar from `df`. Raise `ValueError` rather than truncate if it exceeds `MAX_TERMS` rows."""
        terms = df.take(MAX_TERMS + 1)
        if len(terms) > MAX_TERMS:
            raise ValueError(f"{TERM_CALENDAR.name} holds more than {MAX_TERMS} terms")
        return cls({row.term: row.term_code for row in terms})

    def __len__(self) -> int:
        return len(self.term_codes)

    @property
    def newest_code(self) -> int | None:
        """The code of the latest (in-progress) term, or None if the calendar is empty."""
        return max(self.term_codes.values(), default=None)

    def code_of(self, term: Column | str) -> Column:
        """Return the term code for a portal key, or null if there is no exact match."""
        return F.try_element_at(
            _typed_literal(self.term_codes, "map<string,int>"), term
        )

    def codes(self) -> Column:
        """Return an array of the distinct term codes, oldest first."""
        return _typed_literal(sorted(set(self.term_codes.values())), "array<int>")

    def terms_newest_first(self) -> Column:
        """Return an array of `(term_code, term)` structs, newest first."""
        terms = sorted(
            ((code, term) for term, code in self.term_codes.items()), reverse=True
        )
        return _typed_literal(
            [{"term_code": code, "term": term} for code, term in terms],
            "array<struct<term_code:int,term:string>>",
        )
