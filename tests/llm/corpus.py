"""Builders for small test corpora. All words, texts and languages are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df

SYLLABLES = {
    "aa": "ka ta ma na ri lo pe su".split(),
    "bb": "sch en ung der ich keit ver zü".split(),
    "cc": "eau oi ré que ment lè ou ç".split(),
}
# Temporary and output column names that may collide with columns in a caller's DataFrame.
CONFLICTING_COLUMNS = (
    "_fields _run _position _seat _document _summary _leads _best _guess _found _fingerprint _more "
    "document node value count size key rank draw digest payload"
).split() + ["odd.name"]


def words(rng: Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def random_text(rng: Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, word_count, lang))


def replace_words(text: str, positions: Sequence[int], prefix: str = "x") -> str:
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def make_documents_df(rows: Sequence[tuple]) -> DataFrame:
    return make_df("doc_id bigint, text string", rows)


def make_pages_df(rows: Sequence[tuple]) -> DataFrame:
    return make_df("page_id bigint, url string, html string", rows)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names are likely to cause collisions, including the operator's `output_columns`."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *output_columns], F.lit("mine"))
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    ) == {"mine"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
