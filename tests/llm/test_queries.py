"""Tests for the full-table queries and the corpus pipeline on generated and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gradeledger import statements
from gradeledger.llm import queries
from tests.building import make_df, values
from tests.comparing import assert_same_rows, require_sample_dir
from tests.llm.corpus import (
    SYLLABLES,
    with_conflicting_columns,
    random_text,
    replace_words,
)
from tests.llm.test_packing import (
    expected_pieces,
    actual_pieces,
    validate_and_group_sequences,
)

STATEMENTS = statements.load(queries.SQL_FOLDER)
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
QUERIES = (
    queries.packed_pieces,
    queries.hilbert_shards,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.page_main_text,
    queries.warc_round_trip,
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.language_predictions,
    corpus_pipeline.run,
)


@pytest.fixture
def generated() -> str:
    return require_sample_dir("sf0.01")


def read_columns(input_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(name: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(STATEMENTS[name]).to_arrow_table()


def write_tables(directory: Path, **rows_by_table: list[tuple]) -> str:
    for table, schema in SCHEMAS.items():
        with_conflicting_columns(
            make_df(schema, rows_by_table.get(table, [])), "score", "length"
        ).write.parquet(f"{directory}/{table}.parquet")
    return str(directory)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, generated, name):
    expected = run_reference_sql(name, generated)
    assert_same_rows(
        getattr(queries, name)(spark, generated).select(*expected.column_names),
        expected,
    )


def test_packing_wastes_less_than_one_percent(spark, generated):
    pieces = queries.packed_pieces(spark, generated).collect()
    documents = read_columns(generated, "documents", "doc_id", "text")
    assert actual_pieces(pieces) == expected_pieces(
        documents, queries.get_tokenizer_file(), 2048
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        validate_and_group_sequences(pieces, 2048)
    )


def test_shard_files_contain_every_document(spark, generated):
    actual = values(
        queries.hilbert_shards(spark, generated),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    documents = read_columns(generated, "documents", "doc_id", "text")
    encoded_texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in documents
    )
    assert [row[:3] for row in actual] == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_texts
    ]
    shard_sizes = Counter(row[3] for row in actual)
    assert sorted(row[3:] for row in actual) == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_flags_benchmark_contamination_with_few_false_positives(spark, generated):
    benchmark_items = [text for (text,) in read_columns(generated, "benchmark", "text")]
    documents = read_columns(generated, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id
        for doc_id, text in documents
        if any(item in (text or "") for item in benchmark_items)
    }
    flagged_ids = set(
        values(
            queries.benchmark_contamination(spark, generated).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(exact_match_ids)
    )


def test_predicts_language_of_held_out_documents(spark, generated):
    labels = dict(read_columns(generated, "documents", "doc_id", "lang"))
    predictions = values(
        queries.language_predictions(spark, generated).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert {doc_id for doc_id, _ in predictions} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        labels[doc_id] == lang_pred for doc_id, lang_pred in predictions
    ) > 0.95 * len(predictions)


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, input_dir).collect(), reversed(QUERIES))
        )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    rng = Random(1)
    benchmark_item = random_text(rng, 20)
    clean = [
        (doc_id, random_text(rng, 120, lang), lang, None, None)
        for doc_id, lang in enumerate([*SYLLABLES] * 10)
    ]
    clean += [
        (None, random_text(rng, 50), None, None, None),
        (40, random_text(rng, 30_000), "aa", "long", 0),
    ]
    invalid = [
        (50, None, "aa", None, None),
        (51, "", None, None, None),
        (52, "12 34", "aa", None, None),
    ]
    duplicates = [
        clean[1],
        (60, clean[0][1], "aa", None, None),
        (61, replace_words(clean[3][1], [60]), "aa", None, None),
    ]
    contaminated = [
        (
            70,
            f"{random_text(rng, 80)} {replace_words(benchmark_item, [9])}",
            "aa",
            None,
            None,
        )
    ]
    input_dir = write_tables(
        tmp_path,
        documents=clean + invalid + duplicates + contaminated,
        benchmark=[(1, benchmark_item)],
    )

    pieces = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out")).collect()
    for (stage_name, _), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + contaminated, clean + contaminated, clean],
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert (
            stage_df.columns
            == queries.read_table(spark, input_dir, "documents").columns
        )
        assert Counter(values(stage_df, *stage_df.columns[:5])) == Counter(expected)
    assert actual_pieces(pieces) == expected_pieces(
        [row[:2] for row in clean], queries.get_tokenizer_file(), 2048
    )
    assert validate_and_group_sequences(pieces, 2048)
