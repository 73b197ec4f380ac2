"""Queries that run each operator with production parameters on a full table from an input directory.

The tables are `documents (doc_id, text, lang, source, n_chars)`, `pages (page_id, url, html)` and
`benchmark (item_id, text)`, each a Parquet file or directory named `<table>.parquet`.
`sql/` contains reference implementations of some queries, which the tests compare against.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeledger.llm import (
    decontamination,
    language,
    licenses,
    main_text,
    near_duplicates,
    sharding,
    url_filter,
    warc,
)
from gradeledger.llm.license_templates import BASE_PHRASES
from gradeledger.llm.packing import pack_documents
from gradeledger.llm.sketches import SimilarityRule
from gradeledger.operators.partitioning import spread
from gradeledger.sources.scratch import ScratchFolder, materialize

SQL_FOLDER = Path(__file__).parent / "sql"

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 16
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def get_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level BPE tokenizer in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and token id checksum."""
    documents = spread(read_table(spark, input_dir, "documents"))
    tokenizer_file = get_tokenizer_file(tokenizer_dir)
    placed = pack_documents(
        documents,
        tokenizer_file,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        by_word=True,
        keep_ids=False,
    )
    return placed.select(*PIECE_COLUMNS)


def hilbert_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to 40 shards clustered by language, source and length, and return a per-document manifest."""
    sharded = sharding.assign_shards(
        read_table(spark, input_dir, "documents"), SHARD_DIMENSIONS, SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_shards(
        sharded, output_dir or f"{ScratchFolder(spark).path}/shards"
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with some words changed."""
    documents = spread(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return decontamination.flag_contamination(
        documents, read_table(spark, input_dir, "benchmark")
    ).drop("text")


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the first and last match positions of the base phrases."""
    scanned = licenses.scan_licenses(spread(read_table(spark, input_dir, "documents")))
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def page_main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted = main_text.extract_main_text(
        spread(read_table(spark, input_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return the size and digest of each page's payload."""
    archive_dir = output_dir or ScratchFolder(spark).path
    warc.write_archive(read_table(spark, input_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        warc.read_archive(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on five-word shingles."""
    documents = spread(read_table(spark, input_dir, "documents"))
    return near_duplicates.find_near_duplicate_groups(
        documents, SimilarityRule(threshold=0.85)
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by the explicit URL rules, falling back to a host blocklist built from the corpus."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    host_verdicts = url_filter.apply_url_rules(
        pages, url_filter.build_unwanted_host_rules(pages)
    )
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    verdicts = url_filter.apply_url_rules(
        host_verdicts, rules, default=F.col("verdict")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with a quarter of the documents held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = read_table(spark, input_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    return language.identify_languages(spread(documents), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
