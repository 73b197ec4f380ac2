"""Turn raw documents into packed training sequences: `python corpus_pipeline.py INPUT_DIR OUTPUT_DIR`.

Each stage reads the full output of the previous stage and is written as Parquet, so losing an executor only costs
its running tasks. The three filters return rows of `documents` with all columns unchanged, regardless of column
names, and evaluate each row on its own full text, even when ids are null or duplicated. Empty input yields no rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gradeledger.llm import decontamination, language, near_duplicates, packing
from gradeledger.llm.queries import (
    END_OF_DOCUMENT_ID,
    PIECE_COLUMNS,
    SEQUENCE_TOKENS,
    read_table,
    get_tokenizer_file,
)
from gradeledger.operators.partitioning import spread
from gradeledger.session import build_session
from gradeledger.sources.scratch import ScratchFolder, discarding_intermediates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no dominant language among those learned from labeled rows."""
    return language.filter_by_language_score(
        spread(docs), language.fit_language_model(docs)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions. Null text is treated as empty."""
    packed = packing.pack_documents(
        spread(docs),
        get_tokenizer_file(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return packed.select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the final stage.

    Each stage is written to a new directory named after it, under `output_dir` or, by default, shared scratch space.
    """
    output_dir = output_dir or ScratchFolder(spark).path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with discarding_intermediates(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "input_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one new table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.input_dir, arguments.output_dir)
