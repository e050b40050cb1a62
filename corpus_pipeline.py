"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is
materialized as Parquet and becomes the next stage's input. Extra columns pass through every stage
except the last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ledgerspark.llm import decontamination, language_id, packing, pii, simhash
from ledgerspark.llm.corpus import read_table
from ledgerspark.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from ledgerspark.session import build_session
from ledgerspark.sources.scratch import (
    new_work_folder,
    materialize_and_release_shuffles,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    Rows without ``lang`` are also classified by their text, and duplicates get the same result.
    If no row has a ``lang``, there are no known languages and the output is empty.
    """
    return language_id.keep_languages(docs, language_id.fit_languages(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item or a variant of one. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = pii.redact(docs, pii.fit_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences. Null or empty text yields only the end-of-document token."""
    segments = packing.pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the packed segments.

    Args:
        output_dir: A new directory, with one subdirectory per stage. Defaults to scratch storage.
    """
    output_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffles(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
