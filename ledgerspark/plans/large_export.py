"""Clean a single ledger CSV file of any size and track the outcome of every record.

Fields are mapped by position, so no header is required. If present, the header is dropped like any
row without a date. The output layout matches the batch job's, so that job can continue from it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnull, when

from ledgerspark.operators import cleaning
from ledgerspark.plans.batch import RecordCounts, clean_folder, malformed_folder
from ledgerspark.schemas import LEDGER, LINE_ID
from ledgerspark.sources import csv_files, csv_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AccountedExport:
    """Each record's ``line_number`` and ``outcome``, plus posting columns for ``clean`` records.

    Other outcomes are ``dropped`` (e.g. empty lines and duplicates), ``bad_quotes`` and
    ``too_long``. The last two are quarantined.
    """

    outcomes: DataFrame
    counts: RecordCounts


def clean_large_export(
    spark: SparkSession, source: str | DataFrame, output_dir: str
) -> AccountedExport:
    """Clean an export, overwriting the ledger CSV, quarantine and ``outcomes`` Parquet folder.

    Args:
        source: The path of a single file, or a DataFrame of its chunks (``piece_id``, ``content``).
    """
    records = _read(spark, source)
    csv_files.quarantine_malformed(records, malformed_folder(output_dir, LEDGER))
    positions = {name: position for position, name in enumerate(LEDGER.cells)}
    line_id = col("line_number").alias(LINE_ID)
    parsed_df = csv_files.split_cells(
        records.all.filter(isnull("verdict")), positions, line_id
    )
    postings = cleaning.clean_ledger(parsed_df).withColumnRenamed(
        LINE_ID, "line_number"
    )

    outcome = coalesce(
        "verdict", when(isnull("posting_date"), "dropped").otherwise("clean")
    )
    observation = Observation()
    outcomes = (
        records.all.join(postings, "line_number", "left")
        .select("line_number", outcome.alias("outcome"), *LEDGER.columns)
        .observe(
            observation,
            *[count_if(col("outcome") == n).alias(n) for n in ("clean", "dropped")],
        )
    )
    outcomes.write.parquet(f"{output_dir}/outcomes", mode="overwrite")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{output_dir}/outcomes")
    clean_df = outcomes.filter("outcome = 'clean'").select(line_id, *LEDGER.columns)
    csv_files.write_csv(clean_df, clean_folder(output_dir, LEDGER))
    counts = RecordCounts(**observation.get, quarantined=records.malformed_count)
    log.info("%s: %s", LEDGER.table, counts)
    return AccountedExport(outcomes, counts)


def _read(spark: SparkSession, source: str | DataFrame) -> csv_records.Records:
    num_cols = len(LEDGER.cells)
    if not isinstance(source, str):
        return csv_records.read_chunked_records(source, LEDGER.table, num_cols)
    if len(spark.read.text(source).inputFiles()) > 1:
        raise ValueError(f"{source} is several files, whose line numbers would clash")
    return csv_records.read_records(
        spark, source, num_cols, csv_files.read_line_end(spark, source)
    )
