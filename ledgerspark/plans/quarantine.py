"""Quarantine rows rejected during cleaning so that a bookkeeper can correct them."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerspark.operators.quality import rejected_lines
from ledgerspark.plans.running import run_concurrently
from ledgerspark.schemas import LINE_ID, BookSchema


def quarantine_exports(
    spark: SparkSession,
    exports: Mapping[str, tuple[DataFrame, BookSchema]],
    output_dir: str,
    *,
    any_date_style: bool = False,
) -> DataFrame:
    """Write rejected rows with raw values to ``quarantine/``, partitioned by dataset and reason.

    Args:
        exports: Each export and its schema, keyed by dataset name.
        any_date_style: Whether cleaning also parses non-standard date formats.

    Returns one row per rejected record, without the raw columns.
    """

    def quarantine_dataset(
        dataset: str, export: DataFrame, schema: BookSchema
    ) -> DataFrame:
        path = f"{output_dir}/quarantine/dataset={dataset}"
        rejected_df = rejected_lines(export, schema, any_date_style=any_date_style)
        rejected_df.write.parquet(path, mode="overwrite", partitionBy="reason")
        quarantined_df = spark.read.schema(rejected_df.schema).parquet(path)
        return quarantined_df.select(
            lit(dataset).alias("dataset"), LINE_ID, "reason", "copy_of", "bad_value"
        )

    actions = [
        partial(quarantine_dataset, dataset, *source)
        for dataset, source in exports.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, actions))
