"""Store accounting books as Parquet tables in the session catalog, queryable by name in SQL."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import BookSchema
from ledgerspark.sources.folders import qualify_path


def table_name(book: BookSchema, database: str | None = None) -> str:
    """Return the book's table name, qualified with ``database`` if given."""
    return f"{database}.{book.table}" if database else book.table


def replace_table(
    df: DataFrame, book: BookSchema, location: str, database: str | None = None
) -> None:
    """Create or overwrite the book's table with ``df``.

    Optional amount columns get a default of 0, which applies to later SQL inserts.
    """
    spark = df.sparkSession
    table = table_name(book, database)
    # Qualify the path, or the catalog would resolve a relative one against the warehouse directory.
    df.write.saveAsTable(
        table, format="parquet", mode="overwrite", path=qualify_path(spark, location)
    )
    _set_defaults(spark, table, book)


def attach_table(
    spark: SparkSession, book: BookSchema, location: str, database: str | None = None
) -> None:
    """Register files from a previous load as a table, if it is no longer in the catalog."""
    table = table_name(book, database)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table, path=qualify_path(spark, location), source="parquet"
        )
        _set_defaults(spark, table, book)


def _set_defaults(spark: SparkSession, table: str, book: BookSchema) -> None:
    for column in book.zero_defaults:
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN {column} SET DEFAULT 0")
