"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import files
from gridtally.sources.lake import MARKET, WEATHER, LogTable
from gridtally.sources.schemas import SCHEMAS, to_ddl

_LOG_LAYOUTS = {layout.table: layout for layout in (MARKET, WEATHER)}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, optional: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. A missing table raises, or is read as empty if `optional`."""
    if table_name in _LOG_LAYOUTS:
        return (
            LogTable(spark, data_dir, _LOG_LAYOUTS[table_name])
            .scan(optional=optional)
            .select(*SCHEMAS[table_name])
        )
    return files.read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], optional
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files from a landing directory, using the schema of an input table."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
