"""The school source tables as Parquet files in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("attendance", "gradebook", "isat")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; a missing file is a not-found error."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class SchoolTables:
    attendance: DataFrame
    gradebook: DataFrame
    isat: DataFrame


def read_school_tables(spark: SparkSession, folder: str) -> SchoolTables:
    return SchoolTables(*(read_table(spark, folder, name) for name in SOURCE_TABLES))
