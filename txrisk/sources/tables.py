"""Readers for Parquet and CSV input tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.functions.csv_fields import null_if_missing
from txrisk.sources import files
from txrisk.sources.schemas import INPUT_SCHEMAS


def read_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table with its declared schema from `<name>.parquet`, falling back to `<name>.csv` with a header.

    Either path may be a single file or a directory. `columns` maps schema column names to source column names.
    """
    schema = INPUT_SCHEMAS[name]
    parquet_path = f"{input_dir}/{name}.parquet"
    csv_path = f"{input_dir}/{name}.csv"
    if files.exists(spark, parquet_path):
        return (
            read_parquet(spark, parquet_path, schema, columns)
            if columns
            else spark.read.schema(schema).parquet(parquet_path)
        )
    if files.exists(spark, csv_path):
        return read_csv(spark, csv_path, schema, columns)
    raise FileNotFoundError(f"{input_dir} holds neither {name}.parquet nor {name}.csv")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table, renaming and casting its columns to match `schema`. Extra columns are dropped."""
    raw_df = spark.read.parquet(path)
    source_columns = _resolve_columns(raw_df, path, schema, columns)
    return raw_df.select(
        [
            source_columns[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a trusted CSV with a header row, matching columns by name. A value that cannot be cast fails the job.

    For exports that may contain invalid lines, use `txrisk.sources.exports`, which quarantines them instead.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    source_columns = _resolve_columns(raw_df, path, schema, columns or {})
    return raw_df.select(
        [
            null_if_missing(source_columns[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as settings or metrics, as a local relation so the optimizer knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _resolve_columns(
    df: DataFrame, path: str, schema: StructType, columns: Mapping[str, str]
) -> dict[str, Column]:
    source_names = {
        field_name: columns.get(field_name, field_name) for field_name in schema.names
    }
    missing_columns = [name for name in source_names.values() if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return {
        field_name: col(f"`{name.replace('`', '``')}`")
        for field_name, name in source_names.items()
    }
