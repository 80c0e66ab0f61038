"""Load raw CSV transaction exports, quarantining invalid lines with a rejection reason."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    first,
    get,
    greatest,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from txrisk.functions.csv_fields import (
    has_unclosed_quote,
    split_record,
    to_finite_double,
    to_integer,
)
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.sources.schemas import (
    LABEL,
    LABELLED_TRANSACTION_SCHEMA,
    MONEY_COLUMNS,
    TRANSACTION_SCHEMA,
)
from txrisk.sources.scratch import materialize

_POSITION_COLUMNS = ("file_name", "line_no")


class LoadedExports(NamedTuple):
    """Valid typed rows with their source file and line number, and rejected lines with their `reason`."""

    kept: DataFrame
    rejected: DataFrame


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export files as rows of (`file_name`, `line_no`, `labelled`, `line_text`).

    A file is labelled if its header contains the label column name. Large files are read in parallel blocks, so a line
    number is the line's position within its block plus the line counts of all preceding blocks.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    # monotonically_increasing_id() is non-deterministic, so materialize the ids before reusing them.
    lines_df = materialize(raw_df, "export-lines")
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(
            count("*").alias("lines"),
            F.min("serial").alias("first_serial"),
            min_by(col("line_text").contains(LABEL), "serial").alias("names_label"),
        )
        .select(
            "file_name",
            "block",
            (
                F.sum("lines").over(file_window)
                - col("lines")
                - col("first_serial")
                + 1
            ).alias("shift"),
            first("names_label").over(file_window).alias("labelled"),
        )
    )
    joined_df = salted_join(lines_df, block_offsets_df, ["file_name", "block"])
    return joined_df.selectExpr(
        "file_name", "serial + shift AS line_no", "labelled", "line_text"
    )


def load_exports(lines_df: DataFrame) -> LoadedExports:
    """Split export lines into valid rows and rejected lines. Headers and blank lines are dropped.

    The rejection reason is the first failed check: 'malformed' (unclosed quote or wrong field count), 'id', 'period',
    'number', 'label', or 'repeat' (an otherwise valid line that duplicates the id of an earlier valid line).
    """
    parsed_df = materialize(_parse_lines(lines_df), "parsed-lines")
    position = struct(*_POSITION_COLUMNS)
    duplicate_ids_df = (
        parsed_df.filter("fault IS NULL")
        .groupBy("id")
        .agg(count("*").alias("copies"), F.min(position).alias("first"))
        .filter("copies > 1")
    )
    # Duplicate ids are usually rare. Materializing them lets Spark broadcast them and avoid shuffling the lines.
    duplicate_ids_df = materialize(duplicate_ids_df, "repeated-ids")
    hot_keys = find_hot_keys(parsed_df, [["id"]], spread_by="line_no")
    validated_df = salted_join(
        parsed_df, duplicate_ids_df, ["id"], hot=hot_keys
    ).withColumn("reason", coalesce("fault", when(position > col("first"), "repeat")))
    return LoadedExports(
        kept=validated_df.filter("reason IS NULL").select(
            *LABELLED_TRANSACTION_SCHEMA.names, "labelled", *_POSITION_COLUMNS
        ),
        rejected=validated_df.filter("reason IS NOT NULL").select(
            *_POSITION_COLUMNS, "reason", "line_text"
        ),
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed columns and record its first validation error, if any, in `fault`."""
    record = col("record")
    is_labelled = col("labelled")
    split_df = (
        lines_df.filter("line_no <> 1 AND line_text NOT IN ('', '\\r')")
        .withColumn("record", regexp_replace("line_text", r"\r\z", ""))
        .withColumn("fields", when(~has_unclosed_quote(record), split_record(record)))
    )
    raw_columns = {
        name: get("fields", index)
        for index, name in enumerate(LABELLED_TRANSACTION_SCHEMA.names)
    }
    typed_columns: dict[str, Column] = {
        **raw_columns,
        **{name: to_finite_double(raw_columns[name]) for name in MONEY_COLUMNS},
        "period": to_integer(raw_columns["period"]),
        LABEL: when(raw_columns[LABEL] == "0", 0).when(raw_columns[LABEL] == "1", 1),
    }
    expected_field_count = when(
        is_labelled, len(LABELLED_TRANSACTION_SCHEMA)
    ).otherwise(len(TRANSACTION_SCHEMA))
    invalid_number_flags = [
        raw_columns[name].isNotNull() & col(name).isNull() for name in MONEY_COLUMNS
    ]
    validation_error = (
        when(~array_size("fields").eqNullSafe(expected_field_count), "malformed")
        .when(col("id").isNull(), "id")
        .when(col("period").isNull(), "period")
        .when(greatest(*invalid_number_flags), "number")
        .when(is_labelled & col(LABEL).isNull(), "label")
    )
    return (
        split_df.withColumns(typed_columns)
        .withColumn("fault", validation_error)
        .drop("record", "fields")
    )
