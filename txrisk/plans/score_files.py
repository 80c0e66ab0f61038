"""Jobs that validate, audit and publish candidate score files from any source."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.evaluation import audits, checks
from txrisk.operators.publishing import (
    publish,
    publish_from_table,
    read_candidate_files,
    read_published,
)
from txrisk.plans.inputs import read_scoring
from txrisk.settings import DEFAULT_SETTINGS, Settings
from txrisk.sources.store import TableStore
from txrisk.sources.tables import read_table


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's violations of the row count, unique id, score range and id set checks."""
    return checks.count_violations(
        _read_score_files(spark, data_dir),
        read_table(spark, data_dir, "score_template"),
    )


def id_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's missing and unknown ids relative to the template."""
    return checks.id_differences(
        _read_score_files(spark, data_dir),
        read_table(spark, data_dir, "score_template"),
    )


def publish_checked_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the last file in name order that passes every check, and record the other files' failed checks.

    Candidates are read from the CSV files in the `candidates` directory, falling back to the `score_files` table.
    Returns the published output, read back from storage. If no file passes, this is the previously published output.
    """
    template = read_table(spark, data_dir, "score_template")
    with TableStore(spark, out_dir).commit() as commit:
        if csv_files := read_candidate_files(spark, f"{data_dir}/candidates"):
            publish(commit, csv_files, template)
        else:
            publish_from_table(commit, _read_score_files(spark, data_dir), template)
    return read_published(commit)


def score_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each file's risk-segment scores: mean, maximum and share above 0.5."""
    return audits.risk_score_summary(
        _read_score_files(spark, data_dir), read_scoring(spark, data_dir, settings)
    )


def scored_operation_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each file's positive scores per operation, to detect scores assigned to the wrong rows."""
    return audits.scored_operations(
        _read_score_files(spark, data_dir), read_scoring(spark, data_dir, settings)
    )


def score_preview(spark: SparkSession, data_dir: str, *, rows: int = 6) -> DataFrame:
    """Return the first rows of each file, ordered by id."""
    return audits.first_rows(_read_score_files(spark, data_dir), rows)


def review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    alerts: int = 20,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the highest-scoring transactions per file and period for investigators to review."""
    return audits.top_alerts(
        _read_score_files(spark, data_dir),
        read_scoring(spark, data_dir, settings),
        alerts,
    )


def _read_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_files")
