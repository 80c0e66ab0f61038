"""Helpers that load job inputs and prepare them for the operators."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.models.scorer import ENSEMBLE, MODEL, Scorer, single_learner
from txrisk.operators.segments import prepare_transactions
from txrisk.operators.versions import MERGED_HISTORY
from txrisk.settings import Settings, SourceConfig
from txrisk.sources import files
from txrisk.sources.schemas import INPUT_SCHEMAS
from txrisk.sources.store import TableStore
from txrisk.sources.tables import read_csv, read_parquet, read_table


def read_transactions(
    spark: SparkSession, data_dir: str, name: str, source: SourceConfig
) -> DataFrame:
    """Read a transaction table with the standard column names from `source.location`, or from `data_dir` if unset.

    Either path may be the output directory of an ingestion or merge job, whose tables already use the standard names.
    """
    path = source.location or data_dir
    schema = INPUT_SCHEMAS[name]
    snapshot = (
        TableStore(spark, path).snapshot()
        if files.is_directory(spark, str(path))
        else ()
    )
    table_name = (
        MERGED_HISTORY if name == "tx_history" and MERGED_HISTORY in snapshot else name
    )
    if table_name in snapshot:
        return snapshot.read(table_name).select(schema.names)
    if source.location:
        reader = (
            read_csv if source.location.rstrip("/").endswith(".csv") else read_parquet
        )
        return reader(spark, source.location, schema, source.columns)
    return read_table(spark, data_dir, name, source.columns)


def read_history(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read and prepare the historical transactions. A merged history may contain rows that are not yet labelled."""
    return prepare_transactions(
        read_transactions(spark, data_dir, "tx_history", settings.history), settings
    )


def read_scoring(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read and prepare the new transactions to be scored."""
    return prepare_transactions(
        read_transactions(spark, data_dir, "tx_scoring", settings.scoring), settings
    )


def get_or_fit_serving_model(
    spark: SparkSession, data_dir: str, store: TableStore, settings: Settings
) -> str:
    """Return the name of the stored scorer to serve. If the single model is needed but missing, fit it on history."""
    if settings.serve_ensemble:
        return ENSEMBLE
    if MODEL not in store:
        history = read_history(spark, data_dir, settings)
        with store.commit() as commit:
            Scorer.fit(
                history, single_learner(settings.boosting), commit, MODEL, settings
            )
    return MODEL
