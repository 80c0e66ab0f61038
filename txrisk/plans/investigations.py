"""Jobs that detect mule accounts and trace stolen funds through the transfer history."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.graph.flows import compute_pass_through, trace_funds
from txrisk.graph.propagation import propagate_risk
from txrisk.graph.rings import find_fraud_rings
from txrisk.plans.inputs import read_history
from txrisk.settings import DEFAULT_SETTINGS, Settings


def mule_pass_through(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how much the receiver forwarded shortly after each historical risk transfer, a money mule indicator."""
    return compute_pass_through(read_history(spark, data_dir, settings))


def fraud_rings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group victims and reused mule accounts into rings connected by confirmed fraud transactions."""
    return find_fraud_rings(read_history(spark, data_dir, settings))


def trace_stolen_funds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each fraud's funds through intermediary accounts, hop by hop, until there are no onward transfers."""
    return trace_funds(read_history(spark, data_dir, settings))


def account_risk_propagation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propagate risk from fraud receivers through the transfer graph to rank likely mules that are not yet labelled."""
    return propagate_risk(read_history(spark, data_dir, settings))
