"""Risk segment filters, velocity windows and time-based folds for transaction tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from txrisk.settings import Settings
from txrisk.sources.schemas import LABEL, MONEY_COLUMNS

# Row roles: the three splits of a backtest fold, plus the new rows scored in a final run.
FIT = "fit"
STOP = "stop"
VALIDATION = "validation"
SCORE = "score"


def prepare_transactions(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Replace NaN with null in the money columns and add a non-null `is_risk` column, as all operators expect.

    Spark sorts NaN above every number and propagates it through sums, so it must be removed before any computation.
    """
    money_exprs = {name: expr(f"nanvl({name}, NULL)") for name in MONEY_COLUMNS}
    return transactions.withColumns(
        {**money_exprs, "is_risk": col("operation").eqNullSafe(settings.risk_operation)}
    )


def filter_labelled_risk(history: DataFrame) -> DataFrame:
    """Return the labelled risk rows used for training and evaluation. Unlabelled rows only contribute to profiles."""
    return history.filter(col("is_risk") & col(LABEL).isNotNull())


def in_last_periods(width: int, last_period: int | None) -> Column:
    """Return a predicate for rows in the window of `width` periods ending at `last_period`."""
    return lit(False) if last_period is None else col("period") > last_period - width


def recent_window(last_period: int | None, settings: Settings) -> Column:
    """Return the width of the narrowest velocity window containing the row, or null if there is none."""
    widths = (settings.short_window, settings.mid_window, settings.long_window)
    return coalesce(
        *[when(in_last_periods(width, last_period), width) for width in widths]
    )


def has_fold_role(roles: Sequence[str], cut: int, settings: Settings) -> Column:
    """Return a predicate for rows with any of `roles` in the fold at `cut`, using period ranges to allow pushdown."""
    period = col("period")
    stop_start = cut - settings.stop_periods
    role_filters = {
        FIT: period < stop_start,
        STOP: (period >= stop_start) & (period < cut),
        VALIDATION: period >= cut,
    }
    predicate = lit(False)
    for role in roles:
        predicate |= role_filters[role]
    return predicate


def fold_role(cut: Column | int, settings: Settings) -> Column:
    """Return the row's role in a fold. In chronological order, the roles are fit, early stopping and validation."""
    period = col("period")
    return (
        when(period >= cut, VALIDATION)
        .when(period >= cut - settings.stop_periods, STOP)
        .otherwise(FIT)
    )


def assign_folds(
    history: DataFrame,
    settings: Settings,
    roles: Sequence[str] = (FIT, STOP, VALIDATION),
) -> DataFrame:
    """Explode each labelled history row into one row per fold where it has one of `roles`, adding `cut` and `role`."""
    in_any_fold = lit(False)
    for cut in settings.cuts:
        in_any_fold |= has_fold_role(roles, cut, settings)
    labelled = history.filter(in_any_fold & col(LABEL).isNotNull())
    exploded = labelled.withColumn("cut", explode(lit(list(settings.cuts))))
    return exploded.withColumn("role", fold_role(col("cut"), settings)).filter(
        col("role").isin(*roles)
    )
