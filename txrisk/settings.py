"""Pipeline configuration and default values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from txrisk.sources.schemas import LABELLED_TRANSACTION_SCHEMA


@dataclass(frozen=True)
class Boosting:
    """Training, early stopping and ensembling hyperparameters for the two gradient-boosted tree learners."""

    learning_rate: float = 0.03
    row_fraction: float = 0.8
    feature_fraction: float = 0.8

    # Learner A is constrained by leaf count and leaf size, learner B by tree depth and minimum child weight.
    max_leaves: int = 63
    min_leaf_rows: int = 30
    max_depth: int = 6
    min_child_weight: float = 30.0

    # Parameters for a single fit without early stopping.
    trees: int = 50
    seed: int = 42

    # Early stopping ends training after `patience` trees without improvement, or at `max_trees`.
    patience: int = 100
    max_trees: int = 3000

    # The final fit trains on more data than any fold, so it uses `budget_factor` times the folds' median tree count.
    budget_factor: float = 1.3
    min_budget: int = 50
    seeds_a: tuple[int, ...] = (42, 123, 777)
    seeds_b: tuple[int, ...] = (42, 99)

    def __post_init__(self) -> None:
        if min(self.trees, self.patience, self.max_trees, self.min_budget) < 1:
            raise ValueError(
                "trees, patience, max_trees and min_budget must be at least 1"
            )
        if not (self.seeds_a and self.seeds_b):
            raise ValueError("each learner needs at least one ensemble seed")


@dataclass(frozen=True)
class SourceConfig:
    """Location and column mapping for a transaction table that does not follow the standard input layout."""

    # Path to Parquet data, a .csv file with a header row, or the output directory of an ingestion or merge job.
    location: str | None = None

    # Maps each column role (its canonical name) to the column name in the source table.
    columns: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if unknown_roles := sorted(
            set(self.columns) - set(LABELLED_TRANSACTION_SCHEMA.names)
        ):
            raise ValueError(
                f"{unknown_roles} are no column roles; the roles are {LABELLED_TRANSACTION_SCHEMA.names}"
            )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for feature engineering, training, evaluation and scoring."""

    # Only this operation is modelled; all other rows are treated as non-fraudulent and score 0.
    risk_operation: str = "op_03"

    # Velocity window sizes, in periods.
    long_window: int = 20
    mid_window: int = 10
    short_window: int = 5

    # Weight of the prior, in transactions, when smoothing a destination's fraud rate toward the global rate.
    smoothing: float = 10.0

    # Each backtest fold validates from its cutoff onward and uses the periods just before it for early stopping.
    cuts: tuple[int, ...] = (75, 85, 95)
    stop_periods: int = 15

    # Candidate blend weights for learner A, in percent.
    blend_grid: tuple[int, ...] = (0, 10, 20, 30, 40, 50)

    # Minimum mean average precision across folds required to publish new scores.
    gate_threshold: float = 0.361

    # Whether scoring with a saved model uses the last published ensemble instead of a single learner A.
    serve_ensemble: bool = False

    # Maximum bytes of feed data read per micro-batch.
    stream_batch_bytes: int = 8 * 1024**3

    history: SourceConfig = SourceConfig()
    scoring: SourceConfig = SourceConfig()
    boosting: Boosting = Boosting()

    def __post_init__(self) -> None:
        if not 0 < self.short_window < self.mid_window < self.long_window:
            raise ValueError(
                "windows must satisfy 0 < short_window < mid_window < long_window"
            )
        if not self.cuts or len(set(self.cuts)) < len(self.cuts):
            raise ValueError("cuts must hold one or more different periods")
        if not self.blend_grid or not all(
            0 <= weight <= 100 for weight in self.blend_grid
        ):
            raise ValueError("blend_grid must hold one or more percentages")
        if self.smoothing <= 0:
            raise ValueError("smoothing must be positive")

    def feature_definition(self) -> dict[str, Any]:
        """Return the settings that determine how features are computed."""
        names = (
            "risk_operation",
            "long_window",
            "mid_window",
            "short_window",
            "smoothing",
        )
        return {name: getattr(self, name) for name in names}

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Missing keys use their defaults; unknown keys raise an error."""
        boosting = Boosting(**_lists_to_tuples(values.get("boosting", {})))
        sources = {
            name: SourceConfig(**values.get(name, {}))
            for name in ("history", "scoring")
        }
        return cls(**_lists_to_tuples({**values, **sources, "boosting": boosting}))


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }


DEFAULT_SETTINGS = Settings()
