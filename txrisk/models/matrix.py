"""The model matrix of a run, materialized once and shared by every fit and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.features.layout import MODEL_INPUTS, assemble_features
from txrisk.models.boosting import TrainingSet
from txrisk.models.trees import with_vectors
from txrisk.operators.segments import FIT
from txrisk.sources.schemas import LABEL
from txrisk.sources.scratch import materialize


class ModelMatrix:
    """Feature rows with an `id`, a `role` and a label, materialized to shared storage in single precision.

    Columns or individual inputs listed in `keep` are passed through unchanged. `partition_by_role` requires a sort on
    write, which is only worthwhile if partition pruning lets a read skip many rows.
    """

    def __init__(
        self,
        features_df: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        keep: Sequence[str] = (),
        partition_by_role: bool = True,
    ) -> None:
        self.inputs = tuple(inputs)
        assembled_df = assemble_features(
            features_df, inputs, list(dict.fromkeys(["id", "role", LABEL, *keep]))
        )
        self._rows = materialize(
            assembled_df.drop("missing"),
            "matrix",
            ["role"] if partition_by_role else [],
        )

    def rows(self, *roles: str) -> DataFrame:
        """Return the rows matching any of `roles`, with the model inputs in the `features` vector column."""
        return with_vectors(
            self._rows.filter(col("role").isin(*roles)), len(self.inputs)
        )

    def training_set(self, description: str) -> TrainingSet:
        """Build a training set from the `FIT` rows. `description` identifies it in validation errors."""
        return TrainingSet(self.rows(FIT), self.inputs, description)
