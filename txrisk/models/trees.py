"""Scoring and persistence for a fitted gradient-boosted tree model, optionally truncated to its first trees."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, posexplode, zip_with

from txrisk.session import get_shuffle_partitions
from txrisk.sources import files
from txrisk.sources.scratch import scratch_folder

# MLlib output column holding a row's leaf index in each tree. Leaves are numbered left to right.
LEAVES_COLUMN = "leaves"

# A root-to-leaf decision path: one (feature index, change in expected log-odds) pair per split.
Path = tuple[tuple[int, float], ...]

_FLOAT_LIMIT = "3.4e38F"


def with_vectors(matrix_df: DataFrame, num_features: int) -> DataFrame:
    """Convert the `features` array of a model matrix to an MLlib vector, for both training and scoring.

    Squaring an extreme amount overflows single precision. MLlib rejects infinities, so they are clamped to the finite
    range, which preserves ordering. Only those rows go through `transform`, because Spark has no codegen for it, or
    for the expressions of an array that nothing else reads.
    """
    in_range_sql = f"array_min(features) >= -{_FLOAT_LIMIT} AND array_max(features) <= {_FLOAT_LIMIT}"
    clamped_sql = f"transform(features, value -> least(greatest(value, -{_FLOAT_LIMIT}), {_FLOAT_LIMIT}))"
    finite_features = expr(f"IF({in_range_sql}, features, {clamped_sql})")
    return matrix_df.withColumn(
        "features", array_to_vector(finite_features)
    ).withMetadata("features", {"ml_attr": {"num_attrs": num_features}})


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted MLlib model, its input feature order, and the number of leading `trees` that are active."""

    spark: SparkSession
    inputs: tuple[str, ...]
    fitted: GBTClassificationModel
    trees: int

    def first(self, num_trees: int) -> BoostedTrees:
        """Return the model truncated to its first `num_trees` trees, reusing cached nodes if available."""
        truncated = replace(self, trees=min(num_trees, self.trees))
        if "_nodes" in vars(self):
            vars(truncated)["_nodes"] = [
                node for node in self._nodes if node.tree < truncated.trees
            ]
        return truncated

    def score(
        self, df: DataFrame, output_column: str, with_leaves: bool = False
    ) -> DataFrame:
        """Add the fraud probability predicted from the `features` vector, and optionally `LEAVES_COLUMN`."""
        passthrough_columns = (
            [*df.columns, LEAVES_COLUMN] if with_leaves else df.columns
        )
        if self.trees == self.fitted.getNumTrees:
            return self.fitted.transform(df).select(
                *passthrough_columns,
                vector_to_array("probability")[1].alias(output_column),
            )
        margin_sql = "aggregate(moves, 0D, (margin, move) -> margin + move)"
        return self._with_moves(df).selectExpr(
            *passthrough_columns, f"1 / (1 + exp(-{margin_sql})) AS {output_column}"
        )

    def staged_margins(
        self, df: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        """Return each row's fraud log-odds (`margin`) after each number of `trees`. Requires a unique `id` column.

        Rows are repartitioned by id before the explode, so the running sum needs no further shuffle.
        """
        contributions_df = self._with_moves(
            df.repartition(get_shuffle_partitions(self.spark), "id")
        )
        running_window = (
            Window.partitionBy("id")
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return contributions_df.select(
            "id", *passthrough_columns, posexplode("moves")
        ).select(
            *passthrough_columns,
            (col("pos") + 1).alias("trees"),
            F.sum("col").over(running_window).alias("margin"),
        )

    def leaf_moves(self) -> list[list[float]]:
        """Return the log-odds contribution of each leaf in each active tree. Log-odds are twice MLlib's margin."""
        weights = self.fitted.treeWeights
        return [
            [
                2 * weights[tree_id] * node.prediction
                for node in nodes
                if node.feature < 0
            ]
            for tree_id, nodes in groupby(self._nodes, key=lambda node: node.tree)
        ]

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each input feature."""
        counts = Counter(node.feature for node in self._nodes)
        return {
            name: counts[feature_index]
            for feature_index, name in enumerate(self.inputs)
        }

    @property
    def base_margin(self) -> float:
        """The expected log-odds before any split. Expectations are over each tree's weighted training rows."""
        weights = self.fitted.treeWeights
        return sum(
            2 * weights[node.tree] * node.prediction
            for node in self._nodes
            if node.id == 0
        )

    def paths(self) -> list[list[Path]]:
        """Return the decision path to each leaf, left to right, for each active tree."""
        weights = self.fitted.treeWeights
        paths_by_tree = []
        for tree_id, tree_nodes in groupby(self._nodes, key=lambda node: node.tree):
            nodes, path_by_node = list(tree_nodes), {0: ()}
            for node in (node for node in nodes if node.feature >= 0):
                for child_id in node.children:
                    margin_delta = (
                        2
                        * weights[tree_id]
                        * (nodes[child_id].prediction - node.prediction)
                    )
                    path_by_node[child_id] = (
                        *path_by_node[node.id],
                        (node.feature, margin_delta),
                    )
            paths_by_tree.append(
                [path_by_node[node.id] for node in nodes if node.feature < 0]
            )
        return paths_by_tree

    def save(self, folder: str) -> None:
        """Save the model in MLlib's native format, with the input names and active tree count as JSON metadata."""
        self.fitted.save(f"{folder}/trees")
        files.create_text(
            self.spark,
            f"{folder}/model.json",
            json.dumps({"inputs": self.inputs, "trees": self.trees}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(
            spark,
            tuple(metadata["inputs"]),
            GBTClassificationModel.load(f"{folder}/trees"),
            metadata["trees"],
        )

    def _with_moves(self, df: DataFrame) -> DataFrame:
        """Add `moves`, an array of each active tree's contribution to the row's log-odds."""
        leaf_values = from_json(
            lit(json.dumps(self.leaf_moves())), "array<array<double>>"
        )
        contributions = zip_with(
            leaf_values,
            vector_to_array(LEAVES_COLUMN),
            lambda values, leaf: get(values, leaf.cast("int")),
        )
        return (
            self._in_use()
            .transform(df)
            .select(*df.columns, LEAVES_COLUMN, contributions.alias("moves"))
        )

    def _in_use(self) -> GBTClassificationModel:
        """Build an MLlib model with only the active trees, so the rest are not sent to tasks or evaluated."""
        java_model_class = (
            self.spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        full_model = self.fitted._java_obj
        truncated_model = java_model_class(
            full_model.uid(),
            full_model.trees()[: self.trees],
            full_model.treeWeights()[: self.trees],
        )
        return GBTClassificationModel(truncated_model).setLeafCol(LEAVES_COLUMN)

    @cached_property
    def _nodes(self) -> list[Row]:
        """The nodes of the active trees in preorder; a leaf's `feature` is -1. Only a saved model exposes them."""
        with scratch_folder(self.spark, "nodes") as folder:
            self.fitted.save(f"{folder}/model")
            nodes_df = self.spark.read.parquet(f"{folder}/model/data").filter(
                col("treeID") < self.trees
            )
            field_exprs = (
                "treeID AS tree",
                "nodeData.id",
                "nodeData.prediction",
                "nodeData.split.featureIndex AS feature",
            )
            children_expr = "array(nodeData.leftChild, nodeData.rightChild) AS children"
            return sorted(nodes_df.selectExpr(*field_exprs, children_expr).collect())
