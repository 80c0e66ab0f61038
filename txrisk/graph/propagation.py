"""Propagate risk from fraud recipients to the accounts they pay."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from txrisk.functions.formulas import double_literal
from txrisk.operators.joins import find_hot_keys, salted_join
from txrisk.session import get_shuffle_partitions
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN
from txrisk.sources.scratch import materialize, staging

# Target shard size. Senders with more outgoing edges are split across multiple shards to limit skew.
EDGES_PER_SHARD = 10_000


def propagate_risk(
    history: DataFrame,
    num_iterations: int = 10,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Run personalised PageRank over the distinct sender-to-receiver edges of the risk segment.

    An account's `seed_risk` is its share of all frauds received. In each iteration, an account distributes a `damping`
    fraction of its risk evenly among its payees. The remainder, and all risk held by dangling nodes (accounts with no
    payees), is redistributed to the seed accounts.

    The edges are partitioned and cached once, so each iteration shuffles only one value per account and shard.
    """
    distinct_edges = materialize(
        history.filter(col("is_risk") & (col(ORIGIN) != col(DESTINATION)))
        .groupBy(col(ORIGIN).alias("account"), col(DESTINATION).alias("payee"))
        .agg(F.sum(LABEL).alias("frauds")),
        "edges",
    )
    total_frauds = distinct_edges.agg(F.sum("frauds")).first()[0] or 1
    accounts = materialize(
        distinct_edges.selectExpr(
            "stack(2, account, 1, 0L, payee, 0, frauds) AS (account, payees, frauds)"
        )
        .groupBy("account")
        .agg(
            F.sum("payees").alias("payees"),
            (F.sum("frauds") / total_frauds).alias("seed_risk"),
        ),
        "accounts",
    )
    num_shards_sql = f"ceil(payees / {edges_per_shard})"
    sharded_edges = (
        salted_join(
            distinct_edges,
            accounts,
            ["account"],
            hot=find_hot_keys(distinct_edges, [["account"]], spread_by="payee"),
        )
        .selectExpr(
            "account", f"pmod(xxhash64(payee), {num_shards_sql}) AS shard", "payee"
        )
        .repartition(get_shuffle_partitions(history.sparkSession), "account", "shard")
        .sortWithinPartitions("account", "shard")
        .persist()
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        risk_per_payee = state.filter("payees > 0 AND risk > 0").selectExpr(
            "account",
            f"explode(sequence(0, {num_shards_sql} - 1)) AS shard",
            "risk / payees AS handed",
        )
        contributions = sharded_edges.join(
            risk_per_payee, ["account", "shard"]
        ).selectExpr("payee AS account", "handed")
        dangling_risk = (
            state.filter("payees = 0").selectExpr("coalesce(sum(risk), 0)").scalar()
        )
        risk_sql = f"{double_literal(1 - damping)} * seed_risk + {double_literal(damping)} * (handed + stranded * seed_risk)"
        return (
            accounts.unionByName(contributions, allowMissingColumns=True)
            .groupBy("account")
            .agg(
                *[
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in ("payees", "seed_risk", "handed")
                ]
            )
            .withColumn("stranded", dangling_risk)
            .selectExpr("account", "payees", "seed_risk", f"{risk_sql} AS risk")
        )

    try:
        with ExitStack() as staging_stack:
            state = accounts.withColumn("risk", col("seed_risk"))
            for _ in range(num_iterations):
                # Delete the previous iteration's staged state as soon as the next one is written.
                with staging_stack.pop_all():
                    state = staging_stack.enter_context(staging(history.sparkSession))(
                        run_iteration(state)
                    )
            return materialize(state.select("account", "seed_risk", "risk"), "risk")
    finally:
        sharded_edges.unpersist()
