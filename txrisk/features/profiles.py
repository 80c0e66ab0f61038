"""Aggregate transaction history into sender, receiver and pair profiles, and persist them for scoring."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial, reduce
from operator import call
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from txrisk.features import catalog
from txrisk.features.catalog import Statistic
from txrisk.operators.joins import HotKeys, hot_keys_from_counts
from txrisk.operators.quantiles import (
    exact_quantile,
    exact_quantile_by,
    quantile_sketch,
)
from txrisk.operators.segments import in_last_periods
from txrisk.parallel import map_concurrently
from txrisk.settings import Settings
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN, PAIR_KEY
from txrisk.sources.scratch import materialize
from txrisk.sources.store import Commit, Snapshot, TableStore
from txrisk.sources.tables import create_local_table


class ProfileSpec(NamedTuple):
    name: str
    keys: tuple[str, ...]
    statistics: Mapping[str, Statistic]


ORIGIN_SPEC = ProfileSpec(
    "origin_profile", (ORIGIN,), catalog.ORIGIN_PROFILE | catalog.ORIGIN_PRESENCE
)
DESTINATION_SPEC = ProfileSpec(
    "dest_profile",
    (DESTINATION,),
    catalog.DESTINATION_PROFILE | catalog.DESTINATION_PRESENCE,
)
PAIR_SPEC = ProfileSpec("pair_profile", PAIR_KEY, catalog.PAIR_PROFILE)
PROFILE_SPECS = (ORIGIN_SPEC, DESTINATION_SPEC, PAIR_SPEC)
GLOBAL_STATS_TABLE = "history_globals"


class Profiles(Protocol):
    """Interface to the historical aggregates that features use, whether computed on demand or stored."""

    @property
    def median_amount(self) -> float | None:
        """The exact median amount across all operation types."""

    @property
    def prior(self) -> float | None:
        """The fraud rate of the risk segment."""

    def table(self, spec: ProfileSpec, stat_names: Collection[str]) -> DataFrame:
        """Return a profile's key columns and the requested statistics. Keys with no in-scope rows may be absent."""

    def busiest_keys(self) -> HotKeys | None:
        """Return the hot keys among the history's risk rows, or None if that would require another scan."""


class HistoryProfiles:
    """Profiles computed on demand from prepared history. Only the requested statistics are aggregated."""

    def __init__(self, history: DataFrame, settings: Settings) -> None:
        self.history = history
        self.settings = settings

    @cached_property
    def median_amount(self) -> float | None:
        return exact_quantile(self.history, "amount", 0.5, sketch=self._amount_sketch)

    @property
    def last_period(self) -> int | None:
        return self._summary.last_period

    @property
    def prior(self) -> float | None:
        return self._summary.prior

    def globals(self) -> DataFrame:
        values = (self.median_amount, self.last_period, self.prior)
        return create_local_table(
            self.history.sparkSession,
            [values],
            "median_amount double, last_period int, prior double",
        )

    def table(
        self,
        spec: ProfileSpec,
        stat_names: Collection[str],
        edges_df: DataFrame | None = None,
    ) -> DataFrame:
        statistics = {name: spec.statistics[name] for name in stat_names}
        window_sizes = {
            catalog.LONG: self.settings.long_window,
            catalog.MID: self.settings.mid_window,
            catalog.SHORT: self.settings.short_window,
        }
        window_flags = {
            window: in_last_periods(size, self.last_period)
            for window, size in window_sizes.items()
            if any(window in statistic.scope for statistic in statistics.values())
        }
        return aggregate_profile(
            self.history.withColumns(window_flags), spec.keys, statistics, edges_df
        )

    def busiest_keys(self) -> None:
        return None

    def save(self, commit: Commit, owner: str, bucketed: bool = True) -> StoredProfiles:
        """Write all profiles and the global statistics to a commit, prefixing the table names with `owner`.

        A single aggregation by sender and receiver yields the pair profile and the degrees for the other two profiles.
        """

        def write_profile(spec: ProfileSpec) -> None:
            pairs_df = (
                edges_df.filter("is_risk").dropna(subset=PAIR_KEY).drop("is_risk")
            )
            profile_df = (
                pairs_df
                if spec is PAIR_SPEC
                else self.table(spec, spec.statistics, edges_df)
            )
            commit.replace(
                f"{owner}_{spec.name}", profile_df, spec.keys if bucketed else ()
            )

        def write_global_stats() -> None:
            settings_json = json.dumps(self.settings.feature_definition())
            metadata_cols = {
                "settings": lit(settings_json),
                "risk_rows": lit(self._summary.risk_rows),
            }
            commit.replace(
                f"{owner}_{GLOBAL_STATS_TABLE}",
                self.globals().withColumns(metadata_cols),
            )

        materialize_edges = partial(
            materialize,
            _build_distinct_edges(self.history, PAIR_SPEC.statistics),
            "links",
        )
        edges_df, _ = map_concurrently(
            commit.spark, call, [materialize_edges, lambda: self._amount_sketch]
        )
        map_concurrently(
            commit.spark,
            call,
            [
                write_global_stats,
                *(partial(write_profile, spec) for spec in PROFILE_SPECS),
            ],
        )
        return StoredProfiles(
            commit, owner, self.median_amount, self.prior, self._summary.risk_rows
        )

    def materialize(self) -> StoredProfiles:
        """Compute all profiles once and write them to the shared folder. Worthwhile when most statistics are needed."""
        with TableStore(self.history.sparkSession).commit() as commit:
            return self.save(commit, "all", bucketed=False)

    @cached_property
    def _summary(self) -> Row:
        return self._summarise()

    @cached_property
    def _amount_sketch(self) -> Row:
        """The quantile sketch of `amount`. Computing it also populates `_summary` in the same scan."""
        self._summary = self._summarise(quantile_sketch("amount", 0.5).alias("sketch"))
        return self._summary.sketch

    def _summarise(self, *extra_aggs: Column) -> Row:
        prior = avg(when(F.col("is_risk"), F.col(LABEL)))
        risk_row_count = count_if("is_risk")
        aggs = [
            F.max("period").alias("last_period"),
            prior.alias("prior"),
            risk_row_count.alias("risk_rows"),
        ]
        return self.history.agg(*aggs, *extra_aggs).first()


class StoredProfiles(NamedTuple):
    """Profiles persisted by `HistoryProfiles.save`. Reading them does not require access to the history."""

    snapshot: Snapshot
    owner: str
    median_amount: float | None
    prior: float | None
    risk_rows: int
    only_for: DataFrame | None = None

    @classmethod
    def load(cls, snapshot: Snapshot, owner: str, settings: Settings) -> StoredProfiles:
        """Load an owner's profiles. Raise if they were built with other settings, which would change their meaning."""
        global_stats = snapshot.read(f"{owner}_{GLOBAL_STATS_TABLE}").first()
        if json.loads(global_stats.settings) != settings.feature_definition():
            raise ValueError(
                f"the profiles in {snapshot.folder} were built with other settings: {global_stats.settings}"
            )
        return cls(
            snapshot,
            owner,
            global_stats.median_amount,
            global_stats.prior,
            global_stats.risk_rows,
        )

    @staticmethod
    def entries(owner: str) -> list[str]:
        return [
            f"{owner}_{name}"
            for name in (GLOBAL_STATS_TABLE, *(spec.name for spec in PROFILE_SPECS))
        ]

    def narrowed_to(self, transactions: DataFrame) -> StoredProfiles:
        """Restrict the profiles to the accounts in `transactions`, so that only the matching buckets are read."""
        return self._replace(only_for=transactions)

    def table(self, spec: ProfileSpec, stat_names: Collection[str]) -> DataFrame:
        table_name = f"{self.owner}_{spec.name}"
        if self.only_for is None:
            return self.snapshot.read(table_name).select(*spec.keys, *stat_names)
        # Look up both accounts in the sender profile, since features also use the receiver's outgoing activity.
        keys = (
            [explode(array(*PAIR_KEY)).alias(ORIGIN)]
            if spec is ORIGIN_SPEC
            else spec.keys
        )
        return self.snapshot.read_matching(
            table_name, self.only_for.select(*keys)
        ).select(*spec.keys, *stat_names)

    def busiest_keys(self) -> HotKeys:
        count_cols = zip(
            PROFILE_SPECS, ("orig_op03_n", "dest_op03_n", "pair_n"), strict=True
        )
        return hot_keys_from_counts(
            [(self.table(spec, [col]), spec.keys, col) for spec, col in count_cols],
            self.risk_rows,
        )


def aggregate_profile(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Mapping[str, Statistic],
    edges_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row of statistics for each non-null key with at least one row in any statistic's scope.

    Counts and moments for all scopes share one aggregation with a map-side combine, so a hot key shuffles only one
    row per task. Degrees are counted from `edges_df`, which has one row per sender-receiver pair. Quartiles need a
    separate shuffle of narrow rows, and use the counts computed with the moments to identify large groups.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    in_scope_df = df.filter(keys_not_null).filter(_any_scope_predicate(statistics))
    degrees = {
        name: statistic
        for name, statistic in statistics.items()
        if statistic.kind == "degree"
    }
    quartiles = {
        name: statistic
        for name, statistic in statistics.items()
        if statistic.kind == "q75"
    }
    moments = {
        name: statistic
        for name, statistic in statistics.items()
        if name not in degrees | quartiles
    }
    moments |= {
        f"{name}_size": statistic._replace(kind="n")
        for name, statistic in quartiles.items()
    }

    agg_dfs = [_aggregate_statistics(in_scope_df, keys, moments)] if moments else []
    if quartiles:
        moments_df = materialize(agg_dfs[0], "moments")
        agg_dfs = [
            moments_df,
            _compute_upper_quartiles(
                df.filter(keys_not_null), keys, quartiles, moments_df
            ),
        ]
    if degrees:
        agg_dfs.append(
            _aggregate_statistics(
                (
                    _build_distinct_edges(in_scope_df, {})
                    if edges_df is None
                    else edges_df.filter(keys_not_null)
                ),
                keys,
                degrees,
            )
        )
    return reduce(
        lambda left, right: left.join(right, list(keys), "left"), agg_dfs
    ).select(*keys, *statistics)


def get_account_roles(history: DataFrame) -> DataFrame:
    """Flag each account in prepared history as a sender and/or receiver, overall and outside the risk segment."""
    endpoints = array(
        struct(F.col(ORIGIN).alias("account"), lit(True).alias("sends")),
        struct(F.col(DESTINATION).alias("account"), lit(False).alias("sends")),
    )
    is_sender = F.col("sends")
    is_clean = ~F.col("is_risk")
    return (
        history.select("is_risk", inline(endpoints))
        .filter(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            bool_or(is_sender).alias("is_origin"),
            bool_or(~is_sender).alias("is_dest"),
            bool_or(is_sender & is_clean).alias("is_clean_origin"),
            bool_or(~is_sender & is_clean).alias("is_clean_dest"),
        )
    )


def _build_distinct_edges(
    df: DataFrame, statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Aggregate by sender and receiver, keeping null keys. `is_risk` is true if any of a pair's rows is a risk row."""
    return _aggregate_statistics(
        df,
        PAIR_KEY,
        {
            **statistics,
            "is_risk": Statistic("any", catalog.ALL_SCOPE, catalog.RISK_SCOPE),
        },
    )


def _any_scope_predicate(statistics: Mapping[str, Statistic]) -> str:
    return " OR ".join(
        f"({scope})"
        for scope in dict.fromkeys(statistic.scope for statistic in statistics.values())
    )


def _aggregate_statistics(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, Statistic]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[
            F.expr(f"{_statistic_expr(stat)} AS {name}")
            for name, stat in statistics.items()
        ]
    )


def _statistic_expr(statistic: Statistic) -> str:
    kind, scope, column = statistic

    def filtered_agg(function: str, expr: str = column) -> str:
        return f"{function}({expr}) FILTER (WHERE {scope})"

    # Use an exact mean and standard deviation for constant values, such as a standing order. Otherwise a z-score
    # would amplify floating-point error by dividing it by a near-zero standard deviation.
    is_constant = f"{filtered_agg('min')} = {filtered_agg('max')}"
    return {
        "n": filtered_agg("count"),
        "mean": f"IF({is_constant}, {filtered_agg('max')}, {filtered_agg('avg')})",
        "std": f"IF(NOT {is_constant}, {filtered_agg('stddev_samp')}, 0)",
        "sum": f"coalesce({filtered_agg('sum')}, 0)",
        "sumsq": f"coalesce({filtered_agg('sum', f'{column} * {column}')}, 0)",
        "max": filtered_agg("max"),
        "span": f"{filtered_agg('max')} - {filtered_agg('min')}",
        "any": filtered_agg("bool_or"),
        "degree": filtered_agg("count"),
        "distinct": f"bigint(size({filtered_agg('collect_set')}))",
    }[kind]


def _compute_upper_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Mapping[str, Statistic],
    counts_df: DataFrame,
) -> DataFrame:
    """Compute exact upper quartiles for all scopes in one pass, tagging each value with its statistic's index."""
    value_exprs = ", ".join(
        f"IF({scope}, {column}, NULL)" for _, scope, column in statistics.values()
    )
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({value_exprs})) AS (statistic, value)"
    )
    count_cols = ", ".join(f"{name}_size" for name in statistics)
    group_sizes_df = counts_df.selectExpr(
        *keys, f"posexplode(array({count_cols})) AS (statistic, count)"
    )
    quartiles_df = exact_quantile_by(
        exploded_df,
        [*keys, "statistic"],
        "value",
        0.75,
        "quartile",
        sizes=group_sizes_df,
    )
    return quartiles_df.groupBy(*keys).agg(
        *[
            F.expr(f"max(quartile) FILTER (WHERE statistic = {index}) AS {name}")
            for index, name in enumerate(statistics)
        ]
    )
