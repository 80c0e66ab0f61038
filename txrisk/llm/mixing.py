"""Mix sources to target weights when a document may belong to several sources.

Document sizes are aggregated by membership pattern, the set of sources that a document belongs to. A minimum-cost flow
then allocates each pattern's tokens to the quotas of its sources. The cost is convex in the number of passes over a
pattern, so no text is repeated while a less used one could fill the quota instead. Finally, each pattern's documents
are shuffled with a seed, and each source is assigned a contiguous offset range in that order.
"""

import heapq
from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    transform,
    xxhash64,
)

from txrisk.llm.rows import compute_row_offsets, pack_row, unpack_row
from txrisk.sources.tables import create_local_table

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of linear segments per pass over a pattern in the piecewise approximation of the quadratic repetition cost.
STEPS_PER_PASS = 8

_PLAN_SCHEMA = (
    "pattern array<string>, total long, "
    "quotas array<struct<source: string, source_size: long, target: double, low: long, high: long>>"
)


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float] | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    max_patterns: int = 200_000,
) -> DataFrame:
    """Return the input rows with their `size`, their number of `copies` in the mix, and `uses`.

    `uses` has an entry (source, source_size, target, copies) for each of the document's `sources`, an array of names.
    `weights` is a mapping by source, or a sequence assigned round-robin to the sources in code point order, nulls last.
    The targets sum to `share` of the total size. Documents are sampled whole and at most `max_repeats` times, so a
    source deviates from its flow allocation by at most one document for each of its patterns.

    Only one total per pattern is collected for the flow solver; more than `max_patterns` patterns raise a ValueError.

    A null name is treated as a separate source. A document with no sources gets no copies, and a null size counts as 0.
    Null ids and duplicate rows are treated as ordinary documents; rows with the same id are ordered by ascending size.
    Empty input gives an empty result. Output columns overwrite input columns of the same name.
    """
    if max_repeats < 1 or share < 0:
        raise ValueError(
            "max_repeats must be at least 1 and share must not be negative"
        )
    row_key = coalesce(col(id_column).cast("string"), to_json(struct("*")))
    membership_df = docs.select(
        pack_row(),
        array_sort(
            array_distinct(coalesce(sources.cast("array<string>"), array()))
        ).alias("pattern"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), row_key).alias("draw"),
    )
    offsets = compute_row_offsets(membership_df, "pattern", col("size"), ties=["size"])
    supply = {
        tuple(pattern): total
        for pattern, total in offsets.totals.orderBy("pattern").take(max_patterns + 1)
    }
    if len(supply) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} membership patterns; raise max_patterns"
        )

    plan_df = create_local_table(
        docs.sparkSession,
        _compute_quota_ranges(supply, weights, share, max_repeats),
        _PLAN_SCHEMA,
    )
    usage_df = offsets.rows.join(broadcast(plan_df), "pattern").withColumn(
        "uses", transform("quotas", _is_within_quota)
    )
    copies = aggregate("uses", lit(0), lambda acc, usage: acc + usage["copies"])
    return unpack_row(usage_df.withColumn("copies", copies), "size", "copies", "uses")


def mix_documents(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float] | Sequence[float],
    id_column: str = "doc_id",
    **options: float,
) -> DataFrame:
    """Return each input row, unchanged, once for every copy that `plan_mix` assigns to it."""
    wrapped_df = docs.select(
        struct("*").alias("document"),
        col(id_column).alias("doc_id"),
        sources.alias("sources"),
        size.alias("size"),
    )
    plan_df = plan_mix(wrapped_df, col("sources"), col("size"), weights, **options)
    return plan_df.select(inline(array_repeat("document", col("copies"))))


def compute_capped_targets(
    limits: Mapping[Source, int], weights: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, capping each source at its limit and redistributing the excess by weight."""
    targets = dict.fromkeys(limits, 0.0)
    uncapped = deque(
        sorted(
            (s for s in limits if weights.get(s, 0) > 0),
            key=lambda s: limits[s] / weights[s],
        )
    )
    uncapped_weight = sum(weights[source] for source in uncapped)
    while (
        uncapped
        and limits[uncapped[0]] * uncapped_weight < budget * weights[uncapped[0]]
    ):
        source = uncapped.popleft()
        targets[source] = float(limits[source])
        budget, uncapped_weight = (
            budget - limits[source],
            uncapped_weight - weights[source],
        )
    return targets | {
        source: budget * weights[source] / uncapped_weight for source in uncapped
    }


def solve_min_cost_flow(
    supply: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[SourcePattern]]:
    """Return the maximum flow of tokens from patterns to quotas that minimises the sum of tokens times passes squared.

    Uses the successive shortest path algorithm. Only the arcs into the patterns have a cost, which rises with each
    step, so the shortest path starts at the least used pattern from which an unfilled quota is still reachable.
    """
    flow: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
    demand, allocated = dict(quotas), Counter()
    patterns = list(supply)
    cost_heap = [(1, pattern_index) for pattern_index in range(len(patterns))]
    while cost_heap:
        step, pattern_index = heapq.heappop(cost_heap)
        pattern = patterns[pattern_index]
        step_end = supply[pattern] * step // STEPS_PER_PASS
        while allocated[pattern] < step_end and (
            path := _find_augmenting_path(pattern, flow, demand)
        ):
            reverse_arcs = [
                (next_pattern, source)
                for (_, source), (next_pattern, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                step_end - allocated[pattern],
                demand[path[-1][1]],
                *(flow[s][p] for p, s in reverse_arcs),
            )
            for supplier, source in path:
                flow[source][supplier] += bottleneck
            for supplier, source in reverse_arcs:
                flow[source][supplier] -= bottleneck
            allocated[pattern] += bottleneck
            demand[path[-1][1]] -= bottleneck
        if allocated[pattern] == step_end and step < max_repeats * STEPS_PER_PASS:
            heapq.heappush(cost_heap, (step + 1, pattern_index))
    return flow


def _find_augmenting_path(
    start: SourcePattern,
    flow: Mapping[Source, Counter[SourcePattern]],
    demand: Mapping[Source, int],
) -> list[tuple[SourcePattern, Source]]:
    """Find a path of (pattern, source) arcs to an unfilled quota by breadth-first search, or return an empty list.

    Each pattern after the first has its flow rerouted away from the previous arc's source.
    """
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if demand[source] > 0:
                return [*path, (pattern, source)]
        for source in (source for source in pattern if source not in seen_sources):
            seen_sources.add(source)
            suppliers = [
                supplier
                for supplier, tokens in flow[source].items()
                if tokens and supplier not in seen_patterns
            ]
            seen_patterns.update(suppliers)
            queue.extend(
                (supplier, [*path, (pattern, source)]) for supplier in suppliers
            )
    return []


def _compute_quota_ranges(
    supply: Mapping[SourcePattern, int],
    weights: Mapping[Source, float] | Sequence[float],
    share: float,
    max_repeats: int,
) -> list[tuple]:
    """For each pattern, compute every source's offset range [`low`, `high`) in the repeated sequence of documents."""
    source_sizes: Counter[Source] = Counter()
    for pattern, total in supply.items():
        source_sizes.update(dict.fromkeys(pattern, total))
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(
                sorted(source_sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    limits = {source: max_repeats * total for source, total in source_sizes.items()}
    targets = compute_capped_targets(limits, weights, share * sum(supply.values()))
    flow = solve_min_cost_flow(
        supply,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    plan_rows = []
    for pattern, total in supply.items():
        quotas, low = [], 0
        for source in pattern:
            high = low + flow[source][pattern]
            quotas.append((source, source_sizes[source], targets[source], low, high))
            low = high
        plan_rows.append((pattern, total, quotas))
    return plan_rows


def _is_within_quota(quota: Column) -> Column:
    """Replace the quota's range with `copies`: the number of passes in which the document's midpoint is in range."""

    def count_passes_before(offset: Column) -> Column:
        twice_distance = 2 * (offset - col("start")) - col("size")
        twice_total = 2 * greatest("total", lit(1))
        return greatest(
            call_function("div", twice_distance + twice_total - 1, twice_total), lit(0)
        )

    copies = count_passes_before(quota["high"]) - count_passes_before(quota["low"])
    return quota.withField("copies", copies.cast("int")).dropFields("low", "high")
