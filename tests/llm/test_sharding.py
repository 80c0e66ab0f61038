from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm.sharding import assign_shards, pack_vectors, shard_documents


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def relative_imbalance(values):
    return max(values) / min(values) - 1


def test_pack_vectors_picks_feasible_bin_with_highest_dot_product():
    capacity = np.array([[1.0, 0.1], [0.6, 0.9], [0.1, 5.0]])
    loads = np.array([[0.5, 0.5], [0.5, 0.0], [0.05, 0.5], [2.0, 9.0]])
    assert pack_vectors(loads, capacity).tolist() == [1, 0, 2, 0]


def test_balances_bytes_tokens_and_rows_across_shards(spark):
    rng = Random(1)
    rows = [(i, prose(i, int(rng.lognormvariate(3.5, 1.1)) + 3)) for i in range(6000)]
    rows += [(10_000 + i, "a short text with many copies") for i in range(400)]
    assignments = assign_shards(
        create_documents_df(spark, rows), keep=["doc_id", "text"], lane_depth=250
    ).collect()
    shards = group_by_shard(assignments)
    assert sorted(shards) == list(range(8))
    assert (
        relative_imbalance(
            [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
        )
        < 0.01
    )
    assert (
        relative_imbalance(
            [sum(row.tokens for row in shard_rows) for shard_rows in shards.values()]
        )
        < 0.02
    )
    assert (
        relative_imbalance([len(shard_rows) for shard_rows in shards.values()]) < 0.15
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )

    rerun_df = assign_shards(
        create_documents_df(spark, rows[::-1]).repartition(3),
        keep=["doc_id", "text"],
        lane_depth=250,
    )
    assert to_sorted_tuples(rerun_df) == to_sorted_tuples(assignments)


def test_oversized_duplicate_group_gets_dedicated_shard(spark):
    rows = [(i, prose(0 if i % 3 == 0 else i, 30)) for i in range(1500)]
    shards = group_by_shard(assign_shards(create_documents_df(spark, rows)).collect())
    assert {row.doc_id for row in shards.pop(0)} == set(range(0, 1500, 3))
    assert (
        relative_imbalance(
            [sum(row.size for row in shard_rows) for shard_rows in shards.values()]
        )
        < 0.02
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [*EDGE_CASE_ROWS, (99, prose(1, 300_000))]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "shard", "Size", "digest"
    )
    assignments = shard_documents(docs, shards=3).collect()
    group_by_shard(assignments)
    expected = [
        (i, text, len((text or "").encode()) + 1, len(split_words(text)), "extra")
        for i, text in rows
    ]
    assert to_sorted_tuples(
        [(r.doc_id, r.text, r.size, r.tokens, r["a.b"]) for r in assignments]
    ) == to_sorted_tuples(expected)


def test_empty_table_and_invalid_shard_count(spark):
    assert shard_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), shards=0)
