from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)
from txrisk.llm.block_max import BlockMaxIndex
from txrisk.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from txrisk.sources.tables import create_local_table

# Synthetic toxic vocabulary: three exact words and a stem that takes any suffix.
TOXIC_WORDS = ("wyxq", "qwix", "xyqqy")
TOXIC_STEM = "grxw"


def insulting(seed):
    rng = Random(seed)
    return " ".join(
        [
            prose(seed, 80),
            *rng.choices(TOXIC_WORDS, k=2),
            TOXIC_STEM + prose(-seed, 1),
            TOXIC_STEM + prose(seed, 1),
        ]
    )


def create_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus():
    return [(100 + i, insulting(i) if i % 5 == 0 else prose(i, 80)) for i in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(100 + i, int(i % 5 == 0)) for i in range(300)] + [
        (1, 0),
        (7, None),
        (None, 1),
        (999, 1),
        (101, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(
            create_documents_df(spark, corpus + EDGE_CASE_ROWS), "toxic"
        ),
        create_labels_df(spark, labels),
    )


def to_sparse(dense):
    return np.flatnonzero(dense), dense[dense > 0]


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_block_max_search_is_exact_with_ties(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 3, (400, 25)) * (rng.random((400, 25)) < 0.12)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex([to_sparse(row) for row in dense[:300]], 25, block_size)
    for query in dense[250:]:
        scores = (dense[:300] @ query).round(12)
        expected = sorted(np.flatnonzero(scores), key=lambda i: -scores[i])[:5]
        top_indices, top_scores = index.search(to_sparse(query), 5)
        assert top_indices.tolist() == expected and top_scores == pytest.approx(
            scores[expected]
        )


def test_block_max_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    vectors = [(np.array([0, 1 + i // 10]), np.array([0.6, 0.8])) for i in range(200)]
    index = BlockMaxIndex(vectors, 21, block_size=10)
    scored_blocks = []
    original_block_scores = index.block_scores
    monkeypatch.setattr(
        index,
        "block_scores",
        lambda query, blocks: scored_blocks.extend(blocks)
        or original_block_scores(query, blocks),
    )
    assert index.search(vectors[57], 3)[0].tolist() == [50, 51, 52]
    assert scored_blocks == [5]


def test_unlabelled_documents_get_calibrated_scores_and_evidence(spark, corpus, model):
    scored = score_toxicity(create_documents_df(spark, corpus[300:]), model).collect()
    for row in scored:
        assert abs(row.score - (row.doc_id % 5 == 0)) < 0.1, (
            row.score,
            row.markers,
            row.neighbours,
        )
        assert sum(neighbour.votes for neighbour in row.neighbours) == model.neighbours
    assert np.mean([row.score for row in scored]) == pytest.approx(0.2, abs=0.02)
    assert all(f"{TOXIC_STEM}*" in row.markers for row in scored if row.doc_id % 5 == 0)


def test_cosine_similarities_match_reference_tf_idf_over_all_documents(
    spark, corpus, model
):
    def get_term_index(word):
        matches = (
            m
            for m in model.markers
            if m == word or m.endswith("*") and word.startswith(m[:-1])
        )
        return 1 + model.markers.index(marker) if (marker := next(matches, None)) else 0

    texts = [text or "" for _, text in corpus + EDGE_CASE_ROWS]
    counts = np.array(
        [
            np.bincount([*map(get_term_index, text.split())], minlength=len(model.idf))
            for text in texts
        ]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    vectors = ((1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf)[:400]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in score_toxicity(
        create_documents_df(spark, corpus[300:]), model
    ).collect():
        expected_cosines = np.sort(vectors[:300] @ vectors[row.doc_id - 100])[::-1][
            : model.neighbours
        ]
        assert [
            n.cosine for n in row.neighbours for _ in range(n.votes)
        ] == pytest.approx(expected_cosines)


def test_drop_toxic_keeps_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    toxic_rows = [
        (50, " ".join([prose(1, 200_000), *map(insulting, range(20))])),
        (51, "!! ".join(insulting(3).split()).upper()),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + toxic_rows), "score", "markers"
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(docs_df, model).select("score").collect()
    )


def test_toxic_near_duplicates_do_not_turn_benign_words_into_markers(spark, corpus):
    near_duplicates = [
        (1000 + 5 * i, f"{insulting(1000)} {prose(2000, 200)} edit{i}")
        for i in range(150)
    ]
    labels_df = create_labels_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in corpus + near_duplicates],
    )
    markers = fit_toxicity(
        create_documents_df(spark, corpus + near_duplicates), labels_df
    ).markers
    assert markers and all(set(marker) & set("qwx") for marker in markers)


def test_fit_respects_max_examples(spark, corpus):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in corpus]
    )
    assert (
        fit_toxicity(
            create_documents_df(spark, corpus), labels_df, max_examples=50
        ).pool_sizes.sum()
        == 50
    )


@pytest.mark.parametrize("known", [[], [(4, 0), (5, 0)], [(1, 0)]])
def test_no_document_is_flagged_without_toxic_examples(spark, known):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(docs_df, create_labels_df(spark, known))
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs_df, model).collect())
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
