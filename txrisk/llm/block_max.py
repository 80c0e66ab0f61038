"""Exact top-k search over sparse vectors, with a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from txrisk.llm.batches import concatenate_ranges

# A vector's term IDs and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# Scores are rounded to this many decimals so that floating-point error cannot break a tie or wrongly prune a block.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index that splits all posting lists at multiples of `block_size` and stores each block's maximum weight.

    The maxima give an upper bound on the score of every vector in a block. A search scores blocks in descending order
    of that bound, in batches of increasing size, and prunes those that cannot reach the current k-th best score.
    Pruning is most effective when similar vectors have nearby IDs.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], terms: int, block_size: int = 64
    ):
        self.block_size = block_size
        self.blocks = -(-len(vectors) // block_size)
        term_ids = np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in vectors)])
        posting_weights = np.concatenate(
            [np.empty(0), *(weights for _, weights in vectors)]
        )
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(ids) for ids, _ in vectors]
        )

        cell_ids = term_ids * self.blocks + vector_ids // block_size
        order = np.argsort(cell_ids, kind="stable")
        self.places = (vector_ids % block_size)[order].astype(np.int32)
        self.weights = posting_weights[order]
        self.cell_starts = np.searchsorted(
            cell_ids[order], np.arange(terms * self.blocks + 1)
        ).astype(np.int32)
        self.maxima = np.zeros((terms, self.blocks))
        np.maximum.at(
            self.maxima, (term_ids, vector_ids // block_size), posting_weights
        )

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the `k` vectors with the highest positive dot product, breaking ties by lowest ID."""
        term_ids, weights = query
        upper_bounds = weights @ self.maxima[term_ids]
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 1
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            batch_scores = self.block_scores(query, batch)
            rows, offsets = np.nonzero(
                batch_scores >= scores[-1] if len(scores) == k else batch_scores
            )
            vector_ids = np.concatenate(
                [vector_ids, batch[rows] * self.block_size + offsets]
            )
            scores = np.concatenate([scores, batch_scores[rows, offsets]])
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            if len(scores) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return vector_ids, scores

    def block_scores(self, query: SparseVector, block_ids: np.ndarray) -> np.ndarray:
        """Return the exact scores of all vectors in the given blocks, with one row per block."""
        term_ids, weights = query
        cell_ids = term_ids[:, None] * self.blocks + block_ids
        starts = self.cell_starts[cell_ids].ravel()
        ends = self.cell_starts[cell_ids + 1].ravel()
        postings = concatenate_ranges(starts, ends)
        term_indices, rows = np.divmod(
            np.repeat(np.arange(cell_ids.size), ends - starts), len(block_ids)
        )
        bins = rows * self.block_size + self.places[postings]
        products = weights[term_indices] * self.weights[postings]
        return (
            np.bincount(bins, products, len(block_ids) * self.block_size)
            .round(_DECIMALS)
            .reshape(len(block_ids), -1)
        )
