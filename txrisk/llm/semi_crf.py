"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments. Each segment is either a single token outside any entity or a candidate span
with an entity type. A segmentation's score is the sum of each span's feature weights for its type, plus a transition
weight for each pair of adjacent segments. Dynamic programming over the candidates selects boundaries and types jointly.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

OUTSIDE = 0


class Candidate(NamedTuple):
    """A candidate token span `[start, end)`. All candidates must have the same number of features."""

    start: int
    end: int
    features: tuple[str, ...]


class Segment(NamedTuple):
    start: int
    end: int
    kind: str


class Example(NamedTuple):
    """A training sequence of `length` tokens, with its candidates sorted by end position and its gold entities."""

    length: int
    candidates: Sequence[Candidate]
    entities: Sequence[Segment]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. Label 0 is `OUTSIDE`; label `i` is `kinds[i - 1]`. Weight row 0 (unknown features) is zero."""

    kinds: tuple[str, ...]
    feature_rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, length: int, candidates: Iterable[Candidate]) -> list[Segment]:
        """Return the entities on the Viterbi path. `candidates` must be sorted by end and is iterated only once."""
        entry_scores = np.empty((length + 1, len(self.transitions)))
        backpointers = np.empty(entry_scores.shape, np.int8)
        segment_starts = np.zeros(entry_scores.shape, np.int32)
        entry_scores[0], backpointers[0] = self.transitions[OUTSIDE], OUTSIDE
        groups_by_end = groupby(candidates, key=lambda candidate: candidate.end)
        next_end, next_group = next(groups_by_end, (None, ()))
        for end in range(1, length + 1):
            best_scores = np.full(len(self.transitions), -np.inf)
            if end == next_end:
                spans = list(next_group)
                starts = np.array([span.start for span in spans])
                path_scores = entry_scores[starts] + self.span_scores(self.rows(spans))
                best_scores, segment_starts[end] = (
                    path_scores.max(axis=0),
                    starts[path_scores.argmax(axis=0)],
                )
                next_end, next_group = next(groups_by_end, (None, ()))
            best_scores[OUTSIDE], segment_starts[end, OUTSIDE] = (
                entry_scores[end - 1, OUTSIDE],
                end - 1,
            )
            next_scores = best_scores[:, None] + self.transitions
            entry_scores[end], backpointers[end] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)

        entities = []
        end = length
        label = backpointers[length, OUTSIDE]
        while end:
            start = int(segment_starts[end, label])
            if label != OUTSIDE:
                entities.append(Segment(start, end, self.kinds[label - 1]))
            end, label = start, backpointers[start, label]
        return entities[::-1]

    def rows(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return np.array(
            [
                [self.feature_rows.get(name, 0) for name in span.features]
                for span in candidates
            ]
        )

    def span_scores(self, feature_indices: np.ndarray) -> np.ndarray:
        """Score each candidate under each label. `OUTSIDE` is masked because it applies only to single tokens."""
        scores = self.weights[feature_indices].sum(axis=1)
        scores[:, OUTSIDE] = -np.inf
        return scores

    def expectations(
        self, length: int, spans: np.ndarray, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each span's label marginals and the expected transition counts."""
        num_labels = len(self.transitions)
        outside_scores = np.full((length, num_labels), -np.inf)
        outside_scores[:, OUTSIDE] = 0
        scores = np.vstack([self.span_scores(feature_indices), outside_scores])
        starts, ends = np.vstack([spans, np.arange(length)[:, None] + [0, 1]]).T

        # Log-space forward (alpha) and backward (beta) scores; `*_trans` includes the transition at the boundary.
        alpha, alpha_trans, beta, beta_trans = np.full(
            (4, length + 1, num_labels), -np.inf
        )
        alpha[0, OUTSIDE] = beta[length, OUTSIDE] = 0
        for pos in range(length + 1):
            if pos:
                alpha[pos] = np.logaddexp.reduce(
                    alpha_trans[starts[ends == pos]] + scores[ends == pos]
                )
            alpha_trans[pos] = np.logaddexp.reduce(
                alpha[pos, :, None] + self.transitions
            )
        for pos in reversed(range(length + 1)):
            if pos < length:
                beta[pos] = np.logaddexp.reduce(
                    scores[starts == pos] + beta_trans[ends[starts == pos]]
                )
            beta_trans[pos] = np.logaddexp.reduce(self.transitions + beta[pos], axis=1)

        log_z = alpha_trans[length, OUTSIDE]
        marginals = np.exp(alpha_trans[starts] + scores + beta_trans[ends] - log_z)[
            : len(spans)
        ]
        return marginals, np.exp(
            alpha[:, :, None] + self.transitions + beta[:, None, :] - log_z
        ).sum(axis=0)


def fit_semi_crf(
    examples: Sequence[Example],
    epochs: int = 3,
    learning_rate: float = 0.3,
    seed: int = 42,
) -> SemiCrf:
    """Maximize the conditional likelihood with SGD. Features that occur in only one example are dropped."""
    examples = [example for example in examples if example.candidates]
    entity_types = tuple(
        sorted({entity.kind for example in examples for entity in example.entities})
    )
    feature_counts = Counter(
        name
        for example in examples
        for name in {n for span in example.candidates for n in span.features}
    )
    feature_rows = {
        name: row
        for row, name in enumerate(
            sorted(n for n, count in feature_counts.items() if count > 1), 1
        )
    }
    num_labels = len(entity_types) + 1
    model = SemiCrf(
        entity_types,
        feature_rows,
        np.zeros((len(feature_rows) + 1, num_labels)),
        np.zeros((num_labels, num_labels)),
    )

    training_data = [
        (
            example.length,
            model.rows(example.candidates),
            *_get_observed_counts(example, entity_types),
        )
        for example in examples
    ]
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        for index in rng.permutation(len(training_data)):
            length, feature_indices, spans, true_labels, true_transitions = (
                training_data[index]
            )
            marginals, expected_transitions = model.expectations(
                length, spans, feature_indices
            )
            np.add.at(
                model.weights,
                feature_indices,
                learning_rate / (1 + epoch) * (true_labels - marginals)[:, None, :],
            )
            model.weights[0] = 0
            model.transitions[:] += (
                learning_rate
                / (1 + epoch)
                * (true_transitions - expected_transitions)
                / length
            )
    return model


def _get_observed_counts(
    example: Example, entity_types: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate bounds and observed label and transition counts. Entities that aren't candidates are ignored."""
    span_indices = {
        (span.start, span.end): index for index, span in enumerate(example.candidates)
    }
    entities_by_start = {
        entity.start: entity
        for entity in example.entities
        if (entity.start, entity.end) in span_indices
    }
    labels = np.zeros((len(span_indices), len(entity_types) + 1))
    transitions = np.zeros((len(entity_types) + 1,) * 2)
    pos, prev_label = 0, OUTSIDE
    while pos <= example.length:
        end, label = pos + 1, OUTSIDE
        if pos in entities_by_start:
            end = entities_by_start[pos].end
            label = entity_types.index(entities_by_start[pos].kind) + 1
            labels[span_indices[pos, end], label] = 1
        transitions[prev_label, label] += 1
        pos, prev_label = end, label
    return np.array(list(span_indices)), labels, transitions
