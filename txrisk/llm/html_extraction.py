"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability p that each token class belongs to the main content. A word scores
-ln(1 - p), which is positive, and a tag scores ln(p), which is negative; these are the two terms of the log odds. A
single linear scan finds the highest-scoring contiguous span.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import add_batch_columns, iter_batch_slices, text_or_empty
from txrisk.llm.html_examples import build_labelled_pages
from txrisk.llm.html_tokens import Token, tokenize_page

BLOCK_SEPARATOR = "\n\n"

# Word or tag counts keyed by (zone, kind, is_content), where is_content is True inside the main content.
TokenClassCounts = Counter[tuple[str, str, bool]]


@dataclass(frozen=True)
class TokenWeights:
    """Probability that each token class is main content. Classes unseen in training fall back to their zone's probability."""

    by_class: Mapping[tuple[str, str], float]
    by_zone: Mapping[str, float]

    @classmethod
    def from_counts(cls, counts: TokenClassCounts) -> "TokenWeights":
        zone_counts = Counter()
        for (zone, _, is_content), count in counts.items():
            zone_counts[zone, is_content] += count
        by_zone = {
            zone: _smoothed_probability(
                zone_counts[zone, True], zone_counts[zone, False], 0.5
            )
            for zone, _ in zone_counts
        }
        by_class = {
            (zone, kind): _smoothed_probability(
                counts[zone, kind, True], counts[zone, kind, False], by_zone[zone]
            )
            for zone, kind, _ in counts
        }
        return cls(by_class, by_zone)

    def score(self, token: Token) -> float:
        content_prob = self.by_class.get((token.zone, token.kind)) or self.by_zone.get(
            token.zone, 0.5
        )
        return (
            math.log(content_prob)
            if _is_tag(token)
            else -token.words * math.log1p(-content_prob)
        )


def default_weights() -> TokenWeights:
    """Return weights fitted on the built-in labelled pages."""
    return TokenWeights.from_counts(_count_token_classes(build_labelled_pages()))


def fit_weights(
    labelled_pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> TokenWeights:
    """Fit weights on all the given pages. `text_column` must hold the main text in the format `extract_main_text` returns."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["html"])
        ):
            if counts := _count_token_classes(
                zip(chunk["html"].to_pylist(), chunk["text"].to_pylist())
            ):
                yield pa.record_batch(
                    [*zip(*counts), list(counts.values())],
                    ["zone", "kind", "inside", "count"],
                )

    pages = labelled_pages.select(
        text_or_empty(html_column).alias("html"),
        text_or_empty(text_column).alias("text"),
    )
    partial_counts = pages.mapInArrow(
        count_partition, "zone string, kind string, inside boolean, count long"
    )
    totals = (
        partial_counts.groupBy("zone", "kind", "inside").agg(F.sum("count")).collect()
    )
    return TokenWeights.from_counts(
        Counter(
            {
                (zone, kind, is_content): total
                for zone, kind, is_content, total in totals
            }
        )
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights | None = None, html_column: str = "html"
) -> DataFrame:
    """Add each page's main `text` and its length in code points, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are trimmed
    and joined with a blank line. If several spans tie for the best score, the first is used.

    Each page is processed independently and in full, so duplicate rows give identical results. Null, empty and
    boilerplate-only pages give an empty string, and an empty input gives an empty result. Output columns overwrite
    input columns of the same name.
    """
    weights = weights or default_weights()

    def extract_batch(documents: pa.Array) -> dict[str, list]:
        texts = [extract_page_text(page, weights) for page in documents.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return add_batch_columns(
        pages, html_column, extract_batch, "text string, n_chars long"
    )


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the full text of every block that overlaps the highest-scoring token span."""
    tokens = tokenize_page(html)
    start, end = find_max_subarray(map(weights.score, tokens))
    return BLOCK_SEPARATOR.join(
        text
        for first, last, text in _iter_text_blocks(tokens)
        if first < end and start <= last
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the [start, end) range with the highest sum (Kadane's algorithm), or an empty range if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = current_sum
    return best_span


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the first token index, last token index and whitespace-normalized text of each non-empty block."""
    ends = [index for index, token in enumerate(tokens) if token.ends_block]
    for prev_end, end in zip([-1, *ends], [*ends, len(tokens)]):
        if text := " ".join(
            "".join(token.text for token in tokens[prev_end + 1 : end]).split()
        ):
            yield prev_end + 1, end - 1, text


def _count_token_classes(pages: Iterable[tuple[str, str]]) -> TokenClassCounts:
    """Count the words and tags of each token class inside and outside the main content.

    A page's main content extends from the first to the last of its blocks that appear in the labelled text.
    """
    counts: TokenClassCounts = Counter()
    for html, text in pages:
        tokens, labelled_blocks = tokenize_page(html), set(text.split(BLOCK_SEPARATOR))
        content_spans = [
            (first, last)
            for first, last, block in _iter_text_blocks(tokens)
            if block in labelled_blocks
        ]
        for index, token in enumerate(tokens):
            is_content = (
                bool(content_spans)
                and content_spans[0][0] <= index <= content_spans[-1][1]
            )
            counts[token.zone, token.kind, is_content] += (
                1 if _is_tag(token) else token.words
            )
    return counts


def _is_tag(token: Token) -> bool:
    return token.kind.startswith("<")


def _smoothed_probability(
    content_count: int, boilerplate_count: int, prior: float
) -> float:
    return (content_count + prior) / (content_count + boilerplate_count + 1)
