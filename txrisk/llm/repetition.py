"""Quality rules for repetition within a document, detected with a word-level suffix array.

Adjacent suffixes in the array share the longest prefixes, so their longest common prefix (LCP) lengths give the longest
repeat that starts at each word. A repeat is maximal if no earlier repeat contains it, and the union of the maximal
repeats is the repeated part of the document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.llm.batches import add_batch_columns, build_list_array
from txrisk.llm.words import TokenizedTexts, tokenize_whitespace

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long, "
    "covered_fraction double, repeat_spans array<struct<start: long, end: long>>"
)


def measure_repetition(
    docs: DataFrame, text: str = "text", min_repeat_words: int = 3
) -> DataFrame:
    """Add word counts and repetition metrics to each row. Words are split on ASCII whitespace.

    A repeat is a sequence of at least `min_repeat_words` words that occurs twice or more, overlaps included.
    `repeat_spans` are the merged word ranges of all occurrences, end exclusive. They cover `n_repeat_words` words and
    `covered_fraction` of `word_chars`. `longest_repeat` is measured in words, and `n_dup_lines` counts the non-blank
    lines that duplicate an earlier line.

    Each text is processed independently and in full, so duplicate rows get identical results. A null or empty text
    gives zeros, and empty input gives an empty result. Output columns overwrite input columns of the same name.
    """
    if min_repeat_words < 1:
        raise ValueError("min_repeat_words must be at least 1")
    return add_batch_columns(
        docs,
        text,
        lambda texts: _compute_metrics(texts, min_repeat_words),
        _METRICS_SCHEMA,
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_covered_fraction: float = 0.4,
    max_longest_repeat: int = 100,
) -> DataFrame:
    """Add the `measure_repetition` columns and the `base_failed` and `kept` flags. A value equal to its limit passes.

    A text fails the base rules if it has too few words (including null and empty texts) or too many repeated words. It
    is kept if it passes the base rules and is within the limits on the covered fraction and the longest repeat.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    within_limits = (col("covered_fraction") <= max_covered_fraction) & (
        col("longest_repeat") <= max_longest_repeat
    )
    return measure_repetition(docs, text).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's common prefix length with the next.

    The last symbol must be unique. Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and
    Sadakane, 2007). The ranks from round k indicate whether two suffixes match in their next 2^k symbols.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int32)
    tied = suffix_array.copy()
    keys = symbols
    ranks_by_level = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = ranks.copy()
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[suffix_array[tied]].astype(np.int64) << 32
            | ranks[suffix_array[tied] + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(ranks)

    lcp = np.zeros(max(0, len(symbols) - 1), np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level[:-1]))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _compute_longest_repeats(words: TokenizedTexts) -> np.ndarray:
    """For each word, return the length of the longest sequence that starts there and occurs elsewhere in its text."""
    # All texts share one suffix array: each uses a disjoint alphabet and ends with a unique sentinel symbol.
    ends = words.bounds[1:]
    text_indices = np.arange(len(words.counts))
    suffix_array, lcp = build_suffix_array(
        np.insert(words.text_numbers << 32 | (words.ids + 1), ends, text_indices << 32)
    )
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.insert(lcp, 0, 0))
    return np.delete(repeat_lengths, ends + text_indices)


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> dict[str, object]:
    words = tokenize_whitespace(texts)
    repeat_lengths = _compute_longest_repeats(words)
    starts = np.flatnonzero(
        (repeat_lengths >= min_repeat_words) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    ends = starts + repeat_lengths[starts]
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, ends - starts)

    # Maximal repeats end in the same order as they start, so a new span begins when one starts after the previous end.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_indices = text_indices[is_boundary[:-1]]
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], ends - words.bounds[text_indices]],
        ["start", "end"],
    )

    cumulative_chars = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(words.vocabulary).to_numpy()[words.ids])]
    )
    word_chars = np.diff(cumulative_chars[words.bounds])
    covered_chars = np.bincount(
        text_indices, cumulative_chars[ends] - cumulative_chars[starts], len(texts)
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": [
            len(raw) - len(raw.translate(None, SYMBOLS)) for raw in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(raw) for raw in raw_texts],
        "n_repeat_words": np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "longest_repeat": longest_repeat,
        "covered_fraction": covered_chars / np.maximum(word_chars, 1),
        "repeat_spans": build_list_array(text_indices, spans, len(texts)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
