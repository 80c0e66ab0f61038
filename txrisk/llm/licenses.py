"""Detect licenses in text using prioritized regex rules.

A vectorised keyword prefilter selects the few rules that can match each text, so most texts skip regex matching
entirely. Overlapping detections are then resolved by priority and containment.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txrisk.llm.batches import add_batch_columns
from txrisk.llm.license_rules import BASE_TIER, TIERS, RuleTier
from txrisk.llm.words import tokenize_ascii_normalized

_SCAN_SCHEMA = (
    "n_words long, labels array<string>, score double, detections "
    "array<struct<start: long, end: long, label: string, tier: string, confidence: double, suppressed: boolean>>"
)


class _Rule(NamedTuple):
    """A detection rule, ordered by `rank` (its tier's index) and then `number` (its index within the tier)."""

    rank: int
    number: int
    label: str
    pattern: str


class _RuleMatch(NamedTuple):
    start: int
    end: int
    label: str
    rule: _Rule


def scan_licenses(
    df: DataFrame, text_col: str = "text", tiers: Sequence[RuleTier] = TIERS
) -> DataFrame:
    """Add columns for `n_words`, the sorted license `labels`, a `score`, and all `detections` in text order.

    Detection spans are zero-based, end-exclusive word offsets. A detection is `suppressed` if it overlaps an
    unsuppressed detection from a higher tier or is contained in one from its own tier. For identical spans, the earlier
    rule takes precedence. Labels come from the unsuppressed detections and from all base phrase matches. The score is
    the highest confidence among unsuppressed detections, or 0 if there are none.

    Each text is scanned independently and in full, so duplicate rows get identical results. A null or empty text has no
    words and no labels. An empty DataFrame gives an empty result, and output columns replace input columns of the same
    name.
    """
    rules_by_keyword: dict[str, list[_Rule]] = defaultdict(list)
    for rank, tier in enumerate(tiers):
        for rule_index, (label, keyword, pattern) in enumerate(tier.rules):
            rules_by_keyword[keyword].append(
                _Rule(rank, rule_index, label, f" (?:{pattern})(?= )")
            )
    keywords = pa.array(list(rules_by_keyword), pa.large_string())
    rule_sets = list(rules_by_keyword.values())

    def scan_batch(texts: pa.Array) -> dict[str, object]:
        words = tokenize_ascii_normalized(texts)
        keyword_ids = (
            pc.index_in(words.vocabulary, keywords).fill_null(-1).to_numpy()[words.ids]
        )
        positions = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(list)
        for row, keyword_id in set(
            zip(words.text_numbers[positions].tolist(), keyword_ids[positions].tolist())
        ):
            candidate_rules[row] += rule_sets[keyword_id]

        labels = [[]] * len(texts)
        scores = np.zeros(len(texts))
        detections = [[]] * len(texts)
        for row, rules in candidate_rules.items():
            row_words = words.vocabulary.take(
                words.ids[words.bounds[row] : words.bounds[row + 1]]
            )
            normalized_text = f" {' '.join(row_words.to_numpy(zero_copy_only=False))} "
            matches = [
                match
                for rule in rules
                for match in _find_matches(rule, normalized_text)
            ]
            labels[row], scores[row], detections[row] = _build_scan_result(
                matches, _resolve_overlaps(matches), tiers
            )
        return {
            "n_words": words.counts,
            "labels": labels,
            "score": scores,
            "detections": detections,
        }

    return add_batch_columns(df, text_col, scan_batch, _SCAN_SCHEMA)


def _find_matches(rule: _Rule, normalized_text: str) -> Iterator[_RuleMatch]:
    """Yield the rule's matches. The text has one space before each word, so counting spaces gives word offsets."""
    word_offset = char_offset = 0
    for match in re.finditer(rule.pattern, normalized_text):
        word_offset = word_offset + normalized_text.count(
            " ", char_offset, match.start()
        )
        char_offset = match.start()
        yield _RuleMatch(
            word_offset,
            word_offset + match[0].count(" "),
            match.expand(rule.label),
            rule,
        )


def _resolve_overlaps(matches: Sequence[_RuleMatch]) -> set[_RuleMatch]:
    """Return the unsuppressed matches. Sorting by tier, then longest first, puts a match's suppressors before it."""
    unsuppressed = set()
    matches_by_offset = defaultdict(list)
    for match in sorted(
        matches,
        key=lambda match: (match.rule.rank, match.start - match.end, match.rule.number),
    ):
        overlapping = {
            other
            for offset in range(match.start, match.end)
            for other in matches_by_offset[offset]
        }
        if not any(
            m.rule.rank < match.rule.rank
            or m.start <= match.start
            and match.end <= m.end
            for m in overlapping
        ):
            unsuppressed.add(match)
            for offset in range(match.start, match.end):
                matches_by_offset[offset].append(match)
    return unsuppressed


def _build_scan_result(
    matches: Sequence[_RuleMatch],
    unsuppressed: set[_RuleMatch],
    tiers: Sequence[RuleTier],
) -> tuple[list[str], float, list[tuple]]:
    tier_by_match = {match: tiers[match.rule.rank] for match in sorted(matches)}
    labels = {
        match.label
        for match, tier in tier_by_match.items()
        if match in unsuppressed or tier.name == BASE_TIER
    } - {""}
    score = max(
        (tier_by_match[match].confidence for match in unsuppressed), default=0.0
    )
    detections = [
        (*match[:3], tier.name, tier.confidence, match not in unsuppressed)
        for match, tier in tier_by_match.items()
    ]
    return sorted(labels), score, detections
