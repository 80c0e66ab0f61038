"""Detect and redact PII, using regexes for fixed formats and a semi-Markov conditional random field (CRF) for the rest.

Email addresses, IPv4 addresses, card numbers and international phone numbers are the *base* entity types, detected by
a regex and a validation check. The model segments the remaining text and adds names, street addresses, dates of birth,
local phone numbers, national ID and bank account numbers, IPv6 and MAC addresses, spelled-out emails and secrets.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from txrisk.llm.batches import add_batch_columns, text_or_empty
from txrisk.llm.pii_examples import generate_labelled_sentences
from txrisk.llm.pii_features import ANCHOR_PATTERN, find_anchored_sequences
from txrisk.llm.semi_crf import Example, Segment, SemiCrf, fit_semi_crf

BASE_ENTITY_TYPES = ("email", "ip", "card", "phone")

# (entity type, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

# The first two regexes consume or skip a whole run that cannot start a match, so a very long run is scanned only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def detect_pii(
    docs: DataFrame, model: SemiCrf | None = None, text: str = "text"
) -> DataFrame:
    """Add a `spans` column of (kind, start, end) structs that locate the PII in each text.

    Base types come first, in `BASE_ENTITY_TYPES` order, followed by the other types; each type is sorted by start.
    Spans of one base type are leftmost and non-overlapping, but spans of different base types may overlap. Model spans
    never overlap another span. When segmentations tie, the model prefers no entity, and then the shorter entity.

    Each text is processed independently and in full, so duplicate rows get identical results. A null or empty text has
    no spans. Empty input gives an empty result, and an existing `spans` column is overwritten.
    """
    model = model or default_model()
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return add_batch_columns(
        docs, text, lambda texts: {"spans": _find_spans_batch(texts, model)}, schema
    )


def redact_pii(
    docs: DataFrame, model: SemiCrf | None = None, text: str = "text"
) -> DataFrame:
    """Add a `redacted` column with each PII span replaced by [KIND]. Overlapping spans are merged into the first."""
    model = model or default_model()

    def redact_batch(texts: pa.Array) -> dict[str, list[str]]:
        return {
            "redacted": list(
                map(_mask_spans, texts.to_pylist(), _find_spans_batch(texts, model))
            )
        }

    return add_batch_columns(docs, text, redact_batch, "redacted string")


@cache
def default_model() -> SemiCrf:
    """Return the model trained on the built-in synthetic sentences."""
    return _fit_crf(generate_labelled_sentences())


def fit_pii_model(
    labelled_df: DataFrame, text: str = "text", max_examples: int = 20_000
) -> SemiCrf:
    """Train a model on texts with ground-truth `spans`, using at most `max_examples` rows sampled by text hash."""
    training_df = labelled_df.select(
        text_or_empty(text).alias("text"), "spans"
    ).orderBy(xxhash64("text"), "spans")
    return _fit_crf(
        (row.text, row.spans or []) for row in training_df.take(max_examples)
    )


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield spans of the base entity types. A match that fails validation is dropped, and no part of it is retried."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def find_pii_spans(text: str, model: SemiCrf) -> list[Span]:
    regex_spans = list(find_regex_spans(text))
    model_spans = [
        (
            entity.kind,
            sequence.bounds[entity.start][0],
            sequence.bounds[entity.end - 1][1],
        )
        for sequence in find_anchored_sequences(
            text, [(start, end) for _, start, end in regex_spans]
        )
        for entity in model.decode(len(sequence.bounds), sequence.candidates)
    ]
    return regex_spans + sorted(model_spans)


def _find_spans_batch(texts: pa.Array, model: SemiCrf) -> list[list[Span]]:
    """Find the spans in each text. A vectorised prefilter skips texts with no anchor or @, which cannot have any."""
    prefilter_mask = pc.match_substring_regex(texts, f"@|{ANCHOR_PATTERN}").to_pylist()
    return [
        find_pii_spans(text.as_py(), model) if should_scan else []
        for text, should_scan in zip(texts, prefilter_mask)
    ]


def _fit_crf(sentences: Iterable[tuple[str, Sequence[Span]]]) -> SemiCrf:
    examples = []
    for text, spans in sentences:
        for sequence in find_anchored_sequences(
            text, [(start, end) for _, start, end in find_regex_spans(text)]
        ):
            token_by_start, token_by_end = (
                {bound[side]: i for i, bound in enumerate(sequence.bounds)}
                for side in (0, 1)
            )
            entities = [
                Segment(token_by_start[start], token_by_end[end] + 1, kind)
                for kind, start, end in spans
                if start in token_by_start
                and end in token_by_end
                and kind not in BASE_ENTITY_TYPES
            ]
            examples.append(
                Example(len(sequence.bounds), list(sequence.candidates), entities)
            )
    return fit_semi_crf(examples)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
