"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from txrisk.llm.pii import (
    find_regex_spans,
    default_model,
    detect_pii,
    fit_pii_model,
    redact_pii,
    find_pii_spans,
)
from txrisk.llm.pii_examples import generate_labelled_sentences
from txrisk.llm.semi_crf import Candidate, SemiCrf
from txrisk.sources.tables import create_local_table

FUZZ_FRAGMENTS = [
    *"a@._- +(",
    "1.",
    "0255.",
    "256",
    "b@c.d",
    "+49",
    "4111111111111111",
    "0000",
    "1.2.3.4",
]
REDACTION_CASES = {
    "Write to a.b@example.org or +1 (202) 555-0143 today": "Write to [EMAIL] or [PHONE] today",
    "\N{GRINNING FACE} 10.0.0.255 paid by 4111 1111 1111 1111.": "\N{GRINNING FACE} [IP] paid by [CARD].",
    "Ask Dr. Quillfeather or Maria Zandrowitz about it": "Ask Dr. [NAME] or [NAME] about it",
    "She lives at 42 Tumbledown Lane and": "She lives at [ADDRESS] and",
    "was born on 3 May 1984.": "was born on [BIRTH_DATE].",
    "Call (202) 555-0143, SSN: 000-12-3456": "Call [LOCAL_PHONE], SSN: [NATIONAL_ID]",
    "pay into DE89 3704 0044 0532 0130 00 soon": "pay into [IBAN] soon",
    'api_key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'api_key = "[SECRET]"',
    "from 2001:db8::7334 by jo [at] example [dot] org": "from [IPV6] by [SPELLED_EMAIL]",
    "John Quillfeather's car took Mary O'Zand to Dr. McTumble.": "[NAME]'s car took [NAME] to Dr. [NAME].",
    "Kind regards,\nTobrin Quillfeather": "Kind regards,\n[NAME]",
    "Signed by Ngalo Zandrowitz, director": "Signed by [NAME], director",
    "Patient: Rahvin Tumbler, DOB 04/12/1979": "Patient: [NAME], DOB [BIRTH_DATE]",
    "From: Meiko Zand <mz@example.com>": "From: [NAME] <[EMAIL]>",
    "send it to 17B Tumbledown Street, Quillby ZZ1 6XE please": "send it to [ADDRESS] please",
    "write to P.O. Box 1234 or ring 1-800-555-0199 now": "write to [ADDRESS] or ring [LOCAL_PHONE] now",
    "device 00:00:5E:00:53:AF joined": "device [MAC_ADDRESS] joined",
    "password: tumbleDown\nDB_PASSWORD=quill-feather-pen": "password: [SECRET]\nDB_PASSWORD=[SECRET]",
}
NON_PII_TEXTS = [
    "On 3 May 1984 the price rose by 12.5% to $1,200.",
    "Apache License, Version 2.0; see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    "300.1.1.1 is no address and 4111 1111 1111 1112 is no card",
    "Password: Choose one that is long, then set password = settings.password at 12:30:45.",
    "It was written by hand and signed by all, with kind regards,\nand so on.",
]


def reference_base_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_regex_spans_match_reference_implementation(fragments):
    assert list(find_regex_spans("".join(fragments))) == reference_base_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("seed", range(5))
def test_semi_crf_inference_matches_brute_force(seed):
    rng, length = np.random.default_rng(seed), 5
    bounds = [
        (start, end)
        for end in range(1, 6)
        for start in range(max(0, end - 3), end)
        if rng.random() < 0.7
    ]
    candidates = [Candidate(*bound, (str(bound),)) for bound in bounds]
    feature_index = {str(bound): index for index, bound in enumerate(bounds, 1)}
    model = SemiCrf(
        ("x", "y"),
        feature_index,
        rng.normal(size=(len(feature_index) + 1, 3)),
        rng.normal(size=(3, 3)),
    )

    def enumerate_segmentations(pos):
        segments = [(pos, pos + 1, 0)] + [
            (*bound, label) for bound in bounds if bound[0] == pos for label in (1, 2)
        ]
        return (
            [
                [segment, *rest]
                for segment in segments
                for rest in enumerate_segmentations(segment[1])
            ]
            if pos < length
            else [[]]
        )

    def get_transitions(path):
        return pairwise([0, *(label for *_, label in path), 0])

    def score_path(path):
        span_score = sum(
            model.weights[feature_index[str((start, end))], label]
            for start, end, label in path
            if label
        )
        return span_score + sum(
            model.transitions[transition] for transition in get_transitions(path)
        )

    paths = enumerate_segmentations(0)
    assert model.decode(length, candidates) == [
        (s, e, "_xy"[label]) for s, e, label in max(paths, key=score_path) if label
    ]
    marginals = np.zeros((len(bounds), 3))
    transition_counts = np.zeros((3, 3))
    path_weights = np.exp([score_path(path) for path in paths])
    for path, probability in zip(paths, path_weights / path_weights.sum()):
        for start, end, label in filter(lambda segment: segment[2], path):
            marginals[bounds.index((start, end)), label] += probability
        for transition in get_transitions(path):
            transition_counts[transition] += probability
    actual = model.expectations(length, np.array(bounds), model.rows(candidates))
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_exact_span_precision_and_recall_on_held_out_sentences():
    sentences = [
        (text, spans)
        for text, spans in generate_labelled_sentences(900, seed=7)
        if not list(find_regex_spans(text))
    ]
    expected = {(text, *span) for text, spans in sentences for span in spans}
    predicted = {
        (text, *span)
        for text, _ in sentences
        for span in find_pii_spans(text, default_model())
    }
    assert len(predicted & expected) > 0.93 * max(len(expected), len(predicted))


def test_redacts_pii_and_preserves_other_text(spark):
    rows = redact_pii(
        create_documents_df(spark, list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS])))
    ).collect()
    assert {row.text: row.redacted for row in rows} == REDACTION_CASES | dict(
        zip(NON_PII_TEXTS, NON_PII_TEXTS)
    )


def test_model_learns_custom_entity_type(spark):
    rows = [
        (f"{prose(i, 1):<12} badge ZX-{1000 + i} of {i}", [("badge", 19, 26)])
        for i in range(60)
    ] + [(None, None)]
    model = fit_pii_model(
        create_local_table(
            spark, rows, "text string, spans array<struct<k: string, s: int, e: int>>"
        )
    )
    result = detect_pii(
        create_documents_df(spark, [(1, "badge QQ-4821 of 7")]), model
    ).first()
    assert list(map(tuple, result.spans)) == [("badge", 6, 13)]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_texts = [
        prose(1, 200_000),
        "a" * 1_000_000,
        "7" * 1_000_000,
        "1." * 200_001 + "0" * 5000 + "x",
        "12, " * 3000,
    ]
    rows = EDGE_CASE_ROWS + [(100, f"{text} me@example.org") for text in long_texts]
    actual = detect_pii(
        with_conflicting_columns(create_documents_df(spark, rows), "spans")
    ).collect()
    assert [row.spans for row in actual[: len(EDGE_CASE_ROWS)]] == [[]] * len(
        EDGE_CASE_ROWS
    )
    trailing_email_spans = [
        ("email", len(text) + 1, len(text) + 15) for text in long_texts
    ]
    assert [
        tuple(row.spans[0]) for row in actual[len(EDGE_CASE_ROWS) :]
    ] == trailing_email_spans
    assert detect_pii(create_documents_df(spark, [])).collect() == []
