from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm.repetition import (
    apply_quality_rules,
    measure_repetition,
    build_suffix_array,
)


def find_repeated_ngram_starts(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


def test_repetition_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "bé ", "#c|\n", "a\n", " \n", "\N{GRINNING FACE}\t"]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments[: 1 + i % 6], k=i % 50)))
        for i in range(300)
    ]
    metrics = measure_repetition(
        with_conflicting_columns(create_documents_df(spark, rows), "n_words")
    ).collect()
    assert len(metrics) == len(rows)
    for row in metrics:
        words, lines = split_words(row.text), [
            line for line in (row.text or "").split("\n") if split_words(line)
        ]
        covered = sorted(
            {
                start + i
                for start in find_repeated_ngram_starts(words, 3)
                for i in range(3)
            }
        )
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(covered), key=lambda pair: pair[1] - pair[0]
            )
        ]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(
            character in "#*$%&|<>" for character in row.text or ""
        )
        assert row.n_dup_lines == sum(
            line in lines[:index] for index, line in enumerate(lines)
        )
        assert row.n_repeat_words == len(covered)
        assert list(map(tuple, row.repeat_spans)) == [
            (run[0], run[-1] + 1) for run in runs
        ]
        assert row.longest_repeat == max(
            [
                0,
                *(
                    n
                    for n in range(3, len(words))
                    if find_repeated_ngram_starts(words, n)
                ),
            ]
        )
        assert row.covered_fraction * row.word_chars == pytest.approx(
            sum(len(words[i]) for i in covered)
        )


def test_quality_rules_flag_short_and_repetitive_documents(spark):
    cases = {
        "varied": (prose(1, 50), False, True),
        "too short": (prose(1, 49), True, False),
        "null": (None, True, False),
        "one word without end": ("spam " * 300_000, True, False),
        "covered by short repeats": (
            f"{prose(2, 23)} {prose(3, 54)} {prose(2, 23)}",
            False,
            False,
        ),
        "a repeat at the limit": (
            f"{prose(4, 100)} {prose(5, 900)} {prose(4, 100)}",
            False,
            True,
        ),
        "a long repeat far apart": (
            f"{prose(4, 101)} {prose(5, 100_000)} {prose(4, 101)}",
            False,
            False,
        ),
    }
    result_df = apply_quality_rules(
        create_documents_df(
            spark, [(i, case[0]) for i, case in enumerate(cases.values())]
        )
    )
    flags = result_df.orderBy("doc_id").select("base_failed", "kept").collect()
    assert dict(zip(cases, map(tuple, flags))) == {
        name: case[1:] for name, case in cases.items()
    }


def test_empty_table(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
