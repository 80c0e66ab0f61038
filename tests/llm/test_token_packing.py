import base64
import os
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)
from txrisk.llm.queries import VOCABULARY_FILE
from txrisk.llm.token_packing import (
    Vocabulary,
    decode_id_matrix,
    best_fit_decreasing,
    load_vocabulary,
    pack_tokens,
    write_packed_tokens,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def validate_and_unpack(sequences, vocabulary, seq_len):
    """Validate the layout of each packed sequence and return a (doc_id, tokens) pair for each document."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    input_ids = decode_id_matrix(
        [row.input_ids for row in sequences], sequences[0].id_bytes
    )
    position_ids = decode_id_matrix(
        [row.position_ids for row in sequences], sequences[0].id_bytes
    )
    assert input_ids.shape == position_ids.shape == (len(sequences), seq_len)
    segments = defaultdict(dict)
    for row, row_ids, row_positions in zip(sequences, input_ids, position_ids):
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (
            row_ids[row.n_tokens :] == vocabulary.padding
        ).all() and not row_positions[row.n_tokens :].any()
        for *doc_key, offset, (start, end) in zip(
            row.doc_ids, row.doc_numbers, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            assert row_positions[start:end].tolist() == list(range(end - start))
            segments[tuple(doc_key)][offset] = row_ids[start:end].tolist()
    unpacked_docs = [
        (doc_id, [t for pos in sorted(chunks) for t in chunks[pos]])
        for (doc_id, _), chunks in segments.items()
    ]
    assert [len(chunks) for chunks in segments.values()] == [
        -(-len(tokens) // seq_len) for _, tokens in unpacked_docs
    ]
    assert all(tokens.pop() == vocabulary.end_of_text for _, tokens in unpacked_docs)
    return unpacked_docs


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))
    )
)
def test_best_fit_decreasing_picks_fullest_feasible_bin(case):
    capacity, sizes = case
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    free_space = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_space = min(
            (space for space in free_space.values() if space >= sizes[item]),
            default=capacity,
        )
        assert (
            free_space.get(bins[item], capacity)
            == best_fit_space
            == capacity - offsets[item]
        )
        free_space[bins[item]] = best_fit_space - sizes[item]


def test_written_sequences_preserve_all_document_tokens(spark, vocabulary, tmp_path):
    rng = Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\N{NO-BREAK SPACE}",
        "it",
        "'s",
        "é",
        "12",
        ".",
        "<|endoftext|>",
        "\N{GRINNING FACE}",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=i))) for i in range(100)
    ]
    rows += [(1000 + i, prose(i, rng.randint(1, 90))) for i in range(400)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows).coalesce(2), "input_ids"
    )
    sequences = write_packed_tokens(
        docs, vocabulary, str(tmp_path / "out"), length=128, pool_bytes=30_000
    ).collect()
    encoding = vocabulary.encoding()
    expected = [(doc_id, encoding.encode_ordinary(text or "")) for doc_id, text in rows]
    assert to_sorted_tuples(
        validate_and_unpack(sequences, vocabulary, 128)
    ) == to_sorted_tuples(expected)
    assert sum(row.n_tokens for row in sequences) / (128 * len(sequences)) > 0.95
    with pytest.raises(AnalysisException):
        write_packed_tokens(docs, vocabulary, str(tmp_path / "out"))


def test_very_long_texts_and_character_runs_round_trip(spark, vocabulary):
    rows = list(
        enumerate(
            [
                prose(1, 100_000),
                "x" + "é\N{GRINNING FACE}" * 40_000,
                " " * 1_100_000 + "end",
            ]
        )
    )
    unpacked_docs = validate_and_unpack(
        pack_tokens(create_documents_df(spark, rows), vocabulary).collect(),
        vocabulary,
        2048,
    )
    assert (
        sorted(
            (doc_id, vocabulary.encoding().decode(tokens))
            for doc_id, tokens in unpacked_docs
        )
        == rows
    )


def test_large_token_ids_use_four_bytes(spark):
    vocab_text = "\n".join(
        f"{base64.b64encode(bytes([byte])).decode()} {70_000 + byte}"
        for byte in range(256)
    )
    large_vocab = Vocabulary(vocab_text, 70_256)
    assert validate_and_unpack(
        pack_tokens(create_documents_df(spark, [(1, "ab")]), large_vocab, 2).collect(),
        large_vocab,
        2,
    ) == [(1, [70_097, 70_098])]


def test_empty_table(spark, vocabulary, tmp_path):
    assert (
        write_packed_tokens(
            create_documents_df(spark, []), vocabulary, str(tmp_path / "out")
        ).collect()
        == []
    )
