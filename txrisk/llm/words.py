"""Vectorized word tokenization for batches of text."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from txrisk.llm.batches import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Multi-byte characters are left unchanged.
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}\N{IDEOGRAPHIC SPACE}-\N{WAVY DASH}]"
)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens of a batch. Text `i` has the tokens `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def word_count(column: str) -> Column:
    """Count the tokens delimited by ASCII whitespace; 0 for a null text."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace without normalizing the tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
    encoded = pc.dictionary_encode(tokens)
    token_ids = np.delete(encoded.indices.to_numpy(), empty_indices)
    return TokenizedTexts(
        encoded.dictionary, token_ids, offsets - np.searchsorted(empty_indices, offsets)
    )


def tokenize_ascii_normalized(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on non-alphanumeric ASCII. Non-ASCII characters are preserved."""
    normalized = [
        text.translate(_ASCII_NORMALIZATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return tokenize_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize with case folding and punctuation removal, including for non-ASCII text."""
    normalized = [
        text if text.isascii() else _UNICODE_PUNCTUATION.sub(" ", text.casefold())
        for text in texts.to_pylist()
    ]
    return tokenize_ascii_normalized(pa.array(normalized, pa.large_string()))
