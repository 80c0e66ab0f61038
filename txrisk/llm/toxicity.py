"""Toxicity scoring with a k-nearest-neighbour classifier over exact TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours match on topic rather than tone. Feature selection is therefore applied
first, as is usual for kNN text classifiers (Yang and Pedersen, 1997): words and stems associated with the toxic label
become *markers*, and all other words map to a single term. A document's nearest examples then cast a distance-weighted
vote, and Platt scaling converts the vote into a probability (Platt, 1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    log,
    when,
    xxhash64,
)

from txrisk.llm.batches import (
    add_batch_columns,
    build_list_array,
    iter_batch_slices,
    text_or_empty,
)
from txrisk.llm.block_max import BlockMaxIndex, SparseVector
from txrisk.llm.rows import pack_row, unpack_row
from txrisk.llm.simhash import add_fingerprints
from txrisk.llm.words import tokenize_normalized
from txrisk.sources.scratch import materialize

# Stems are word prefixes, which keeps stemming language-independent. They are written with a trailing asterisk.
STEM_LENGTHS = range(3, 9)

# Each distinct word with a stem is one occurrence of it. Capped per example so one example cannot create a marker.
MAX_OCCURRENCES = 3

# A marker must pass a G-test at p = 0.00001 and be at least this many times as frequent in toxic as in clean texts.
MIN_G_STATISTIC = 19.5
MIN_RATE_RATIO = 8.0

# Maximum Hamming distance between the SimHash fingerprints of near-duplicates. Unrelated texts differ in about 32 bits.
NEAR_DUPLICATE_RADIUS = 13

# Added to each distance so that an exact match gets a large but finite weight.
DISTANCE_FLOOR = 0.1

_OTHER_TERM_ID = 0

_SCORE_SCHEMA = (
    "score double, markers array<string>, "
    "neighbours array<struct<example: string, cosine: double, votes: int, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kNN model. Examples with identical vectors are grouped into a pool, named after its first example."""

    markers: tuple[str, ...]
    idf: np.ndarray
    index: BlockMaxIndex
    pool_names: tuple[str, ...]
    pool_sizes: np.ndarray
    pool_toxic: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def vote(
        self, vector: SparseVector, without: tuple[int, int] | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the distance-weighted toxic fraction of the nearest examples, and the pools that voted.

        The fraction is 0 if no example shares a term with `vector`. `without` excludes one example, as (pool, label).
        """
        pool_ids, cosines = self.index.search(vector, self.neighbours + 1)
        sizes = self.pool_sizes[pool_ids]
        toxic_counts = self.pool_toxic[pool_ids]
        if without:
            is_held_out = pool_ids == without[0]
            sizes = sizes - is_held_out
            toxic_counts = toxic_counts - is_held_out * without[1]
        votes = np.diff(np.minimum(np.cumsum(sizes), self.neighbours), prepend=0)
        toxic_rates = toxic_counts / np.maximum(sizes, 1)
        weights = votes / (1 - cosines + DISTANCE_FLOOR)
        names = [self.pool_names[pool_id] for pool_id in pool_ids]
        voters = [
            voter
            for voter in zip(
                names, cosines.tolist(), votes.tolist(), toxic_rates.tolist()
            )
            if voter[2]
        ]
        return (float(weights @ toxic_rates / weights.sum()) if voters else 0.0), voters

    def probability(self, vote: float) -> float:
        return float(_sigmoid(self.intercept + self.slope * vote))


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    neighbours: int = 9,
    max_examples: int = 20_000,
    max_markers: int = 5_000,
) -> ToxicityModel:
    """Select markers and build the kNN index from the documents labelled 0 or 1 in `labels_df`.

    At most `max_examples` labelled ids are sampled by hash. Together with `max_markers`, this bounds the size of the
    model, which is the only data collected to the driver. Document frequencies are computed over all of `docs_df`.

    Null ids and null labels are ignored. Duplicate texts are merged into one example, which is toxic if at least half
    of their labels are. Near-duplicates with the same label are also deduplicated. With no examples, all texts score 0.
    """
    examples_df = _drop_near_duplicate_examples(
        _sample_labelled_examples(
            docs_df, labels_df, label_column, id_column, text_column, max_examples
        )
    )
    markers = _select_markers(examples_df, max_markers)
    idf = _compute_idf(docs_df.select(col(text_column).alias("text")), markers)

    pools = defaultdict(list)
    for example_id, toxic, terms, counts in sorted(
        _with_term_counts(examples_df, markers).drop("text").collect()
    ):
        terms, weights = _compute_tfidf_vector(
            np.array(terms, np.int64), np.array(counts), idf
        )
        pools[tuple(terms.tolist()), tuple(weights.tolist())].append(
            (str(example_id), toxic)
        )
    # Sort by terms so that similar vectors land in the same index blocks.
    sorted_pools = [pools[key] for key in sorted(pools)]
    vectors = [
        (np.array(terms, np.int64), np.array(weights))
        for terms, weights in sorted(pools)
    ]
    model = ToxicityModel(
        markers,
        idf,
        BlockMaxIndex(vectors, len(idf)),
        tuple(pool[0][0] for pool in sorted_pools),
        np.array([len(pool) for pool in sorted_pools], np.int64),
        np.array([sum(toxic for _, toxic in pool) for pool in sorted_pools], np.int64),
        neighbours,
    )
    return _calibrate(model, vectors)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1, along with the matched `markers` and voting `neighbours` that explain it.

    The score depends only on the full text, so duplicate texts get the same score. A null or empty text has no
    neighbours and is scored as a unanimous clean vote. Distance ties are broken by index order. Empty input gives an
    empty result, and output columns overwrite input columns of the same name.
    """

    def score_batch(texts: pa.Array) -> dict[str, list]:
        terms, counts = _count_terms(texts, model.markers).values()
        flat_terms = terms.values.to_numpy()
        flat_counts = counts.values.to_numpy()
        score_cache, rows = {}, []
        for start, end in pairwise(terms.offsets.to_pylist()):
            term_ids, weights = _compute_tfidf_vector(
                flat_terms[start:end], flat_counts[start:end], model.idf
            )
            cache_key = term_ids.tobytes(), weights.tobytes()
            if cache_key not in score_cache:
                vote, voters = model.vote((term_ids, weights))
                markers = [
                    model.markers[term_id - 1]
                    for term_id in term_ids
                    if term_id != _OTHER_TERM_ID
                ]
                score_cache[cache_key] = model.probability(vote), markers, voters
            rows.append(score_cache[cache_key])
        return dict(zip(("score", "markers", "neighbours"), zip(*rows)))

    return add_batch_columns(docs_df, text_column, score_batch, _SCORE_SCHEMA)


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with all input columns unchanged."""
    scored_df = score_toxicity(
        docs_df.select(pack_row(), col(text_column).alias("text")), model
    )
    return unpack_row(scored_df.filter(col("score") < threshold))


def _sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    limit: int,
) -> DataFrame:
    """Sample at most `limit` labelled ids and return their distinct texts as (id, toxic, text)."""
    texts_df = docs_df.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    int_labels_df = labels_df.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("toxic")
    )
    mean_labels_df = (
        int_labels_df.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(avg("toxic").alias("toxic"))
    )
    sampled_df = (
        mean_labels_df.join(texts_df, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    grouped_by_text = texts_df.join(broadcast(sampled_df), "id").groupBy("text")
    examples_df = grouped_by_text.agg(
        F.min("id").alias("id"), (avg("toxic") >= 0.5).cast("int").alias("toxic")
    )
    return examples_df.select("id", "toxic", "text")


def _drop_near_duplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples with the same label.

    Otherwise every word of a frequently copied text would become a marker.
    """
    examples_df = materialize(add_fingerprints(examples_df), "toxicity-examples")
    arrow_table = (
        examples_df.drop("text")
        .toArrow()
        .sort_by([("id", "ascending"), ("fingerprint", "ascending")])
    )
    fingerprints = arrow_table["fingerprint"].to_numpy().view(np.uint64)
    labels = arrow_table["toxic"].to_numpy()
    is_duplicate = [
        (
            (
                np.bitwise_count(fingerprints[:i] ^ fingerprints[i])
                <= NEAR_DUPLICATE_RADIUS
            )
            & (labels[:i] == labels[i])
        ).any()
        for i in range(len(arrow_table))
    ]
    duplicates_df = examples_df.sparkSession.createDataFrame(
        arrow_table.filter(pa.array(is_duplicate, pa.bool_()))
    )
    return examples_df.join(
        broadcast(duplicates_df), ["id", "fingerprint"], "left_anti"
    ).select("id", "toxic", "text")


def _select_markers(examples_df: DataFrame, limit: int) -> tuple[str, ...]:
    """Return the words and stems associated with the toxic label, by descending G statistic."""
    num_examples, num_toxic = examples_df.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    if num_toxic in (0, num_examples):
        return ()
    partial_counts_df = examples_df.mapInArrow(
        _count_occurrences, "term string, clean long, toxic long"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean = col("clean")
    toxic = col("toxic")
    toxic_rate = num_toxic / num_examples

    def g_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(observed / ((clean + toxic) * expected_rate)),
        ).otherwise(0.0)

    g_statistic = g_component(toxic, toxic_rate) + g_component(clean, 1 - toxic_rate)
    is_marker = (g_statistic >= MIN_G_STATISTIC) & (
        toxic / toxic_rate >= MIN_RATE_RATIO * clean / (1 - toxic_rate)
    )
    # Break ties by specificity to limit false matches: whole words first, then the longest stem.
    ranked_df = counts_df.filter(is_marker).orderBy(
        -g_statistic, col("term").endswith("*"), -F.length("term"), "term"
    )
    return tuple(row.term for row in ranked_df.take(limit))


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the occurrence counts of each word and stem in clean and toxic examples, per batch slice."""
    for examples in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], 4 << 20)
    ):
        tokens = tokenize_normalized(examples["text"])
        labels = examples["toxic"].to_numpy()
        text_ids, word_ids, _ = _count_text_term_pairs(tokens.text_numbers, tokens.ids)
        for forms in _generate_word_forms(tokens.vocabulary):
            encoded = pc.dictionary_encode(forms, null_encoding="encode")
            term_text_ids, term_ids, word_counts = _count_text_term_pairs(
                text_ids, encoded.indices.to_numpy()[word_ids]
            )
            occurrences = np.zeros((2, len(encoded.dictionary)), np.int64)
            np.add.at(
                occurrences,
                (labels[term_text_ids], term_ids),
                np.minimum(word_counts, MAX_OCCURRENCES),
            )
            yield pa.record_batch(
                [encoded.dictionary, *occurrences], ["term", "clean", "toxic"]
            ).drop_null()


def _generate_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems for each stem length, with null where a word is too short."""
    words = vocabulary.cast(pa.string())
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words, 0, length), "*", ""
        )


def _count_text_term_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_terms(texts: pa.Array, markers: Sequence[str]) -> dict[str, pa.ListArray]:
    """Return each text's term ids, ascending, and their counts. A word maps to its highest-ranked matching marker."""
    tokens = tokenize_normalized(texts)
    marker_array = pa.array(markers, pa.string())
    first_marker = pc.min_element_wise(
        *[
            pc.index_in(forms, marker_array)
            for forms in _generate_word_forms(tokens.vocabulary)
        ]
    )
    word_to_term = pc.add(first_marker, 1).fill_null(_OTHER_TERM_ID).to_numpy()
    text_ids, term_ids, counts = _count_text_term_pairs(
        tokens.text_numbers, word_to_term[tokens.ids]
    )
    return {
        "terms": build_list_array(text_ids, term_ids, len(texts)),
        "counts": build_list_array(text_ids, counts, len(texts)),
    }


def _with_term_counts(df: DataFrame, markers: Sequence[str]) -> DataFrame:
    return add_batch_columns(
        df,
        "text",
        lambda texts: _count_terms(texts, markers),
        "terms array<long>, counts array<long>",
    )


def _compute_idf(texts_df: DataFrame, markers: Sequence[str]) -> np.ndarray:
    """Compute each term's smoothed IDF. A sentinel term added to every text counts the documents in the same pass."""
    sentinel_id = len(markers) + 1
    terms_df = _with_term_counts(texts_df, markers).select(
        explode(array_append("terms", sentinel_id)).alias("term")
    )
    doc_frequency = np.zeros(sentinel_id + 1)
    for term_id, count in terms_df.groupBy("term").count().collect():
        doc_frequency[term_id] = count
    return 1 + np.log(
        (1 + doc_frequency[sentinel_id]) / (1 + doc_frequency[:sentinel_id])
    )


def _compute_tfidf_vector(
    term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> SparseVector:
    weights = (1 + np.log(counts)) * idf[term_ids]
    return term_ids, weights / np.sqrt(weights @ weights)


def _calibrate(model: ToxicityModel, vectors: Sequence[SparseVector]) -> ToxicityModel:
    """Fit Platt scaling to the examples' leave-one-out votes using Newton's method."""
    if not vectors:
        return replace(model, intercept=-np.inf)
    samples = [
        (model.vote(vector, without=(pool_id, label))[0], label, count)
        for pool_id, vector in enumerate(vectors)
        for label, count in enumerate(
            (
                model.pool_sizes[pool_id] - model.pool_toxic[pool_id],
                model.pool_toxic[pool_id],
            )
        )
        if count
    ]
    votes, labels, counts = np.array(samples).T
    num_toxic = counts @ labels
    num_clean = counts @ (1 - labels)
    # Label smoothing keeps the coefficients finite even if the votes separate the classes perfectly.
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    design_matrix = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * counts * predicted * (1 - predicted)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (counts * (targets - predicted))
        ).clip(-4, 4)
    return replace(model, intercept=coefficients[0], slope=coefficients[1])


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
