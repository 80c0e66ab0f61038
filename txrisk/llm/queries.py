"""Jobs that run each corpus operator on a folder of tables with its production parameters.

The folder contains `documents` (doc_id, text, source), `pages` (page_id, url, html), `labels` (doc_id, toxic) and
`benchmark` (item_id, text), each stored as `<name>.parquet`. A job reads only the tables that it needs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    to_json,
    transform,
)

from txrisk.llm.batches import text_or_empty
from txrisk.llm.decontamination import flag_contaminated
from txrisk.llm.html_extraction import extract_main_text
from txrisk.llm.license_rules import BASE_TIER
from txrisk.llm.licenses import scan_licenses
from txrisk.llm.mixing import plan_mix
from txrisk.llm.pii import BASE_ENTITY_TYPES, detect_pii
from txrisk.llm.repetition import apply_quality_rules
from txrisk.llm.sharding import assign_shards
from txrisk.llm.simhash import cluster_near_duplicates
from txrisk.llm.token_packing import load_vocabulary, write_packed_tokens
from txrisk.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from txrisk.llm.words import word_count
from txrisk.sources.scratch import materialize, new_scratch_path

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# One in this many documents has its label held out from toxicity training, so that it can be used to measure accuracy.
HOLDOUT_MODULUS = 5

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on `docs` and the folder's labels, excluding the holdout labels."""
    return fit_toxicity(
        docs, read(docs.sparkSession, folder, "labels").filter(~_is_holdout())
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and markup."""
    return extract_main_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read(spark, folder, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, with a checksum to verify the written text."""
    docs = read(spark, folder, "documents").withColumn(
        "text_crc32", crc32(text_or_empty("text"))
    )
    return assign_shards(docs, keep=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the base entity types' spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(read(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_ENTITY_TYPES
        ],
        sha2(format_spans(filter_spans(*BASE_ENTITY_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with its source's size and target."""
    sizes_df = read(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    plan_df = plan_mix(
        materialize(sizes_df, "document-sizes"),
        array("source"),
        col("size"),
        SOURCE_WEIGHTS,
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "uses[0].source_size AS source_size",
        "uses[0].target AS target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with the marker words and labelled examples that support it."""
    docs = read(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, folder)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json(struct("markers", "neighbours")).alias("evidence"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and confidence, with the count, offsets and labels of base-tier matches."""
    base_detections = F.filter(
        "detections", lambda detection: detection["tier"] == BASE_TIER
    )
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences of 2,048 token ids, write them to a new `out_dir` and read them back.

    Without `out_dir`, the files last until the application ends. The vocabulary defaults to a file in `TOKENIZER_DIR`.
    """
    vocabulary_path = (
        vocabulary_path
        or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).absolute().as_uri()
    )
    docs = read(spark, folder, "documents")
    vocabulary = load_vocabulary(spark, vocabulary_path)
    return write_packed_tokens(
        docs, vocabulary, out_dir or new_scratch_path(spark, "packed-sequences")
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = apply_quality_rules(read(spark, folder, "documents"))
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and where it occurs."""
    return flag_contaminated(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        repetition_verdicts,
        toxicity_scores,
        personal_data,
        license_labels,
        near_duplicates,
        benchmark_overlaps,
        source_mix,
        shard_assignments,
        packed_sequences,
    )
}
