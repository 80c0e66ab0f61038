"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from txrisk.llm.decontamination import drop_contaminated
from txrisk.llm.mixing import mix_documents
from txrisk.llm.queries import SOURCE_WEIGHTS, read, train_toxicity_model
from txrisk.llm.sharding import shard_documents
from txrisk.llm.simhash import drop_near_duplicates
from txrisk.llm.toxicity import drop_toxic
from txrisk.llm.words import word_count
from txrisk.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity probability below 0.5. Null and empty texts are treated as non-toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Identical rows are duplicates, as are all texts with no words."""
    return drop_near_duplicates(docs, radius=2, shingle_words=3)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0-3 times so per-source word counts match the weights. Null counts as its own source."""
    return mix_documents(docs, array("source"), word_count("text"), SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, to one of eight shards, adding `size`, `tokens`, `shard` and `slot`."""
    return shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory.

    Extra columns pass through all stages unchanged, unless sharding overwrites them. Empty input yields empty output.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
