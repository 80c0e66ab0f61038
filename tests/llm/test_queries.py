"""End-to-end tests that run the jobs and the corpus pipeline on directories of input tables."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, to_sorted_tuples, prose, split_words
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_toxicity import insulting
from tests.support import index_by_key
from txrisk.llm import queries
from txrisk.llm.__main__ import main
from txrisk.parallel import map_concurrently
from txrisk.sources.scratch import materialize

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "score": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def write_input_tables(input_dir, **tables):
    input_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return index_by_key(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id")


@pytest.fixture
def results(spark, sample_dir, sample):
    """Return a function that runs a job and pairs each sample document with its single output row, as (row, doc)."""

    def run_job(job):
        rows_by_id = index_by_key(job(spark, sample_dir), "doc_id")
        assert rows_by_id.keys() == sample.keys()
        return [(rows_by_id[doc_id], doc) for doc_id, doc in sample.items()]

    return run_job


def test_page_texts_match_article_blocks(spark, sample_dir):
    rows_by_id = index_by_key(queries.page_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [" ".join(block.split()) for block in re.split("<[^>]*>", article)]
        expected = (
            "\n\n".join(filter(None, blocks))
            .replace("&quot;", '"')
            .replace("&amp;", "&")
        )
        assert rows_by_id[page["page_id"]]["text"] == expected


def test_fingerprints_are_unsigned_hexadecimal(results):
    for row, doc in results(queries.near_duplicates)[::10]:
        assert (
            row["fingerprint"] == f"{reference_fingerprint(doc['text']) % 2**64:016x}"
        )


def test_shards_are_balanced_by_byte_size(results):
    shard_sizes = Counter()
    for row, doc in results(queries.shard_assignments):
        assert (row["size"], row["text_crc32"]) == (
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_pii_digests_match_reference_and_plain_text_has_no_spans(results):
    for row, doc in results(queries.personal_data):
        base_spans = reference_base_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_ip"] == sum(kind == "ip" for kind, _, _ in base_spans)
        assert row["spans"].startswith(serialized_spans) and (
            re.search("[0-9]", doc["text"]) or not row["spans"]
        )


def test_source_mix_is_within_one_document_of_each_target(results):
    rows = results(queries.source_mix)
    assert all(
        row["size"] == len(split_words(doc["text"])) and row["taken"] <= 3 * row["size"]
        for row, doc in rows
    )
    targets = {row["source"]: row["target"] for row, _ in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row, _ in rows))
    for source, target in targets.items():
        source_rows = [row for row, _ in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_toxicity_model_predicts_held_out_set_without_label_leakage(
    spark, sample_dir, sample, results, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    predictions = {row["doc_id"]: row for row, _ in results(queries.toxicity_scores)}
    held_out_ids = {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    confusion_matrix = Counter(
        (labels[doc_id], predictions[doc_id]["predicted"])
        for doc_id in held_out_ids & labels.keys()
    )
    assert confusion_matrix[1, 1] > 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    input_dir = write_input_tables(
        tmp_path,
        documents=[(i, doc["text"]) for i, doc in sample.items()],
        labels=flipped_labels,
    )
    assert (
        index_by_key(queries.toxicity_scores(spark, input_dir), "doc_id") == predictions
    )


def test_base_license_phrase_counts_and_positions(results):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    for row, doc in results(queries.license_labels):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        ngrams = [
            (start, " ".join(words[start : start + length]))
            for start in range(len(words))
            for length in (2, 3)
        ]
        matches = {
            start: phrase_labels[ngram]
            for start, ngram in ngrams
            if ngram in phrase_labels
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty tables", "odd rows"])
def test_all_jobs_and_pipeline_handle_empty_and_edge_case_input(spark, tmp_path, rows):
    pages = [(i, None, text) for i, text in rows]
    labels = [(i, None if i == 1 else 0) for i, _ in rows]
    input_dir = write_input_tables(
        tmp_path, documents=rows, benchmark=rows[:5], pages=pages, labels=labels
    )
    jobs = [job for job in queries.JOBS.values() if job is not queries.packed_sequences]
    *per_row_results, packed, sharded = map_concurrently(
        spark,
        lambda job: job(spark, input_dir).collect(),
        [*jobs, queries.packed_sequences, corpus_pipeline.run],
    )
    assert (
        {len(result) for result in per_row_results}
        == {len(rows)}
        == {sum(len(row.doc_ids) for row in packed)}
    )
    assert {(row.doc_id, row.text) for row in sharded} >= {
        row for row in rows if split_words(row[1])
    }


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["license_labels", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert pq.read_table(f"{tmp_path}/out")["n_words"].to_pylist() == [2]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    passage = prose(9999, 30)
    clean = {i: prose(i, 80 if i else 3000) for i in range(300)}
    toxic = {i: insulting(i) for i in range(300, 380)}
    duplicates = {
        400: clean[5],
        401: clean[0] + " more",
        402: clean[6].replace(" ", "\n"),
    }
    contaminated = {
        500: f"{prose(500, 40)} {passage}",
        501: re.sub(r"((?:\S+ ){6})\S+", r"\1other", passage),
    }
    docs = [
        (i, text, ["a", "b", "c", None][i % 4], "extra")
        for i, text in (clean | toxic | duplicates | contaminated).items()
    ]
    labels = [(i, int(i in toxic)) for i in range(50, 370)]
    input_dir = write_input_tables(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, passage)]
    )

    stage_dfs = [queries.read(spark, input_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [set(toxic), set(duplicates), set(contaminated)]

    word_counts = Counter()
    for row in stage_dfs[4].collect():
        word_counts[row.source] += len(split_words(row.text))
    shares = {
        source: count / word_counts.total() for source, count in word_counts.items()
    }
    assert shares == pytest.approx(
        {"a": 5 / 13, "b": 2 / 13, "c": 1 / 13, None: 5 / 13}, abs=0.04
    )
    assert to_sorted_tuples(
        stage_dfs[5].select(stage_dfs[4].columns)
    ) == to_sorted_tuples(stage_dfs[4])
    assert (
        stage_dfs[5].select("shard", "slot").distinct().count() == id_counts[4].total()
    )
