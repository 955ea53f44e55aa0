"""End-to-end tests of the built-in jobs and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from importlib import resources
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_clusters,
    prose,
)
from tests.llm.test_packing import assert_contiguous_offsets
from tests.support import to_multiset, current_plan, database
from tieout.llm import jobs
from tieout.llm.fragments import resolve_tokenizer_path

ROW_JOBS = [
    jobs.license_findings,
    jobs.url_verdicts,
    jobs.archived_pages,
    jobs.shard_manifest,
    jobs.near_duplicate_classes,
    jobs.piece_encodings,
    jobs.toxicity_scores,
    jobs.quality_verdicts,
]
CONFLICTING_COLUMN_NAMES = "score length offset size key row digest payload host rule token words kept shard target count".split()


def read_texts(data_dir, name="documents.parquet"):
    table = pq.read_table(Path(data_dir, name))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def write_corpus(data_dir, ids, texts):
    ids, texts = pa.array(ids, pa.int64()), pa.array(texts, pa.string())
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["mine"] * len(ids), pa.string())
    )
    null_columns = {
        "lang": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.nulls(len(ids), pa.int64()),
    }
    tables = {
        "documents": {"doc_id": ids, "text": texts} | null_columns,
        "pages": {"page_id": ids, "url": texts, "html": texts},
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([[0, None][n % 2] for n in range(len(ids))], pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns | extra_columns), data_dir / f"{name}.parquet")
    return str(data_dir), ids.to_pylist()


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus(request, tmp_path_factory):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, prose(1)), (50, prose(2))] * 2,
        (50, prose(3, 30_000)),
        (None, None),
    ]
    rows = rows if request.param == "odd" else []
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [row[0] for row in rows],
        [row[1] for row in rows],
    )


@pytest.mark.parametrize("job", ROW_JOBS, ids=lambda job: job.__name__)
def test_returns_one_result_per_input_row(spark, corpus, job):
    data_dir, ids = corpus
    assert to_multiset(row[0] for row in job(spark, data_dir).collect()) == to_multiset(
        ids
    )


def test_pipeline_handles_edge_case_and_empty_tables(spark, corpus, tmp_path):
    data_dir, ids = corpus
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    assert to_multiset(row.doc_id for row in chunks if row.piece == 0) == to_multiset(
        [None, 50, 50] if ids else []
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert stage_df.dtypes == jobs.read_table(spark, data_dir, "documents").dtypes
        assert all(
            value == "mine"
            for row in stage_df.select(CONFLICTING_COLUMN_NAMES).collect()
            for value in row
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.license_findings, "license_names"),
        (jobs.url_verdicts, "site_rules"),
        (jobs.archived_pages, "archived_pages"),
        (jobs.quality_verdicts, "quality_measures"),
    ],
)
def test_jobs_match_reference_sql(spark, medium_data, job, statement):
    expected = database(medium_data).sql(
        (resources.files("tieout.llm") / "sql" / f"{statement}.sql").read_text()
    )
    assert to_multiset(job(spark, medium_data).select(expected.columns)) == to_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.license_findings,
        jobs.shard_manifest,
        jobs.quality_verdicts,
        jobs.url_verdicts,
    ],
)
def test_plans_avoid_udfs_cross_joins_and_single_partitions(spark, small_data, job):
    plan = current_plan(job(spark, small_data))
    assert not [
        name
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if name in plan
    ]


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, medium_data
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_VOCABULARY))
    ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in read_texts(medium_data).items()
    }
    chunks = jobs.packed_pieces(spark, medium_data).collect()
    total_tokens = sum(map(len, ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert assert_contiguous_offsets(chunks, 1024) <= 1.005 * total_tokens / 1024


def test_encoding_digests_match_sentencepiece(spark, medium_data):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
    )
    rows = collect_by_id(jobs.piece_encodings(spark, medium_data))
    for doc_id, text in read_texts(medium_data).items():
        ids = tokenizer.encode(text, add_eos=True)
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), tokenizer.decode(ids))
        ]
        assert tuple(rows[doc_id]) == (doc_id, len(ids), *digests)


def test_near_duplicate_clusters_match_brute_force(spark, medium_data):
    expected = brute_force_clusters(read_texts(medium_data).items())
    assert to_multiset(jobs.near_duplicate_classes(spark, medium_data)) == to_multiset(
        expected
    )


def test_toxicity_recall_and_precision_on_holdout_set(spark, medium_data):
    data_dir = str(Path(medium_data).with_name("sf0.1"))
    holdout_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = to_multiset(
        holdout_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_holdout_labels_do_not_leak_into_scores(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert to_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        jobs.toxicity_scores(spark, medium_data)
    )


def test_quality_filter_agrees_with_labels(spark, medium_data):
    quality_df = jobs.quality_verdicts(spark, medium_data).filter("not base_failed")
    confusion_matrix = to_multiset(
        quality_df.join(jobs.read_table(spark, medium_data, "labels"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_each_stage_consumes_previous_stage_output(spark, medium_data, tmp_path):
    chunks = corpus_pipeline.run(spark, medium_data, str(tmp_path)).collect()
    non_toxic, high_quality, deduplicated = (
        read_texts(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        set(read_texts(medium_data))
        > set(non_toxic)
        > set(high_quality)
        > set(deduplicated)
    )
    assert set(deduplicated) == {
        cluster_id for _, cluster_id, _ in brute_force_clusters(high_quality.items())
    }
    assert {chunk.doc_id for chunk in chunks} == set(deduplicated)
    assert_contiguous_offsets(chunks, 1024)
