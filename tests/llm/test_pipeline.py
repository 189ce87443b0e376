"""Tests for the corpus pipeline stages, individually and end to end."""

import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from spoolwatch.llm.minhash import MinHash
from tests.llm.corpora import (
    make_document_table,
    make_documents_df,
    generate_text,
    write_input_tables,
)
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_toxicity import make_labelled_texts

TEXTS, LABELS = make_labelled_texts()
EDGE_CASE_ROWS = [
    (1001, TEXTS[1]),
    (1002, TEXTS[2] + " more"),
    (2, TEXTS[2]),
    (1004, None),
    (1005, ""),
]
EDGE_CASE_ROWS += [(None, generate_text(7000, 60)), (1006, generate_text(7001, 30_000))]
LABEL_TABLE = pa.table({"doc_id": list(LABELS), "toxic": list(LABELS.values())})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "documents": make_document_table([*TEXTS.items(), *EDGE_CASE_ROWS]),
        "labels": LABEL_TABLE,
    }
    return write_input_tables(tmp_path_factory.mktemp("corpus"), **tables)


def test_stages_drop_expected_documents_and_match_full_run(spark, folder, tmp_path):
    docs_df = source_df = make_documents_df(spark, [*TEXTS.items(), *EDGE_CASE_ROWS])
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(
            row.doc_id or -1 for row in docs_df.select("doc_id").collect()
        )
    clean_ids = [doc_id for doc_id, label in LABELS.items() if not label]
    assert ids_by_stage["toxicity"] == sorted(
        [-1, *clean_ids, 2, 1001, 1002, 1004, 1005, 1006]
    )
    assert ids_by_stage["exact_dedup"] == [-1, *clean_ids, 1002, 1004, 1006]
    assert ids_by_stage["near_dedup"] == [-1, *clean_ids, 1004, 1006]
    assert set() < set(ids_by_stage["mixing"]) < set(
        ids_by_stage["near_dedup"]
    ) and set(ids_by_stage["packing"]) == set(ids_by_stage["mixing"])
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert (
        set(packed_rows) == set(docs_df.collect())
        and max(sequence_lengths(packed_rows)) <= 2048
    )


def test_stages_compose_without_intermediate_writes(spark, folder):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:6] * 2)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = docs_df if name == "exact_dedup" else stage(spark, docs_df, folder)
    assert 0 < len(docs_df.collect()) < 6


@pytest.mark.parametrize("stage", [corpus_pipeline.mixed, corpus_pipeline.packed])
def test_plan_has_single_python_udf_node(spark, sample_dir, stage):
    result_df = stage(
        spark, spark.read.parquet(f"{sample_dir}/documents.parquet"), sample_dir
    )
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, documents=make_document_table([]), labels=LABEL_TABLE.slice(0, 0)
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_pickled_task_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['spoolwatch'] = None; print(len(pickle.load(sys.stdin.buffer)('a b')))"
    pickled_task = cloudpickle.dumps(MinHash().shingles)
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=pickled_task, capture_output=True
        ).stdout
        == b"1\n"
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, sample_dir, tmp_path, monkeypatch
):
    def keep_even_ids(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id % 2 = 0")

    def keep_low_ids(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id < 6")

    def fail_on_high_ids(spark, docs_df, sf_dir):
        return docs_df.filter("assert_true(doc_id < 6, 'lost on purpose') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", keep_even_ids), ("second", fail_on_high_ids)],
    )
    with pytest.raises(Exception, match="lost on purpose"):
        corpus_pipeline.resume(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail_on_high_ids), ("second", keep_low_ids)],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.resume(spark, folder, str(tmp_path)).collect()
    ) == [0, 2, 2, 4]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.resume(spark, sample_dir, str(tmp_path))
