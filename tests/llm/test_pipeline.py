"""Test that every stage of the corpus pipeline takes effect. Injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgerlift.llm import queries
from ledgerlift.storage import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, read_table_rows


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes or name == "packing"
        results[name] = docs.collect()
    return results


def test_each_stage_handles_its_injected_document(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    high_quality = [
        text for n, text in texts if labels.get(n) == 1 and 1500 < len(text) < 3000
    ]
    text_a, text_b, text_c = (
        " ".join(text.split(" ")[::-1]) for text in high_quality[:3]
    )
    benchmark_text = max(
        (text for (text,) in read_table_rows(sample_dir, "benchmark", "text")), key=len
    )
    cases = {
        1001: text_a,
        1002: "BUY!! " * 200,
        1003: text_a.replace(" ", "  ", 1),
        1004: f"{text_b} {benchmark_text}",
        1005: f"{text_c} ann@example.test",
    }
    rows = [(n, text, "en", "made up", len(text)) for n, text in cases.items()]
    docs = queries.read(spark, sample_dir)
    injected_df = spark.createDataFrame(rows, docs.schema)
    results = run_pipeline_stages(spark, docs.union(injected_df), sample_dir)

    remaining_ids = [
        sorted({row.doc_id for row in rows} & set(cases)) for rows in results.values()
    ]
    assert remaining_ids == [
        [1001, 1003, 1004, 1005],
        [1001, 1004, 1005],
        *[[1001, 1005]] * 3,
    ]
    masked_by_id = {row.doc_id: row for row in results["personal_data"]}
    assert masked_by_id[1005].text.endswith(" [EMAIL]")
    assert all(row.n_chars == len(row.text) for row in masked_by_id.values())
    assert {row.doc_id for row in results["packing"]} == set(masked_by_id)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_handles_edge_case_rows_and_empty_input(spark, sample_dir, rows):
    results = run_pipeline_stages(
        spark, make_docs_df(spark, rows, clashing=True), sample_dir
    )
    packed_ids = Counter(row.doc_id for row in results["packing"] if row.piece == 0)
    assert packed_ids == Counter([1, None, -5, 6, 6, 7, 8, 2**40] if rows else [])


def test_run_applies_all_stages(spark, sample_dir):
    retained_count = corpus_pipeline.run(spark, sample_dir).filter("piece = 0").count()
    assert 0.6 < retained_count / queries.read(spark, sample_dir).count() < 0.9
