"""Tests that corpus pipeline stages are applied in order and that every query handles empty input."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from lendmart.llm import pii, quality, queries, secret_scan
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
)
from tests.test_scale import simulate_executor_loss

QUERIES = [
    queries.personal_data,
    queries.secrets,
    queries.token_counts,
    queries.packing_plan,
    queries.quality_verdicts,
    queries.token_store,
    queries.near_duplicates,
    queries.contamination,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def write_data_dir(spark, data_dir, rows, benchmark_items=()):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, encode):
    benchmark_item = generate_text(30, 99)
    rows = [(doc_id, generate_text(900, 10 + doc_id)) for doc_id in range(20)]
    rows += [
        (20, generate_text(200, 40).replace(" ", "$$$ ")),
        (21, rows[0][1].capitalize() + " end"),
        (22, f"{generate_text(100, 41)} {benchmark_item}"),
        (23, f"{generate_text(100, 42)} ann@example.org"),  # Synthetic email address.
        (24, None),
        rows[1],
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, [benchmark_item])
    plan_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == queries.read_documents(spark, data_dir).dtypes
        for stage_df in stage_dfs
    )
    for stage_df, extra_ids in zip(stage_dfs, [[1, 21, 22, 23], [22, 23], [23], [23]]):
        assert collect_row_counts(stage_df, "doc_id") == Counter(
            (doc_id,) for doc_id in [*range(20), *extra_ids]
        )
    expected_texts = dict(rows[:20]) | {23: f"{generate_text(100, 42)} [EMAIL]"}
    assert collect_row_counts(stage_dfs[-1], "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert collect_by_doc_id(
        plan_df.groupBy("doc_id").sum("length"), "sum(length)"
    ) == {doc_id: len(encode(text)) + 1 for doc_id, text in expected_texts.items()}


@pytest.mark.parametrize(("stage", "n_rows"), [(0, 5), (1, 10), (2, 14), (3, 14)])
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, corpus_dir, stage, n_rows
):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes and len(result_df.collect()) == n_rows


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_data_dir(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "operator",
    [secret_scan.find_secrets, quality.drop_low_quality, pii.redact_personal_data],
)
def test_native_operators_avoid_text_shuffles_and_python_udfs(spark, capsys, operator):
    operator(make_documents_from_texts(spark, [generate_text(60, 1)])).explain(
        "formatted"
    )
    assert not re.search(
        r"\) Exchange\nInput .*\b(text|row)#|Python|Pandas|MapInArrow",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.contamination],
    ids=lambda query: query.__name__,
)
def test_results_survive_executor_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    expected = Counter(result_df.collect())
    simulate_executor_loss(spark)
    assert Counter(result_df.collect()) == expected
