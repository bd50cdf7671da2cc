"""Tests for the built-in corpus queries and pipeline, using sample tables plus edge-case rows."""

import hashlib
import random
import shutil

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from epipanel.llm import queries, queries_sql
from epipanel.llm.corpus import store
from epipanel.llm.tokenization import read_model
from epipanel.sources.catalog import load
from tests.llm.support import (
    index_documents_by_id,
    find_connected_components,
    find_duplicate_positions,
    find_jaccard_pairs,
    generate_edge_case_rows,
    shingle_sets,
)
from tests.llm.test_pii import PATTERNS, expected_pii_spans
from tests.support import assert_rows_equal, data_dir, rows_of


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("corpus")
    source_dir = data_dir("sf0.001")
    for name in "labels", "benchmark":
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    docs = pq.read_table(f"{source_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": -n, "text": text}
        for n, text in enumerate([None, "", " a\t\tb "], start=1)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_cases, docs.schema)])
    pq.write_table(docs, target_dir / "documents.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def texts(folder):
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return index_documents_by_id(zip(docs["doc_id"], docs["text"]))


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_windows", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, folder, name):
    expected_df = spark.createDataFrame(
        run_sql(getattr(queries_sql, name.upper()), folder)
    )
    actual_df = getattr(queries, name)(spark, folder)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df)


def test_repeated_bytes_match_brute_force(spark, folder, texts):
    doc_bytes = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = []
    for doc_id, removed in find_duplicate_positions(
        doc_bytes, 200, keep_first=False
    ).items():
        retained = bytes(
            byte for pos, byte in enumerate(doc_bytes[doc_id]) if pos not in removed
        )
        n_spans = sum(pos - 1 not in removed for pos in removed)
        digest = hashlib.sha256(retained)
        expected.append(
            (doc_id, len(doc_bytes[doc_id]), len(removed), n_spans, digest.hexdigest())
        )
    assert rows_of(queries.repeated_bytes(spark, folder)) == expected


def test_personal_data_includes_rule_based_spans_and_ignores_plain_prose(
    spark, folder, texts
):
    rows = rows_of(queries.personal_data(spark, folder))
    assert [row[0] for row in rows] == list(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = expected_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert (
            not spans or any(map(str.isdigit, texts[doc_id])) or "AKIA" in texts[doc_id]
        )


def test_all_documents_pass_tokenizer_parity_and_round_trip_checks(
    spark, folder, texts
):
    tokens_df = queries.piece_tokens(spark, folder)
    assert rows_of(tokens_df, "doc_id", "parity", "round_trip") == [
        (i, True, True) for i in texts
    ]


def test_each_stage_processes_previous_stage_output(spark, folder):
    edge_cases = [
        row for row in generate_edge_case_rows(random.Random(1), 1000) if row[0] != -6
    ]
    edge_cases_df = spark.createDataFrame(edge_cases, "doc_id long, text string")
    docs_df = load(spark, folder, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    stage_dfs = [
        docs_df.selectExpr("*", "1 AS quality", "2 AS contamination", "3 AS spans")
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduped, decontaminated, redacted, _ = (
        rows_of(df, "doc_id", "text") for df in stage_dfs
    )

    keep_flags = dict(rows_of(queries.quality_scores(spark, folder), "doc_id", "keep"))
    assert {doc_id: doc_id in dict(filtered) for doc_id in keep_flags} == keep_flags
    roots = find_connected_components(
        index_documents_by_id(filtered),
        find_jaccard_pairs(shingle_sets(index_documents_by_id(filtered))),
    )
    assert [doc_id for doc_id, _ in deduped] == sorted(set(roots.values()))
    overlaps = run_sql(queries_sql.BENCHMARK_OVERLAP, folder).to_pylist()
    contaminated_ids = {row["doc_id"] for row in overlaps if row["contaminated"]}
    assert decontaminated == [row for row in deduped if row[0] not in contaminated_ids]
    assert (
        len(keep_flags) + len(edge_cases)
        > len(filtered)
        > len(deduped)
        > len(decontaminated)
        == len(redacted)
    )
    assert any(expected_pii_spans(text or "") for _, text in decontaminated)
    assert not any(expected_pii_spans(text or "") for _, text in redacted)
    reference = SentencePieceProcessor(model_proto=read_model())
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in redacted]
    assert rows_of(stage_dfs[-1], "doc_id", "token_ids") == expected


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in "documents", "labels", "benchmark":
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns[-2:], result_df.count()) == (["token_ids", "n_tokens"], 0)
