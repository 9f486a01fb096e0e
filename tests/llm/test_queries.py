"""Tests for the built-in corpus queries and the pipeline on sample and edge-case tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from plantwatch.llm import queries, queries_sql
from plantwatch.llm.tokenizer import Encoder, read_tokenizer
from plantwatch.storage.scratch import materialize_as_parquet
from tests.compare import to_sorted_rows, assert_results_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
)
from tests.samples import make_df

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.fixture
def sample(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture
def ask(sample):
    """Return a DuckDB SQL runner for the sample tables and an optional Spark result named `found`."""

    def run_sql(sql: str, result_df=None) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
            if result_df is not None:
                connection.register("found", result_df.toArrow())
            return connection.sql(sql).to_arrow_table()

    return run_sql


def test_similar_documents_match_reference_sql(spark, sample, ask):
    assert_results_equal(
        queries.similar_documents(spark, sample), ask(queries_sql.SHINGLE_COMPONENTS)
    )


def test_quality_counts_match_reference_sql_and_verdicts_match_labels(
    spark, sample, ask
):
    actual = queries.quality_verdicts(spark, sample)
    expected = ask(queries_sql.QUALITY_COUNTS)
    assert_results_equal(actual.select(expected.column_names), expected)
    accuracy_sql = """SELECT avg((kept = quality)::INT) FROM found NATURAL JOIN labels
        WHERE n_words >= 50"""
    assert to_sorted_rows(ask(accuracy_sql, actual))[0][0] >= 0.98


def test_nearest_neighbours_have_exact_scores_and_high_recall(spark, sample, ask):
    recall_sql = f"""SELECT count(*) FILTER (abs(e.score - f.score) < 1e-12) / count(*)
        FROM ({queries_sql.EXACT_NEIGHBOURS}) e LEFT JOIN found f USING (query_id, vec_id)"""
    assert (
        to_sorted_rows(ask(recall_sql, queries.nearest_neighbours(spark, sample)))[0][0]
        >= 0.9
    )


@pytest.mark.parametrize(
    ("query", "is_right", "least"),
    [
        (queries.toxicity_scores, "predicted = toxic", 0.93),
        (queries.predicted_languages, "lang_pred = lang AND NOT rejected", 0.98),
        (queries.language_model_scores, "score > base_score", 0.8),
    ],
)
def test_models_meet_minimum_accuracy_on_held_out_documents(
    spark, sample, ask, query, is_right, least
):
    accuracy_sql = f"""SELECT avg(({is_right})::INT) FROM found JOIN documents USING (doc_id)
        LEFT JOIN labels USING (doc_id) WHERE held_out"""
    assert to_sorted_rows(ask(accuracy_sql, query(spark, sample)))[0][0] >= least


def test_main_text_matches_article_element(spark, sample, ask):
    article_html_expr = "regexp_extract(html, '(?s)<article>.*</article>')"
    article_text_expr = rf"regexp_replace({article_html_expr}, '<.*?>|\s', '', 'g')"
    mismatches_sql = rf"""SELECT page_id FROM pages LEFT JOIN found USING (page_id)
        WHERE regexp_replace(text, '[&<>"''\s]', '', 'g')
            IS DISTINCT FROM regexp_replace({article_text_expr}, '&#?\w+;|''', '', 'g')"""
    assert (
        to_sorted_rows(ask(mismatches_sql, queries.page_main_text(spark, sample))) == []
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, sample, ask):
    per_source_sql = """SELECT sum(size)::BIGINT, max(source_size), max(target), sum(taken)::BIGINT,
        max(size) FROM found JOIN documents USING (doc_id) GROUP BY source"""
    source_sizes, reported_sizes, targets, selected_sizes, max_doc_sizes = np.transpose(
        to_sorted_rows(ask(per_source_sql, queries.source_mix(spark, sample)))
    )
    assert (source_sizes == reported_sizes).all() and (
        targets <= 2 * source_sizes
    ).all()
    assert targets.sum() == pytest.approx(1.5 * source_sizes.sum())
    assert (abs(selected_sizes - targets) <= max_doc_sizes / 2 + 1).all()


def test_piece_checksums_match_tokenizer_output(spark, sample, ask):
    encoder = Encoder(read_tokenizer(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in to_sorted_rows(ask("SELECT doc_id, text FROM documents")):
        token_ids = np.array([*encoder.ids(text), 0], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(token_ids[start : start + 2048]))
            for start in range(0, len(token_ids), 2048)
        ]
    actual = queries.packed_pieces(spark, sample)
    assert to_sorted_rows(actual.select("doc_id", "start", "ids_crc32")) == expected


def test_each_stage_consumes_previous_stage_output(spark, sample):
    edge_cases = [
        (-n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    edge_cases = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*edge_cases, *edge_cases, (None, "the and of to", "en", None, None)],
    )
    docs = queries.read_corpus_table(spark, sample).union(edge_cases)
    docs = with_conflicting_columns(docs, "score", "copies", "component_id", "ids")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    rows_by_stage = {"input": Counter(to_sorted_rows(docs))}
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, sample), name)
        rows_by_stage[name] = Counter(to_sorted_rows(docs))
    assert (
        rows_by_stage["input"]
        > rows_by_stage["toxicity"]
        > rows_by_stage["language_id"]
        > rows_by_stage["near_duplicates"]
    )
    assert (
        len({row[1] for row in rows_by_stage["near_duplicates"]})
        == rows_by_stage["near_duplicates"].total()
    )
    assert set(rows_by_stage["source_mix"]) < set(rows_by_stage["near_duplicates"])
    assert set(rows_by_stage["source_mix"].values()) == {1, 2}
    first_pieces = packing_stage(spark, docs, sample).filter("piece = 0")
    assert to_sorted_rows(first_pieces.select("doc_id")) == to_sorted_rows(
        docs.select("doc_id")
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
