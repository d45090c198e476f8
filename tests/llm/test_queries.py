"""Validate full-table queries against reference SQL where possible, otherwise against labels or brute force."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadmill.llm import queries, queries_sql
from leadmill.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.samples import collect_ordered_by_doc_id
from tests.samples import collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    """Return a directory of the full tables with null, empty, whitespace-only and duplicate texts appended."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, column in {
        "documents": "text",
        "benchmark": "text",
        "pages": "html",
    }.items():
        table = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        texts = [None, None, "", " \t\n", table[column][0].as_py()]
        edge_case_rows = [
            {table.column_names[0]: -i, column: text} for i, text in enumerate(texts, 1)
        ]
        augmented_table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(augmented_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="benchmark"
        ),
        pytest.param(
            queries.near_duplicate_components,
            queries_sql.NEAR_DUPLICATE_COMPONENTS,
            id="near copies",
        ),
        pytest.param(
            queries.repeated_passage_removal,
            queries_sql.REPEATED_PASSAGE_REMOVAL,
            id="passages",
        ),
        pytest.param(
            queries.archived_captures, queries_sql.ARCHIVED_CAPTURES, id="archives"
        ),
        pytest.param(
            queries.document_licenses, queries_sql.CITED_LICENSES, id="licences"
        ),
        pytest.param(
            queries.page_main_texts, queries_sql.MARKED_ARTICLE_TEXTS, id="pages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    expected = run_sql(sql, folder)
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = (
        queries.toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): count
        for toxic, predicted, count in held_out_df.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1]
        + confusion_matrix.get((1, 0), 0)
        + confusion_matrix.get((0, 1), 0)
    )
    assert (
        queries.read_training_labels(spark, dataset_dir)
        .join(held_out_df, "doc_id")
        .isEmpty()
    )


def test_mixture_includes_all_documents_with_contiguous_positions(spark, folder):
    mixture_df = queries.source_mixture(spark, folder)
    summary = mixture_df.agg(
        F.count_distinct("doc_id"), F.count_distinct("position"), F.max("position") + 1
    ).first()
    assert tuple(summary) == (
        read_table(spark, folder, "documents").count(),
        mixture_df.count(),
        mixture_df.count(),
    )


def test_neighbours_meet_target_recall(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    exact_pairs = {
        tuple(row.values())
        for row in run_sql(queries_sql.EXACT_NEIGHBOURS, dataset_dir).to_pylist()
    }
    actual_pairs = collect_sorted_tuples(
        queries.embedding_neighbours(spark, dataset_dir), "query_id", "vec_id"
    )
    assert len(actual_pairs) == len(exact_pairs)
    assert len(exact_pairs.intersection(actual_pairs)) >= 0.9 * len(exact_pairs)


def test_personal_data_spans_include_every_pattern_match(spark, folder):
    actual = collect_ordered_by_doc_id(
        queries.personal_data_spans(spark, folder),
        "spans",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
    )
    for text, (spans, *counts) in zip(
        collect_ordered_by_doc_id(read_table(spark, folder, "documents"), "text"),
        actual,
        strict=True,
    ):
        matches = brute_force.find_pii_spans(text)
        assert counts == [
            sum(match[2] == kind for match in matches)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert {f"{kind}:{start}:{end}" for start, end, kind in matches} <= set(
            spans.split(",")
        )
