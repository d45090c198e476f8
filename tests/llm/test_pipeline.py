"""End-to-end tests for the corpus pipeline. All documents, insults and PII are synthetic."""

import corpus_pipeline
from leadmill.session import create_local_df
from tests.llm.samples import replace_random_words, prose
from tests.samples import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
BENCHMARK_QUESTION = "which river flows through the old town and past the castle walls"
DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")


def write_tables(spark, output_dir, rows):
    documents = [
        (doc_id, text, None, source, text and len(text) or 0, "own")
        for doc_id, text, source in rows
    ]
    create_local_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_local_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    original, clean_text, long_text = (
        prose(seed, size).translate(DIGITS_TO_LETTERS)
        for seed, size in enumerate([100, 30, 80_000])
    )
    rows = [
        (1, original, "a"),
        (2, replace_random_words(original, 0, 1), "a"),
        (3, original, "b"),
        (4, "you stupid moron", "a"),
    ]
    rows += [
        (5, f"{clean_text} {BENCHMARK_QUESTION}", "b"),
        (6, BENCHMARK_QUESTION, "b"),
        (7, "Write to kim@example.org soon", None),
    ]
    write_tables(
        spark,
        tmp_path,
        [*rows, rows[-1], (8, None, "a"), (9, "", "b"), (None, long_text, None)],
    )

    documents_df, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            documents_df.dtypes == create_local_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        )
        stage(spark, documents_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(documents_df, "doc_id")]
        )
    assert ids_by_stage[:4] == [
        [None, 1, 2, 3, 5, 6, 7, 7, 8, 9],
        [None, 1, 5, 6, 7, 8, 9],
        *[[None, 1, 5, 7, 8, 9]] * 2,
    ]
    expected_texts = {
        None: long_text,
        1: original,
        5: clean_text,
        7: "Write to [EMAIL] soon",
        8: None,
        9: "",
    }
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_texts.items()
    ]
    assert (
        collect_sorted_tuples(
            documents_df.filter("epoch = 0"), "doc_id", "text", "n_chars"
        )
        == expected
    )
    assert collect_sorted_tuples(documents_df, "position") == [
        (position,) for position in range(documents_df.count())
    ]


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
