import pytest

from leadmill.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import collect_ordered_by_doc_id, numbered, prose, table
from tests.samples import collect_sorted_tuples


@pytest.mark.parametrize(
    ("window", "minimiser_words", "bucket_limit"),
    [(12, 4, 1000), (12, 4, 3), (5, 9, 1), (35, 10, 20)],
)
def test_removal_matches_brute_force_with_and_without_oversized_buckets(
    spark, window, minimiser_words, bucket_limit
):
    passage = prose(0, 40)
    texts = [f"{prose(n, n % 50)} {passage}\t{prose(-n, n % 7)}" for n in range(1, 80)]
    texts += [prose(n, 150, 2) for n in range(100, 110)]
    texts += [
        "la " * 2000,
        prose(200, 9) + " " + "a b c " * 30,
        *[prose(201, window)] * 2,
        *[prose(202, window - 1)] * 2,
    ]
    texts += [
        passage.upper(),
        None,
        "",
        " \n",
        f"{prose(203, 60_000)} {prose(203, 100)}",
    ]
    cleaned_df = remove_repeated_passages(
        numbered(spark, texts), window, minimiser_words, bucket_limit
    )
    actual = collect_ordered_by_doc_id(cleaned_df, "text", "n_words", "n_removed")
    expected = brute_force.remove_repeated_ngrams(texts, window)
    assert [
        (brute_force.spaced_words(text), n_words - n_removed)
        for text, n_words, n_removed in actual
    ] == [(words, len(words)) for words in expected]


def test_preserves_whitespace_and_allows_duplicate_or_null_ids(spark):
    rows = [
        (1, "Für\n\ndich a b c und  mich\n"),
        (1, "x a  b\nc"),
        (None, "p q r"),
        (None, "p q r"),
        (2, None),
        (3, " k "),
    ]
    cleaned_df = remove_repeated_passages(
        table(spark, rows).selectExpr("*", "0 AS plan", "'old' AS n_removed"), 3, 2
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "plan", "n_removed", "removed_spans"
    ) == [
        *[(None, "", 0, 3, [(0, 3)])] * 2,
        (1, "Für\n\ndich und  mich\n", 0, 3, [(2, 5)]),
        (1, "x", 0, 3, [(1, 4)]),
        (2, None, 0, 0, []),
        (3, " k ", 0, 0, []),
    ]
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_text_is_shuffled_only_once(spark, data_dir, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    )
    cleaned_df.collect()
    cleaned_df.explain()
    assert "ReusedExchange [doc_id" in capsys.readouterr().out
