import math
from datetime import date

import pytest
from pyspark.errors import PySparkException

from leadmill import session
from leadmill.errors import OutputError, SchemaError, SourceError
from leadmill.plans.exports import export_csv
from leadmill.session import create_local_df
from leadmill.sources.database import DatabaseTable
from leadmill.sources.outputs import write_result
from leadmill.sources.storage import RESULT_MARKER, StoragePath
from leadmill.sources.tables import read_source
from tests.samples import collect_sorted_tuples, write_text


def test_csv_export_round_trips_values(spark, tmp_path):
    notes = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\rlf\r\n",
        "\\",
        '\\"',
        "NA",
        "#hash",
        "🙂 é",
        "\t",
    ]
    notes += ["long " * 10_000, "nul\0byte", "\ufeffmark", "ends in cr\r"]
    amounts = [0.1 + 0.2, 1e-300, math.inf, -math.inf, 123456789.123456789]
    data = [
        (note, 2**62 + index, amounts[index % len(amounts)])
        for index, note in enumerate(notes)
    ]
    blank_rows = [("", None, math.nan), (None, None, None)]
    df = create_local_df(
        spark, data + blank_rows, "note string, id bigint, amount double"
    )
    assert collect_sorted_tuples(export_csv(spark, df, str(tmp_path / "out"))) == [
        (None, None, None)
    ] * 2 + sorted(data)


@pytest.mark.parametrize("name", ["result", "result.csv"])
def test_write_result_overwrites_previous_result_but_not_unrelated_files(
    spark, tmp_path, name
):
    write_result(spark.range(5), str(tmp_path / name))
    assert collect_sorted_tuples(
        write_result(spark.range(1), str(tmp_path / name))
    ) == [(0,)]

    write_text(tmp_path / "other" / name / "precious.txt", "keep")
    with pytest.raises(OutputError, match="choose another location"):
        write_result(spark.range(1), str(tmp_path / "other" / name))
    assert (tmp_path / "other" / name / "precious.txt").exists()


def test_interrupted_write_can_be_retried(spark, tmp_path, monkeypatch):
    original_write_json = StoragePath.write_json

    def fail_on_marker_write(location, content):
        if location.path.endswith(RESULT_MARKER):
            raise InterruptedError
        original_write_json(location, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "write_json", fail_on_marker_write)
        write_result(spark.range(5), str(tmp_path / "result"))
    assert collect_sorted_tuples(
        write_result(spark.range(1), str(tmp_path / "result"))
    ) == [(0,)]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["result"]


@pytest.mark.parametrize("broken", ['10,"Banking, Inv', "10,Banking, Investment"])
def test_csv_record_with_unclosed_quote_or_extra_fields_raises_source_error(
    spark, tmp_path, broken
):
    # The malformed lines are synthetic. They must fail the read rather than drop or shift rows.
    lines = [broken if number == 10 else f"{number},Pune" for number in range(100)]
    write_text(tmp_path / "a.csv", "\n".join(["Lead Number,City", *lines]))
    with pytest.raises(
        SourceError,
        match="1 badly quoted or overlong records, such as line 12 of a.csv",
    ):
        read_source(spark, str(tmp_path / "a.csv"))
    with pytest.raises(SourceError, match="never closed|overlong"):
        read_source(spark, f"csv-multiline:{tmp_path}")


def test_multiline_csv_export_round_trips_with_small_input_partitions(
    spark, tmp_path, configure
):
    data = [(number, f'line\n\n"{number}"\r\nend') for number in range(200)]
    export_csv(
        spark,
        create_local_df(spark, data, "lead_number bigint, notes string"),
        str(tmp_path / "out.csv"),
    )
    configure("spark.sql.files.maxPartitionBytes", "500")
    assert collect_sorted_tuples(read_source(spark, str(tmp_path / "out.csv"))) == data


def test_mismatched_csv_headers_raise_schema_error(spark, tmp_path):
    write_text(tmp_path / "a.csv", "City,Country\nPune,India\n")
    write_text(tmp_path / "b.csv", "Country,City\nIndia,Pune\n")
    with pytest.raises(SchemaError, match="same readable header"):
        read_source(spark, f"csv:{tmp_path}")


def test_csv_read_normalizes_column_names_nulls_and_types(spark, tmp_path):
    header = "Row Id,Total Visits,City,Budget (est.),Code"
    write_text(
        tmp_path / "a.csv", f'{header}\n1,3.0,007,1.5,"a\n""b"""\n2,NA,N/A,2,7\n'
    )
    df = read_source(spark, f"csv-multiline:{tmp_path}/a.csv")
    assert df.columns == ["row_id", "total_visits", "city", "budget_(est.)", "code"]
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "double",
        "string",
    ]
    assert collect_sorted_tuples(df) == [
        (1, 3, "007", 1.5, 'a\n"b"'),
        (2, None, None, 2.0, "7"),
    ]


def test_invalid_csv_number_raises_error_with_column_name(spark, tmp_path):
    write_text(tmp_path / "a.csv", "Total Visits\nmany\n")
    with pytest.raises(PySparkException, match="Not a bigint in total_visits: many"):
        read_source(spark, f"csv:{tmp_path}").collect()


@pytest.mark.parametrize(
    "source", ["", "/no/such/table", "/no/such/file.csv", "table:no_such_table"]
)
def test_unreadable_source_raises_source_error(spark, source):
    with pytest.raises(SourceError):
        read_source(spark, source)


def test_database_error_does_not_leak_credentials(spark):
    # The password is a dummy test value.
    table = DatabaseTable(
        "jdbc:unknown://nowhere?password=made-up", "leads", {"password": "made-up"}
    )
    with pytest.raises(SourceError, match="leads") as exc_info:
        read_source(spark, table)
    assert "made-up" not in str(exc_info.value)


def test_table_too_large_to_localize_stays_distributed_without_losing_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TABLE_ROWS", 10)
    small_df = session.localize_or_checkpoint(spark.range(10))
    large_df = session.localize_or_checkpoint(spark.range(11))
    assert (
        small_df.isLocal(),
        small_df.count(),
        large_df.isLocal(),
        large_df.count(),
    ) == (True, 10, False, 11)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = session.make_scratch_path(spark, "job")
    second_path = session.make_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(session.get_shared_dir(spark))
