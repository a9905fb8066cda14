"""Tests for reading CSV and Parquet files. The malformed files are synthetic test data."""

import csv as python_csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.plans import csv_drop
from starloom.schemas import DOUBLE, INT, ORDERS, STRING, Table
from starloom.session import default_settings
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources import csv
from starloom.sources.parquet import read_with_schema_drift
from tests.compare import assert_same_rows
from tests.rows import parse_timestamp, create_df, write_parquet_file


def create_files_df(spark, contents):
    return create_df(spark, "file_name string, content string", contents.items())


def test_read_csv_keeps_untrimmed_strings_and_pads_short_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffid,note.x\r\n007," a,""b""\nc"\r\nN/A,""\r\n\r\n8\r\n', newline=""
    )
    df = csv.read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "note.x"]
    assert_same_rows(df, [("007", ' a,"b"\nc'), (None, None), ("8", None)])


def test_read_csv_raises_on_missing_file(spark, folder):
    with pytest.raises(FileNotFoundError):
        csv.read_csv(spark, f"{folder}/absent.csv")


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ("id,amount\n2,12,50\n", "more than 2 cells"),
        ("amount,id\n", "header does not conform"),
    ],
)
def test_read_csv_raises_on_misaligned_columns(spark, tmp_path, second, complaint):
    (tmp_path / "a.csv").write_text("id,amount\n" + "1,5\n" * 9)
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        csv.read_csv(spark, str(tmp_path)).collect()


def test_column_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "whole,gaps,fraction,odd,day\n1,1,1,1,2024-01-15\n +2 ,NA,2.5,12d,2024-01-16\n"
    )
    raw_df = csv.read_csv(spark, str(tmp_path), multi_line=False)
    typed_df = csv.cast_columns(raw_df, csv.infer_column_types(raw_df))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(
        typed_df,
        [(1, 1.0, 1.0, "1", "2024-01-15"), (2, None, 2.5, "12d", "2024-01-16")],
    )


@given(
    files=st.lists(
        st.lists(st.lists(st.text('a,"\r\n 😀'), min_size=1, max_size=3), max_size=6),
        min_size=20,
    )
)
def test_csv_writer_output_round_trips(spark, files):
    contents = {}
    for index, records in enumerate(files):
        python_csv.writer(
            buffer := io.StringIO(), lineterminator="\r\n"[index % 2 :]
        ).writerows([[*"xyz"], *records])
        contents[str(index)] = buffer.getvalue()
    expected = [
        (str(index), [*"xyz"], records, None) for index, records in enumerate(files)
    ]
    assert_same_rows(csv.parse_drop_files(create_files_df(spark, contents)), expected)


def test_large_file_and_field_are_not_truncated(spark):
    content = 'note\n"' + 'a""\n' * 100_000 + '"\n' + '"b"\n' * 100_000
    (parsed,) = csv.parse_drop_files(
        create_files_df(spark, {"long": content})
    ).collect()
    assert (parsed.rejection, parsed.records) == (
        None,
        [['a"\n' * 100_000], *[["b"]] * 100_000],
    )


def test_rejected_files_include_rejection_reason(spark):
    reasons = {
        "\ufeff\r\n\n": "no_header",
        "amount,Amount \n1,2": "duplicate_column",
        'a\n"open': "broken_quoting",
        'a\n"x"y': "broken_quoting",
        "a,b\n1,2\n1,2,": "overlong_record",
    }
    files_df = create_files_df(
        spark, {content: content for content in [*reasons, "a,b\n1"]}
    )
    assert_same_rows(
        csv.rejected_files(csv.parse_drop_files(files_df)), reasons.items()
    )


def test_drop_folder_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeff Order Id ,AMOUNT,note\nE1,5,x\n")
    (tmp_path / "b.csv").write_text('amount,order_id\n"NA",E2\n7\n')
    orders_df = csv_drop.order_cells(
        csv.accepted_files(
            csv.parse_drop_files(csv.read_drop_files(spark, str(tmp_path)))
        )
    )
    expected = [("E1", "5", None), ("E2", None, None), (None, "7", None)]
    assert_same_rows(orders_df.select("order_id", "amount", "price"), expected)


def test_parquet_with_schema_drift_is_cast_to_declared_types(spark, folder):
    tz_aware_df = spark.range(1).select(
        F.lit("O1").alias("ORDER_ID"),
        F.timestamp_seconds(F.lit(86_400)).alias("order_date"),
    )
    tz_aware_df.write.parquet(f"{folder}/zoned")
    string_date_rows = [(1, 2, "2024-01-15T10:00:00.25"), (1, 2**40, "x")]
    create_df(
        spark, "extra int, quantity long, order_date string", string_date_rows
    ).write.parquet(f"{folder}/texts")

    orders_df = read_with_schema_drift(
        spark, [f"{folder}/zoned", f"{folder}/texts"], ORDERS
    )
    assert orders_df.schema == ORDERS.schema
    expected = [
        ("O1", None, parse_timestamp("1970-01-02")),
        (None, 2, parse_timestamp("2024-01-15 10:00:00.25")),
        (None, None, None),
    ]
    assert_same_rows(orders_df.select("order_id", "quantity", "order_date"), expected)


@pytest.mark.parametrize("multi_line", [None, False, True])
def test_read_csv_supports_any_action_and_validates_despite_column_pruning(
    spark, tmp_path, multi_line
):
    (tmp_path / "good.csv").write_text("id,amount,discount\n1,5,0.1\n2\n")
    df = csv.read_csv(spark, str(tmp_path / "good.csv"), multi_line)
    assert df.count() == 2 and not df.isEmpty()
    assert_same_rows(df.select("discount"), [("0.1",), (None,)])
    assert ParquetWarehouse(spark, str(tmp_path / "warehouse")).write(df, "orders")

    (tmp_path / "bad.csv").write_text("id,amount,discount\n2,12,50,\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="more than 3 cells"):
        csv.read_csv(spark, str(tmp_path / "bad.csv"), multi_line).select(
            "discount"
        ).collect()


def test_large_csv_is_split_into_partitions_alongside_multiline_file(spark, tmp_path):
    (tmp_path / "large [1] 100%.csv").write_text("id,note\n" + '1,"a,b"\n' * 20_000)
    (tmp_path / "small one.csv").write_text('id,note\n2,"a\nb"\n')
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = csv.read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(df.groupBy("note").count(), [("a,b", 20_000), ("a\nb", 1)])


@pytest.mark.parametrize(
    ("quantity_type", "quantities"), [(INT, [2, None]), (DOUBLE, [2.0, 2.5])]
)
def test_merges_parquet_files_with_different_schemas_in_one_folder(
    spark, folder, quantity_type, quantities
):
    columns_a = {"order_id": STRING, "quantity": INT}
    columns_b = {"Amount": DOUBLE, "quantity": quantity_type}
    write_parquet_file(
        f"{folder}/a.parquet",
        Table("a", columns_a),
        [{"order_id": "O1", "quantity": 1}],
    )
    write_parquet_file(
        f"{folder}/b [2].parquet",
        Table("b", columns_b),
        [{"Amount": 5.0, "quantity": quantity} for quantity in quantities],
    )
    orders_df = read_with_schema_drift(spark, [folder], ORDERS).select(
        "order_id", "amount", "quantity"
    )
    assert_same_rows(orders_df, [("O1", None, 1), (None, 5.0, 2), (None, 5.0, None)])
