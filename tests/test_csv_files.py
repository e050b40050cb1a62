"""Test reading and writing CSV files. All file contents are synthetic."""

import gzip
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerspark.schemas import LEDGER, MissingColumnError
from ledgerspark.session import session_settings
from ledgerspark.sources import csv_files
from tests.helpers import values, write_text

HEADER = "Date,Transaction_ID,Account_Code,Account_Name,Description,Debit,Credit,Department,Notes"


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        '"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
    ]
    texts += ["\tx\xa0", "NA", "null", "a\x00b", "𐐨振", "x" * 100_000, "\ufeffx"]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, n int, z string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert (
        sorted(
            csv_files.read_csv(spark, str(tmp_path / "out"), df.schema).collect(),
            key=lambda r: r.n,
        )
        == df.collect()
    )


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    text = f'\ufeff{HEADER}\r\n1/2/2024,T1,0400,"A, ""B""",12" box, 5 ,,,x\r\n\r\n1/3/2024,T2\r\n'
    path = write_text(tmp_path / "ledger.csv", text)
    rows = sorted(csv_files.read_export(spark, path, LEDGER).collect())
    assert rows == [
        (1, "1/2/2024", "T1", "0400", 'A, "B"', '12" box', " 5 ", None, None, "x"),
        (2, "1/3/2024", "T2", *[None] * 7),
    ]


def test_lines_are_numbered_by_file_and_position_across_splits(spark, tmp_path):
    for name, start in [("b.csv", 500), ("a.csv", 0), ("c.csv", 1000)]:
        write_text(
            tmp_path / name, "n\n" + "".join(f"{start + n + 1}\n" for n in range(500))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = csv_files.read_export(spark, str(tmp_path))
        assert sorted((row.line_id, int(row.n)) for row in df.collect()) == [
            (n, n) for n in range(1, 1501)
        ]


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_preserves_line_order_across_files(spark, tmp_path, split_bytes):
    for file_index in range(20):
        transaction_ids = range(100 * file_index, 100 * file_index + 100)
        text = HEADER + "".join(f"\n1/2/2024,{txn_id}" for txn_id in transaction_ids)
        write_text(tmp_path / f"May {file_index:02} 100%.csv", text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = csv_files.read_export(spark, str(tmp_path), LEDGER)
        assert values(df, "transaction_id", "line_id") == [str(n) for n in range(2000)]
        assert df.select("line_id").distinct().count() == 2000


def test_preserves_explicit_line_ids_and_tolerates_repeated_header(spark, tmp_path):
    path = write_text(tmp_path / "x.csv", "line_id,memo\n7,a\nline_id,memo\n3,b\n")
    df = csv_files.read_export(spark, path, order_column="line_id")
    assert df.collect() == [(7, "a"), (None, "memo"), (3, "b")]


def test_source_line_id_column_is_renamed_to_avoid_collision(spark, tmp_path):
    path = write_text(tmp_path / "x.csv", "line_id,memo\nL0,a\n")
    assert csv_files.read_export(spark, path).first().asDict() == {
        "line_id": 1,
        "line_id (1)": "L0",
        "memo": "a",
    }


def test_header_detection_skips_empty_files_and_blank_lines(spark, tmp_path):
    write_text(tmp_path / "a.csv", "\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"\r\n" * 50_000 + b"memo\ncaf\xe9")
    )
    assert csv_files.read_export(spark, str(tmp_path)).collect() == [(1, "caf\ufffd")]


def test_missing_column_or_header_raises_descriptive_error(spark, tmp_path):
    path = write_text(tmp_path / "ledger.csv", HEADER.replace("Debit", "Dr") + "\n")
    with pytest.raises(MissingColumnError, match="no column debit"):
        csv_files.read_export(spark, path, LEDGER)
    with pytest.raises(MissingColumnError, match="no header"):
        csv_files.read_export(spark, write_text(tmp_path / "empty.csv", ""), LEDGER)


def test_handles_duplicate_empty_dotted_and_multiline_headers(spark, tmp_path):
    path = write_text(
        tmp_path / "x.csv", 'Memo,,memo,Acct No.,"Paid\nIn",a`b\n1,2,3,4,5,6\n'
    )
    assert csv_files.read_export(spark, path).first().asDict() == {
        "line_id": 1,
        "Memo": "1",
        " (2)": "2",
        "memo (3)": "3",
        "Acct No.": "4",
        "Paid\nIn": "5",
        "a`b": "6",
    }


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", "debit,credit\n1,2\n")
    write_text(tmp_path / "b.csv", "credit,debit\n1,2\n")
    with pytest.raises(PySparkException, match="b.csv: header does not conform"):
        csv_files.read_export(spark, str(tmp_path)).collect()


def test_read_clean_casts_columns_by_name_and_rejects_invalid_values(spark, tmp_path):
    columns = ["posting_date", "account_code", "debit"]
    text = "DEBIT,Other,Account_Code,Date\n7.5,x,0400,2024-02-29\n"
    valid_path = write_text(tmp_path / "good.csv", text)
    assert csv_files.read_clean(spark, valid_path, LEDGER, columns).collect() == [
        (date(2024, 2, 29), "0400", Decimal("7.50"))
    ]
    invalid_path = write_text(
        tmp_path / "bad.csv", "debit,account_code,date\nlots,0400,2024-02-29\n"
    )
    with pytest.raises(PySparkException, match="'lots' .* cannot be cast"):
        csv_files.read_clean(spark, invalid_path, LEDGER, columns).collect()
