"""Tests that CSV parsing is independent of input split boundaries. All data is synthetic."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from ledgerspark import cli
from ledgerspark.operators import cleaning
from ledgerspark.plans import batch, large_export
from ledgerspark.schemas import LEDGER
from ledgerspark.session import session_settings
from ledgerspark.sources import csv_files, csv_grammar, csv_records
from ledgerspark.sources.datasets import read_dataset
from ledgerspark.streaming.ledger import read_clean_ledger
from tests.comparison import assert_same_rows
from tests.helpers import make_dataframe, write_text
from tests.sample_exports import AS_OF

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "900"}
CELLS = [
    *(
        "",
        "plain",
        '12" box',
        '12"',
        '""',
        '"1,000"',
        '",x"',
        '"x,"',
        '"say ""hi"""',
        "é振",
    ),
    *(
        '"two\nlines"',
        '"\n"',
        '"\n\n,\n"',
        '"a""\n""b"',
        '"a,b,c\n"',
        '"' + "long\n" * 250 + '"',
    ),
]
CELL = re.compile(r'"(?:[^"]|"")*+"|(?!")[^,\r\n]*')
REST_OF_LINE = re.compile(r"([^\r\n]*)(?:\r\n|\r|\n|\Z)")


def parse_sequentially(text, width):
    """Parse cell by cell, yielding each record's line number, raw text, verdict and cells."""
    text = text.removeprefix("\ufeff")
    position = 0
    line = 1
    while position < len(text):
        cells, end = [], position
        while (cell := CELL.match(text, end)) and cells.append(cell[0]) is None:
            end = cell.end() + 1
            if not text.startswith(",", cell.end()):
                break
        record = text[position : end - 1]
        rest = REST_OF_LINE.match(text, end - 1)
        newline_count = len(re.findall(r"\r\n|\r|\n", record))
        if not cell or rest[1] or newline_count and len(cells) != width:
            rest = REST_OF_LINE.match(text, position)
            newline_count = 0
            yield line, rest[1], "bad_quotes", []
        else:
            values = [
                cell[1:-1].replace('""', '"') if cell[:1] == '"' else cell
                for cell in cells
            ]
            yield line, record, "too_long" if len(cells) > width else None, values
        position = rest.end()
        line = line + newline_count + 1


def assert_matches_sequential_parse(records, text):
    expected = [record[:3] for record in parse_sequentially(text, 3)]
    columns = ["line_number", "csv_text", "verdict"]
    assert sorted(records.all.select(columns).collect()) == expected
    assert sorted(records.malformed.select(columns).collect()) == [
        r for r in expected if r[2]
    ]
    assert records.malformed_count == sum(bool(record[2]) for record in expected)
    assert records.count == sum(bool(record[1]) for record in expected) - 1


def generate_fuzz_text(seed, length):
    tokens = [
        '"',
        '"',
        ",",
        ",",
        '"',
        "a",
        "é",
        "\n",
        "\r",
        "\r\n",
        ',"',
        '"\n',
        "b\nc\n" * 9,
    ]
    return "\ufeff" + "".join(random.Random(seed).choices(tokens, k=length))


@pytest.mark.parametrize("seed", range(3))
def test_fuzzed_chunks_match_sequential_parse(spark, as_if_large, seed):
    text = generate_fuzz_text(seed, 8000)
    bounds = sorted(
        [0, len(text), *random.Random(seed).choices(range(len(text)), k=6000)]
    )
    rows = [
        {"piece_id": 3 * n - 9, "content": text[bounds[n] : bounds[n + 1]]}
        for n in range(6001)
    ]
    records = csv_records.read_chunked_records(
        make_dataframe(spark, "gl_file", rows), "f", 3, 1 + 20 * seed
    )
    assert_matches_sequential_parse(records, text)


@pytest.mark.parametrize("ending", ["", "\n", "\r"])
@pytest.mark.parametrize("line_end", [b"\n", b"\r"])
def test_fuzzed_split_file_matches_sequential_parse(spark, tmp_path, line_end, ending):
    text = f"{generate_fuzz_text(ending, 2000)}x{ending}"
    with session_settings(spark, SMALL_SPLITS_CONF):
        records = csv_records.read_records(
            spark, write_text(tmp_path / "f", text), 3, line_end
        )
    assert_matches_sequential_parse(records, text)


def test_stream_buffers_partial_records_across_blocks():
    text = generate_fuzz_text(7, 5000)[1:]
    blocks = csv_records._align_to_record_boundaries(
        text.encode().splitlines(keepends=True), 3
    )
    actual = [
        record for block in blocks for record in csv_grammar.split_records(block, 3)[0]
    ]
    assert actual == [record[1].encode() for record in parse_sequentially(text, 3)]


def test_record_size_limit_prevents_stray_quotes_from_merging_lines(monkeypatch):
    monkeypatch.setattr(csv_grammar, "MAX_RECORD_BYTES", 100)
    records, verdicts, _ = csv_grammar.split_records(
        b'a,"b\n' + b"c,d\n" * 50 + b'e"\n', 2
    )
    assert (len(records), verdicts[:2]) == (52, ["bad_quotes", None])


def generate_random_csv(seed, line_end):
    rng = random.Random(seed)
    weights = [20] * (len(CELLS) - 1) + [1]
    records = [",".join(rng.choices(CELLS, weights, k=3)) for _ in range(250)]
    return "\n".join(['a,"b\n2",c', *records, "", "last,line"]).replace("\n", line_end)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_records_stay_intact_across_split_boundaries(spark, tmp_path, line_end):
    texts = [generate_random_csv(seed, line_end) for seed in (1, 2)]
    for name, text in zip("ab", texts, strict=True):
        write_text(tmp_path / f"{name}.csv", "\ufeff" + text)
    expected = [
        tuple(cell or None for cell in [*record, ""][:3])
        for text in texts
        for record in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if record
    ]
    with session_settings(spark, SMALL_SPLITS_CONF):
        split_df = csv_files.read_export(spark, str(tmp_path))
    assert split_df.select(spark_partition_id()).distinct().count() > 10
    unsplit_df = csv_files.read_export(spark, str(tmp_path))
    expected_with_ids = [
        (line_id, *cells) for line_id, cells in enumerate(expected, start=1)
    ]
    assert (
        sorted(split_df.collect()) == sorted(unsplit_df.collect()) == expected_with_ids
    )


def make_ledger_with_malformed_rows(line_end):
    """Return a CSV of 200 postings of 10.00 (three malformed) and the expected quarantine rows."""
    records = [
        f"2024-01-02,TXN-{number},4000,Fees,plain,,10,Sales," for number in range(200)
    ]
    records[10] = records[10].replace("plain", '"12 inch')
    records[100] = records[100].replace("plain", '"a, b"')
    records[150] = records[150].replace(",10,", ",1,500.00,")
    records[190] = records[190].replace("plain", '"never closed')
    verdicts = {10: "bad_quotes", 150: "too_long", 190: "bad_quotes"}
    text = line_end.join([",".join(LEDGER.cells), *records])
    return text, [
        (index + 2, verdict, records[index]) for index, verdict in verdicts.items()
    ]


@pytest.mark.parametrize("split_bytes", ["900", "128m"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_only_malformed_lines_are_quarantined(spark, tmp_path, line_end, split_bytes):
    text, malformed_rows = make_ledger_with_malformed_rows(line_end)
    path = write_text(tmp_path / "in.csv", text)
    output = str(tmp_path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        counts = batch.clean_files(spark, path, LEDGER, output, AS_OF)
    assert counts == batch.RecordCounts(clean=197, dropped=0, quarantined=3)
    assert batch.read_clean_csv(spark, LEDGER, output).agg(F.sum("credit")).first() == (
        1970,
    )
    quarantined_df = spark.read.parquet(batch.malformed_folder(output, LEDGER))
    assert sorted(quarantined_df.drop("file").collect()) == malformed_rows


def test_stream_applies_same_quarantine_rules_as_batch(spark, tmp_path):
    for name, line_end in enumerate(["\n", "\r\n", "\r"]):
        text, malformed_rows = make_ledger_with_malformed_rows(line_end)
        write_text(tmp_path / f"in/{name}.csv", text)
    with session_settings(spark, SMALL_SPLITS_CONF):
        cli.main(f"watch-ledger --ledger {tmp_path}/in --output {tmp_path}".split())
    assert read_clean_ledger(spark, f"{tmp_path}/clean_ledger").count() == 197
    quarantined_df = spark.read.parquet(f"{tmp_path}/malformed_records/table")
    assert sorted(quarantined_df.drop("file").collect()) == sorted(malformed_rows * 3)


def test_streamed_file_is_split_across_tasks_and_written_idempotently(spark, tmp_path):
    text, malformed_rows = make_ledger_with_malformed_rows("\n")
    write_text(tmp_path / "in/may [1] 100%.csv", text)
    for attempt in ("first", "replayed"):
        writer, _, _ = csv_files.stream_exports(
            spark, f"{tmp_path}/in", LEDGER, 1, f"{tmp_path}/out"
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
            writer = writer.option("checkpointLocation", f"{tmp_path}/{attempt}")
            writer.trigger(availableNow=True).start().awaitTermination()
    df = spark.read.parquet(f"{tmp_path}/out/batch-*").filter("received_at IS NOT NULL")
    valid_df = df.filter("verdict IS NULL")
    malformed_df = df.filter("verdict IS NOT NULL")
    assert (
        valid_df.count() == 197
        and valid_df.select(input_file_name()).distinct().count() > 4
    )
    assert (
        sorted(malformed_df.select("line_number", "verdict", "csv_text").collect())
        == malformed_rows
    )


def test_watch_exits_to_avoid_double_counting_when_records_are_missing(spark, tmp_path):
    (tmp_path / "export_health/checkpoint").mkdir(parents=True)
    with pytest.raises(SystemExit, match="count twice"):
        cli.main(f"watch-ledger --ledger {tmp_path}/in --output {tmp_path}".split())


def test_malformed_record_fails_read_without_quarantine(spark, tmp_path):
    path = write_text(tmp_path / "in.csv", make_ledger_with_malformed_rows("\n")[0])
    with pytest.raises(
        csv_files.MalformedRecordError, match="in.csv, line 12: bad_quotes"
    ):
        csv_files.read_export(spark, path, LEDGER)


def test_reading_corrected_file_clears_quarantine(spark, tmp_path):
    for text, malformed_count in [("a,b\n1,2,3", 1), ("a,b\n1,2", 0)]:
        path = write_text(tmp_path / "in.csv", text)
        csv_files.read_export(spark, path, quarantine=f"{tmp_path}/aside")
        assert spark.read.parquet(f"{tmp_path}/aside").count() == malformed_count


def test_large_export_reports_outcome_for_every_record(spark, small_data, tmp_path):
    chunks_df = read_dataset(spark, small_data, "gl_file")
    text = "".join(content for _, content in sorted(chunks_df.collect()))
    records = list(parse_sequentially(text, 9))
    lines = [
        {"line_id": line, **dict(zip(LEDGER.cells, cells, strict=False))}
        for line, _, verdict, cells in records
        if not verdict
    ]
    postings = cleaning.clean_ledger(
        make_dataframe(spark, "gl_export", lines)
    ).collect()
    clean_by_line = {row.line_id: ("clean", *row[1:]) for row in postings}
    expected = [
        (line, *clean_by_line.get(line, [verdict or "dropped", *[None] * 10]))
        for line, _, verdict, _ in records
    ]
    totals = Counter(row[1] for row in expected)
    counts = (
        totals["clean"],
        totals["dropped"],
        totals["bad_quotes"] + totals["too_long"],
    )
    for source in (chunks_df, write_text(tmp_path / "in.csv", text)):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
            result = large_export.clean_large_export(spark, source, str(tmp_path))
        assert sorted(result.outcomes.collect()) == expected
        assert result.counts == batch.RecordCounts(*counts) and all(counts)
        assert batch.read_clean_csv(spark, LEDGER, str(tmp_path)).count() == counts[0]


def test_cleaning_large_csv_matches_cleaning_source_dataframe(
    spark, small_data, tmp_path
):
    export_df = read_dataset(spark, small_data, "gl_export")
    csv_files.write_csv(export_df.coalesce(1), str(tmp_path / "in"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        csv_df = csv_files.read_export(
            spark, str(tmp_path / "in"), LEDGER, order_column="line_id"
        )
    assert csv_df.rdd.getNumPartitions() > 10
    assert_same_rows(
        *(cleaning.clean_ledger(df).collect() for df in (csv_df, export_df))
    )


def test_large_files_require_matching_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", "debit,credit\n" + "1,2\n" * 500)
    write_text(tmp_path / "b.csv", "credit,debit\n1,2\n")
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = csv_files.read_export(spark, str(tmp_path))
    with pytest.raises(
        PySparkException, match="header does not conform .* credit,debit"
    ):
        df.count()


def test_large_clean_files_are_cast_and_validated(spark, tmp_path):
    text = "Date,Debit\n" + "2024-02-29,7.5\n" * 200
    valid_path = write_text(tmp_path / "good.csv", text)
    invalid_path = write_text(tmp_path / "bad.csv", text + "2024-02-29,lots\n")
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = csv_files.read_clean(spark, valid_path, LEDGER, ["posting_date", "debit"])
        assert df.collect() == [(date(2024, 2, 29), 7.5)] * 200
        with pytest.raises(PySparkException, match="'lots' .* cannot be cast"):
            csv_files.read_clean(spark, invalid_path, LEDGER, ["debit"]).collect()
