"""Tests for raw file parsing, with Python's CSV reader as the reference. All malformed input is synthetic."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, transform
from pyspark.sql.types import StringType

from cambist.functions.text import split_fields, unquote
from cambist.operators.raw_records import (
    audit_files,
    validate_lines,
    get_rejected_lines,
    get_valid_records,
)
from cambist.schemas import RATE_FILES, build_schema
from cambist.session import setting
from tests import rows
from tests.rows import HEADER, write_raw_file, collect_sorted_rows


def files(spark, *payloads):
    return rows.make_df(
        spark,
        RATE_FILES,
        [(i, "20240101", "f.csv", None, text) for i, text in enumerate(payloads)],
    )


def test_split_fields_matches_python_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a," ', repeat=length)
    ]
    lines_df = rows.make_df(
        spark, build_schema(line=StringType()), [(line,) for line in lines]
    )
    for line, fields in lines_df.select(
        "line", transform(split_fields(col("line")), unquote)
    ).collect():
        assert fields == next(csv.reader([line])), line


def is_valid_iso_date(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


DATES = st.dates().map(str) | st.from_regex(
    r"[0-9]{4}-[01]?[0-9]-[0-3][0-9] ?", fullmatch=True
)
VALUES = st.sampled_from(["", "NaN"]) | st.from_regex(
    r"[-+]?[0-9]{0,12}(\.[0-9]{0,45})?(e1)?", fullmatch=True
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(DATES, VALUES), min_size=20, max_size=40))
def test_valid_records_have_iso_date_and_plain_decimal_or_missing_value(spark, records):
    expected = [
        (
            day,
            (
                None
                if value in ("", "NaN")
                else Decimal(value).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            ),
        )
        for day, value in records
        if is_valid_iso_date(day)
        and re.fullmatch(r"|NaN|-?[0-9]{1,11}(\.[0-9]+)?", value)
    ]
    validated_df = validate_lines(
        files(
            spark, HEADER + "\n".join(f"D,USD,{day},{value}" for day, value in records)
        )
    )
    parsed = (
        get_valid_records(validated_df)
        .select(col("time_period").cast("string"), "exchange_rate")
        .collect()
    )
    assert list(map(tuple, parsed)) == expected


def test_rejected_lines_report_line_number_and_first_failure_reason(spark):
    malformed_csv = f"\ufeff\r\n{HEADER}\nD,USD,2024-01-01\r\nD,,never,x\nD,USD,2023-02-29,x\nD,USD,2024-02-29, 1\n{HEADER}"
    rejected_df = get_rejected_lines(
        validate_lines(files(spark, malformed_csv, "<html>\n<p>", "FREQ,CURR"))
    )
    assert collect_sorted_rows(rejected_df, "file_id", "line_no", "reason", "line") == [
        (0, 4, "field_count", "D,USD,2024-01-01"),
        (0, 5, "no_currency", "D,,never,x"),
        (0, 6, "bad_date", "D,USD,2023-02-29,x"),
        (0, 7, "bad_value", "D,USD,2024-02-29, 1"),
        (0, 8, "bad_date", HEADER.strip()),
        (1, 1, "unreadable_file", "<html>"),
        (1, 2, "bad_header", "<p>"),
        (2, 1, "unreadable_file", "FREQ,CURR"),
    ]


def test_very_long_quoted_field_is_fully_parsed(spark):
    remark = '"' + 'word, ""quoted"" ' * 50_000 + '"'
    valid_df = get_valid_records(
        validate_lines(files(spark, f"REMARK,{HEADER}{remark},D,USD,2024-01-01,1.5"))
    )
    assert collect_sorted_rows(valid_df, "currency", "exchange_rate") == [
        ("USD", Decimal("1.5"))
    ]


@pytest.mark.parametrize("split_bytes", [23, 50, 700, 2**27])
def test_split_reads_match_whole_file_reads(spark, root, split_bytes):
    records = "".join(f'D,"€{i}",2024-01-{i % 40:02},{i}\r\n\n' for i in range(60))
    write_raw_file(
        root, "20240101", f"\ufeff{HEADER}{records}{HEADER}D,cut off", "marked.csv"
    )
    write_raw_file(root, "20240101", "\r\n" * 400 + rows.LOAD_B * 3, "late-header.csv")
    write_raw_file(root, "20240102", "<html>\n" * 120, "error.csv")
    write_raw_file(root, "20240102", rows.LOAD_A, "small.csv")
    write_raw_file(
        root,
        "20240102",
        'freq,"Currency",time_period,"Obs_"value\nD,USD,2024-01-02,1\n',
        "quoted.csv",
    )
    write_raw_file(root, "20240102", f"a remark\n{rows.LOAD_A}", "header-second.csv")
    embedded_bom_csv = (
        HEADER + "\ufeffD,USD,2024-01-02,1\n" * 9 + "D,GBP,2024-01-02,0.8"
    )
    variants = product(
        ["", "\ufeff", "\ufeff\ufeff"],
        [embedded_bom_csv, HEADER.strip(), ""],
        ["", "\r", "\r\n", "\r\r\n"],
    )
    for i, parts in enumerate(variants):
        write_raw_file(root, "20240103", "".join(parts), f"ending-{i}.csv")
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        lines_df = root.raw.lines()
    assert (
        lines_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= split_bytes
    )
    split_rows, whole_file_rows = (
        collect_sorted_rows(validate_lines(df).filter("kind <> 'blank'"))
        for df in (lines_df, root.raw.files())
    )
    assert split_rows == whole_file_rows


def test_audit_classifies_files_and_detects_duplicates(spark):
    audit_df = audit_files(
        files(
            spark,
            "",
            "<html>",
            HEADER,
            HEADER + "D,USD",
            rows.LOAD_A,
            rows.LOAD_A,
            "",
            "\n",
        )
    )
    assert collect_sorted_rows(
        audit_df, "file_id", "state", "record_count", "sound_count", "copy_of"
    ) == [
        (0, "empty", 0, 0, None),
        (1, "unreadable", 0, 0, None),
        (2, "header_only", 0, 0, None),
        (3, "damaged", 1, 0, None),
        (4, "ok", 6, 6, None),
        (5, "ok", 6, 6, 4),
        (6, "empty", 0, 0, 0),
        (7, "empty", 0, 0, None),
    ]
