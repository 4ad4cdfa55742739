"""Parse and validate raw rate files.

The input has one row per file, with ``file_id``, ``file_name``, ``load_day`` and the text in
``payload``; except for ``audit_files``, the operators also accept rows from ``RawZone.lines``. Each
line carries its file's header metadata, so parsing needs no shuffle or Python UDF.

The first non-empty line is the header and each later one is a record. A file is *readable* if its
header contains each required column exactly once, in any case and order. A record is *valid* if it
has the same field count as a readable header, a currency, a valid date, and a value that is a plain
decimal, empty or ``NaN``. Whitespace is not trimmed.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    replace,
    sha2,
    transform,
    when,
)

from cambist.functions.dates import parse_date
from cambist.functions.money import parse_rate
from cambist.functions.text import (
    ascii_lower,
    first_non_empty_line,
    null_if_empty,
    split_fields,
    split_lines,
    unquote,
)
from cambist.operators.frames import with_columns_computed_once, has_column
from cambist.operators.lookup import lookup_join
from cambist.schemas import REJECTED_LINES
from cambist.session import checkpoint

REQUIRED_COLUMNS = ("freq", "currency", "time_period", "obs_value")
UNREADABLE_FILE = "unreadable_file"

_FILE_METADATA_COLUMNS = ("file_id", "file_name", "load_day")


def scan_records(files: DataFrame) -> DataFrame:
    """Return the required fields, as unvalidated strings, of records whose field count matches a readable header."""
    return (
        _parse_fields(files)
        .filter((col("kind") == "record") & col("readable") & col("fits"))
        .select(
            "file_id",
            "load_day",
            *[null_if_empty(col(name)).alias(name) for name in REQUIRED_COLUMNS],
        )
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, with its ``kind``, typed values and any rejection ``reason``.

    Every ``payload`` has at least one line. The raw text is kept only for rejected lines.
    """
    typed_lines = with_columns_computed_once(
        _parse_fields(files),
        observed=parse_date(col("time_period")),
        rate=parse_rate(col("obs_value")),
    )
    reason = (
        when((col("kind") == "header") & ~col("readable"), UNREADABLE_FILE)
        .when(col("kind") != "record", None)
        .when(~col("readable"), "bad_header")
        .when(~col("fits"), "field_count")
        .when(col("currency") == "", "no_currency")
        .when(col("observed").isNull(), "bad_date")
        .when(col("rate").isNull() & ~col("obs_value").isin("", "NaN"), "bad_value")
    )
    return typed_lines.withColumn("reason", reason).select(
        *_FILE_METADATA_COLUMNS,
        "line_no",
        "kind",
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
        col("observed").alias("time_period"),
        "currency",
        col("rate").alias("exchange_rate"),
        null_if_empty(col("freq")).alias("frequency"),
    )


def get_valid_records(validated_lines: DataFrame) -> DataFrame:
    """Return the valid records from ``validate_lines`` as prepared rows, keeping duplicates and conflicts."""
    return validated_lines.filter(_is_valid_record()).select(
        "load_day", "time_period", "currency", "exchange_rate", "frequency"
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid records from ``validate_lines``, plus the header of each unreadable file."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        *REJECTED_LINES.names
    )


def classify_files(validated_lines: DataFrame) -> DataFrame:
    """Count each file's records and classify the file as empty, unreadable, header_only, damaged or ok."""
    record_count = count_if(col("kind") == "record")
    valid_count = count_if(_is_valid_record())
    state = (
        when(count_if(col("kind") == "header") == 0, "empty")
        .when(count_if(col("reason") == UNREADABLE_FILE) > 0, "unreadable")
        .when(record_count == 0, "header_only")
        .when(valid_count < record_count, "damaged")
        .otherwise("ok")
    )
    return validated_lines.groupBy("file_id", "load_day").agg(
        state.alias("state"),
        record_count.alias("record_count"),
        valid_count.alias("sound_count"),
    )


def summarize_load_validation(validated_lines: DataFrame) -> DataFrame:
    """Count total and bad files per load. A load is marked ``published`` only if it has no bad files."""
    return (
        classify_files(validated_lines)
        .groupBy("load_day")
        .agg(
            count("*").alias("file_count"),
            count_if(col("state").isin("unreadable", "damaged")).alias(
                "bad_file_count"
            ),
        )
        .withColumn("published", col("bad_file_count") == 0)
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Classify every file, and link each duplicate to the first file in its load with identical content."""
    content_key = ["load_day", "digest"]
    digests = checkpoint(
        files.select("file_id", "load_day", sha2("payload", 256).alias("digest"))
    )
    originals = (
        digests.groupBy(*content_key)
        .agg(F.min("file_id").alias("copy_of"), count("*").alias("files"))
        .filter(col("files") > 1)
    )
    duplicates = (
        lookup_join(digests, originals, content_key, ["file_id"], "inner")
        .filter(col("copy_of") < col("file_id"))
        .select("file_id", "copy_of")
    )
    return classify_files(validate_lines(files)).join(duplicates, "file_id", "left")


def with_header_layout(df: DataFrame) -> DataFrame:
    """Replace ``header`` with its field count (``width``), a ``readable`` flag and each required column's index."""
    column_names = transform(
        split_fields(coalesce("header", lit(""))),
        lambda name: ascii_lower(unquote(name)),
    )
    field_count = array_size("names")
    occurs_once = [
        field_count - array_size(array_remove("names", name)) == 1
        for name in REQUIRED_COLUMNS
    ]
    column_indexes = {
        f"{name}_at": array_position("names", name).cast("int") - 1
        for name in REQUIRED_COLUMNS
    }
    with_names = with_columns_computed_once(df, names=column_names)
    with_layout = with_columns_computed_once(
        with_names,
        width=field_count,
        readable=reduce(and_, occurs_once),
        **column_indexes,
    )
    return with_layout.drop("header", "names")


def is_header_candidate(line: Column) -> Column:
    """Cheaply check whether a line could be a readable header, with no false negatives and few false positives."""
    return line.contains("_") & lower(replace(line, lit('"'))).contains("obs_value")


def _is_valid_record() -> Column:
    return (col("kind") == "record") & col("reason").isNull()


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode file payloads into one row per line, in the format of ``RawZone.lines``."""
    with_header = with_columns_computed_once(
        with_columns_computed_once(files, lines=split_lines(col("payload"))),
        header=first_non_empty_line(col("lines")),
    )
    with_header_no = with_columns_computed_once(
        with_header, header_no=array_position("lines", col("header"))
    )
    with_layout = with_header_layout(
        with_header_no.select(*_FILE_METADATA_COLUMNS, "lines", "header_no", "header")
    )
    lines = with_layout.select(
        *with_layout.drop("lines").columns, posexplode("lines").alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no") + 1)


def _parse_fields(files: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and extract the required fields as strings, using the header's column indexes."""
    lines = _explode_lines(files) if has_column(files, "payload") else files
    is_record = col("line_no") > col("header_no")
    return with_columns_computed_once(
        with_columns_computed_once(lines, fields=split_fields(col("line"))),
        kind=when(col("line") == "", "blank")
        .when(is_record, "record")
        .otherwise("header"),
        fits=array_size("fields") == col("width"),
        **{
            name: unquote(get("fields", col(f"{name}_at"))) for name in REQUIRED_COLUMNS
        },
    )
