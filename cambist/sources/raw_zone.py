"""The raw zone: CSV files as received from the feed, partitioned by load."""

import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    format_string,
    lead,
    left,
    length,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sha2,
    substring_index,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cambist.functions.text import first_non_empty_line, split_lines
from cambist.operators.frames import create_empty_df, union_all
from cambist.operators.lookup import lookup_join
from cambist.operators.raw_records import is_header_candidate, with_header_layout
from cambist.schemas import FEED, build_schema
from cambist.session import checkpoint, clone_session_with_fixed_splits
from cambist.sources.load_folders import LoadFolders

_WHOLE_FILES = build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
    day=StringType(),
)
_HEADER = [name.upper() for name in FEED.names]
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_FILE = 50_000
# Spark does not list zero-byte files, so each gets a marker file with this suffix containing one empty line.
_EMPTY_MARKER = ".empty"
_BYTE_ORDER_MARK_BYTES = 3


class RawZone:
    """Reads and writes the raw loads under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = LoadFolders(spark, path)
        self.path = path

    def labels(self) -> list[str]:
        """List the load labels, oldest first."""
        return sorted(self._loads.locations())

    def land(self, observations_df: DataFrame, labels: Collection[str]) -> None:
        """Overwrite the loads in ``labels`` with feed rows, partitioned by ``load_day``.

        A load without rows gets a header-only file. If the fetch fails, existing loads are unchanged.
        """
        filesystem = self._loads.files

        def write_csv(folder: str) -> None:
            csv_df = observations_df.select(*FEED.names, "load_day").toDF(
                *_HEADER, "day"
            )
            csv_df.write.options(
                **_CSV, maxRecordsPerFile=_RECORDS_PER_FILE
            ).partitionBy("day").csv(folder)
            for partition in {f"day={label}" for label in labels} - set(
                filesystem.names(folder)
            ):
                filesystem.create_text(
                    f"{folder}/{partition}/no-observations.csv",
                    ",".join(_HEADER) + "\n",
                )

        self._loads.replace(write_csv, labels)

    def read_landed(self, labels: Collection[str]) -> DataFrame:
        """Read all feed columns from loads written by ``land``. A header mismatch is an error."""
        schema = StructType([*FEED]).add("day", StringType())
        reader = (
            self._spark.read.format("csv")
            .schema(schema)
            .options(**_CSV, multiLine=True, enforceSchema=False)
        )
        landed_df = union_all(self._spark, schema, self._loads.scans(reader, labels))
        return landed_df.select(col("day").alias("load_day"), *FEED.names)

    def unpack(self, archive_df: DataFrame, labels: Collection[str] = ()) -> None:
        """Overwrite loads with files extracted byte for byte from rows of ``file_id``, ``load_day`` and ``payload``.

        Loads in ``labels`` without a file are truncated. If reading the rows fails, existing loads are unchanged.
        """

        def write_payloads(folder: str) -> None:
            relative_path = format_string(
                "day=%s/file-%d.csv", url_encode("load_day"), "file_id"
            )
            files = archive_df.select(
                relative_path.alias("name"),
                col("payload").cast("binary").alias("content"),
            )
            _write_files(files, self._loads.files.qualified(folder))

        self._loads.replace(write_payloads, labels)

    def files(self, labels: Collection[str] | None = None) -> DataFrame:
        """Return one row per file in all or selected loads, with its full text as ``payload``."""
        scans = self._loads.scans(
            self._spark.read.format("binaryFile").schema(_WHOLE_FILES), labels
        )
        return _to_file_rows(union_all(self._spark, _WHOLE_FILES, scans))

    def inventory(self, labels: Collection[str] | None = None) -> DataFrame:
        """List the files in all or selected loads, each with its header line, size and SHA-256 digest."""
        return self.files(labels).select(
            "file_id",
            "load_day",
            first_non_empty_line(split_lines(col("payload"))).alias("header"),
            octet_length("payload").cast("long").alias("byte_count"),
            sha2("payload", 256).alias("sha256"),
        )

    def lines(self, labels: Collection[str] | None = None) -> DataFrame:
        """Return every ``line`` in all or selected loads, with its file metadata, ``line_no`` and header layout.

        Files of any size are read as Spark input splits, without shuffling the lines: a first pass aggregates
        each split, and the resulting line offsets are joined back to the lines.
        """
        reader = (
            clone_session_with_fixed_splits(self._spark)
            .read.format("text")
            .schema("value string")
            .option("lineSep", "\n")
        )
        scans = [
            _with_line_positions(scan)
            for scan in self._loads.scans(reader, labels) or [reader.load([])]
        ]
        lines = union_all(
            self._spark,
            scans[0].schema,
            [create_empty_df(self._spark, scans[0].schema), *scans],
        )
        splits_df = checkpoint(with_header_layout(_get_split_metadata(lines)))
        joined_df = lookup_join(
            lines.select("file", "start", "id", "value"),
            splits_df,
            ["file", "start"],
            spread_by=(),
        )
        line = _strip_line_ending("value", "id")
        numbered_df = joined_df.withColumns(
            {"line_no": (col("id") - col("id_of_line_0")).cast("int"), "line": line}
        )
        return numbered_df.drop(
            "file", "start", "id", "value", "id_of_line_0", "unended_id"
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the same rows as ``files``, processing each file once regardless of its age on arrival."""
        self._loads.finish_pending()
        self._loads.files.make_folder(self.path)
        reader = self._spark.readStream.format("binaryFile").schema(_WHOLE_FILES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file can only go missing because its load was re-ingested under new file names.
        return _to_file_rows(
            reader.options(maxFileAge="36500d", ignoreMissingFiles=True).load(self.path)
        )


def _file_metadata_columns() -> list[Column]:
    """Build the file metadata columns. ``file_id`` comes from the file name, or else a hash of load label and name."""
    file_name = substring_index("path", "/", -1)
    parsed_id = regexp_extract(
        file_name, rf"\Afile-(-?[0-9]+)\.csv(\{_EMPTY_MARKER})?\z", 1
    ).try_cast("long")
    file_id = coalesce(parsed_id, xxhash64("day", file_name))
    return [
        file_id.alias("file_id"),
        col("day").alias("load_day"),
        file_name.alias("file_name"),
    ]


def _to_file_rows(binary_df: DataFrame) -> DataFrame:
    is_marker = col("path").endswith(f".csv{_EMPTY_MARKER}")
    payload = when(is_marker, "").otherwise(col("content").cast("string"))
    return binary_df.select(*_file_metadata_columns(), payload.alias("payload"))


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    """Add each line's file metadata, its split's ``start`` offset, and an ``id`` that is sequential within the split."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("id"),
        "value",
    )


def _get_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each split's file header, its offset between ids and line numbers, and the id of a final line without LF."""
    splits_df = _aggregate_split_stats(lines)
    running_window = Window.partitionBy("file").orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_id = col("first_id") + col("lines") - 1
    # The reader strips each LF and a leading byte-order mark, so only byte counts can reveal a missing final LF.
    lacks_final_lf = (col("size") + 1 - F.sum("bytes").over(file_window)).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    unterminated_id = when(
        lacks_final_lf & lead("start").over(running_window).isNull(), last_id
    )
    offsets_df = splits_df.withColumns(
        {
            "id_of_line_0": last_id - F.sum("lines").over(running_window),
            "unended_id": unterminated_id,
        }
    )
    return offsets_df.select(
        "file",
        "start",
        *_file_metadata_columns(),
        "id_of_line_0",
        "unended_id",
        F.min(col("filled_id") - col("id_of_line_0"))
        .over(file_window)
        .alias("header_no"),
        first(_strip_line_ending("filled", "filled_id"), ignorenulls=True)
        .over(file_window)
        .alias("header"),
    )


def _aggregate_split_stats(lines: DataFrame) -> DataFrame:
    """Count each split's lines and bytes, and keep its first non-empty line as ``filled`` if it is a header candidate.

    Aggregating strings would force a sort of all lines, so the few header candidates are first used as grouping keys.
    """
    value = col("value")
    grouped_lines = lines.groupBy(
        "path",
        "size",
        "start",
        when(is_header_candidate(value), value).otherwise("").alias("text"),
    )
    partial_stats_df = grouped_lines.agg(
        count("*").alias("lines"),
        F.sum(octet_length(value) + 1).alias("bytes"),
        F.min("id").alias("first_id"),
        F.min(when(~value.isin("", "\r"), col("id"))).alias("filled_id"),
    )
    repartitioned_df = partial_stats_df.withColumn(
        "file", xxhash64("path")
    ).repartition("file")
    return repartitioned_df.groupBy("file", "path", "size", "start").agg(
        regexp_extract("path", r".*/day=([^/]*)/", 1).alias("day"),
        *[F.sum(name).alias(name) for name in ("lines", "bytes")],
        *[F.min(name).alias(name) for name in ("first_id", "filled_id")],
        min_by("text", "filled_id").alias("filled"),
    )


def _strip_line_ending(text: str, id_column: str) -> Column:
    """Strip the CR left by a CRLF line ending. A CR at the very end of the file is kept as data."""
    has_crlf = col(text).endswith("\r") & ~col(id_column).eqNullSafe(col("unended_id"))
    return when(has_crlf, left(text, length(text) - 1)).otherwise(col(text))


def _write_files(files: DataFrame, folder: str) -> None:
    """Write each (relative path, content) row as a file under ``folder``, from the executors.

    Each file is committed by renaming a temporary file, so retried or speculative tasks are idempotent.
    """
    scheme, _, location = folder.partition(":")
    uri = {"file": location, "s3a": f"s3:{location}"}.get(scheme, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{base_path}/{name}" for name in batch.column(0).to_pylist()]
            for parent in {path.rsplit("/", 1)[0] for path in paths}:
                filesystem.create_dir(parent)
            for path, content in zip(paths, batch.column(1).to_pylist()):
                for target_path, data in [(path, content)] + (
                    [] if content else [(path + _EMPTY_MARKER, b"\n")]
                ):
                    temp_path = f"{base_path}/.{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(data)
                    filesystem.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    files.mapInArrow(write_batches, "files long").write.format("noop").mode(
        "append"
    ).save()
