"""Queries that read, validate and prepare the raw files stored in the ``rate_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cambist.operators.rates import collect_load_labels
from cambist.operators.raw_records import UNREADABLE_FILE, audit_files, scan_records
from cambist.plans import prepare
from cambist.queries import shared_sql as sql
from cambist.queries.inputs import read_archived_files, create_storage_root
from cambist.sources.datasets import read_dataset


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all loads into the raw zone and read each file's records by header name, without validating values."""
    root = create_storage_root(spark, data_dir)
    root.raw.unpack(read_archived_files(spark, data_dir))
    return scan_records(root.raw.lines())


RAW_CSV_SCAN_SQL = f"""
    SELECT file_id, load_day, freq, currency, time_period, obs_value FROM {sql.RAW_LINES}
    WHERE is_record AND readable AND fits"""


def raw_rate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and list each with its file, line number and rejection reason."""
    root = create_storage_root(spark, data_dir)
    prepare.quarantine_files(root, read_archived_files(spark, data_dir))
    return (
        root.quarantine.read()
        .filter(col("reason") != UNREADABLE_FILE)
        .drop("file_name")
    )


RAW_RATE_REJECTS_SQL = f"""
    SELECT file_id, line_no, load_day, reason, line FROM {sql.RAW_LINES} WHERE is_record AND reason IS NOT NULL"""


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's validation status and whether it duplicates another file."""
    return audit_files(read_archived_files(spark, data_dir))


RAW_FILE_AUDIT_SQL = f"""
    SELECT file_id, load_day,
           CASE WHEN readable IS NULL THEN 'empty' WHEN NOT readable THEN 'unreadable'
                WHEN records = 0 THEN 'header_only' WHEN sound < records THEN 'damaged' ELSE 'ok' END AS state,
           coalesce(records, 0) AS record_count, coalesce(sound, 0) AS sound_count,
           nullif(min(file_id) OVER (PARTITION BY load_day, payload), file_id) AS copy_of
    FROM rate_files LEFT JOIN (
        SELECT file_id, readable, count(*) FILTER (is_record) AS records,
               count(*) FILTER (is_record AND reason IS NULL) AS sound
        FROM {sql.RAW_LINES} GROUP BY ALL) USING (file_id)"""


def prepare_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest raw load to Parquet partitioned by observation date and read it back."""
    root = create_storage_root(spark, data_dir)
    if label := max(
        collect_load_labels(read_dataset(spark, data_dir, "rate_files")), default=None
    ):
        root.raw.unpack(
            read_archived_files(spark, data_dir).filter(col("load_day") == label)
        )
        prepare.prepare_load(root, label)
    return root.prepared.read()


PREPARE_LOAD_SQL = (
    f"FROM {sql.VALID_RECORDS} WHERE load_day = (SELECT max(load_day) FROM rate_files)"
)


def prepare_loads_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare only the pending loads with no malformed files and report which loads were published."""
    root = create_storage_root(spark, data_dir, date_folders=False)
    return prepare.prepare_files_strictly(root, read_archived_files(spark, data_dir))


PREPARE_LOADS_STRICT_SQL = f"""
    SELECT load_day, count(*) AS file_count, count(*) FILTER (state IN ('unreadable', 'damaged')) AS bad_file_count,
           bad_file_count = 0 AS published, if(published, sum(record_count), 0)::BIGINT AS prepared_rows
    FROM ({RAW_FILE_AUDIT_SQL}) GROUP BY load_day"""


def replace_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw loads, overwriting matching prepared loads, and aggregate the zone by load and date."""
    root = create_storage_root(spark, data_dir, date_folders=False)
    root.prepared.replace(read_dataset(spark, data_dir, "prepared_rates"))
    prepare.prepare_files(root, read_archived_files(spark, data_dir))
    by_load_and_date = root.prepared.read().groupBy("load_day", "time_period")
    return by_load_and_date.agg(
        count("*").alias("row_count"), F.sum("exchange_rate").alias("rate_sum")
    )


REPLACE_LOADS_SQL = f"""
    SELECT load_day, time_period, count(*) AS row_count, sum(exchange_rate)::DECIMAL(28,6) AS rate_sum
    FROM (FROM prepared_rates ANTI JOIN rate_files USING (load_day) UNION ALL BY NAME FROM {sql.VALID_RECORDS})
    GROUP BY load_day, time_period"""
