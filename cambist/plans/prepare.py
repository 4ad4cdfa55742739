"""Jobs that validate raw loads and write them to the prepared zone."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cambist.errors import StorageError
from cambist.operators.rates import collect_load_labels
from cambist.operators.raw_records import (
    validate_lines,
    summarize_load_validation,
    get_rejected_lines,
    get_valid_records,
)
from cambist.session import checkpoint, get_shared_dir
from cambist.sources.files import FileSystem
from cambist.sources.root import StorageRoot


@contextmanager
def checked_once(files: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``validate_lines`` output as temporary Parquet, so each later step reads only what it needs."""
    spark = files.sparkSession
    validated = validate_lines(files)
    shared_dir = get_shared_dir(spark)
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:
        validated.write.mode("append").parquet(temp_dir)
        yield spark.read.schema(validated.schema).parquet(temp_dir)


def prepare_load(root: StorageRoot, label: str) -> None:
    """Prepare one raw load, overwriting its previous version. On failure, that version is left intact."""
    if label not in root.raw.labels():
        raise StorageError(f"There is no load {label} in {root.raw.path}.")
    prepare_files(root, root.raw.lines([label]), [label])


def prepare_files(
    root: StorageRoot, files: DataFrame, labels: Collection[str] | None = None
) -> None:
    """Overwrite each load in ``files`` with its valid records, even if there are none, and quarantine the rest."""
    labels = collect_load_labels(files) if labels is None else labels
    with checked_once(files) as validated:
        root.quarantine.replace(get_rejected_lines(validated), labels)
        root.prepared.replace(get_valid_records(validated), labels)


def quarantine_files(root: StorageRoot, files: DataFrame) -> None:
    """Validate the loads in ``files`` and quarantine rejected lines, without writing to the prepared zone."""
    root.quarantine.replace(
        checkpoint(get_rejected_lines(validate_lines(files))),
        collect_load_labels(files),
    )


def prepare_files_strictly(root: StorageRoot, files: DataFrame) -> DataFrame:
    """Publish only the loads in ``files`` that have no invalid file, and return a per-load report.

    A rejected load keeps its previous prepared version and does not block the others.
    """
    with checked_once(files) as validated:
        summary = checkpoint(summarize_load_validation(validated))
        published = dict(summary.select("load_day", "published").collect())
        accepted = [label for label in published if published[label]]
        root.prepared.replace(
            get_valid_records(validated).filter(col("load_day").isin(accepted)),
            accepted,
        )
    row_counts = root.prepared.read(published).groupBy("load_day").count()
    return summary.join(row_counts, "load_day", "left").select(
        *summary.columns, coalesce("count", lit(0)).alias("prepared_rows")
    )
