"""Handing Arrow data to NumPy code in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

MAX_BATCH_BYTES = 2**19
MAX_BATCH_ROWS = 2048


def iter_batch_slices(
    values: pa.Array, max_bytes: int = MAX_BATCH_BYTES, max_rows: int = MAX_BATCH_ROWS
) -> Iterator[slice]:
    """Cut texts or byte strings into runs of rows within both limits; a larger value stands alone."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        fitting = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + max_bytes, "right"
            )
        )
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def make_batched_udf(
    function: Callable[..., pa.Array],
    returns: str,
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Callable[..., Column]:
    """Make a column function that calls ``function`` on portions, measured by its first argument."""

    def by_portions(*columns: pa.Array) -> pa.Array:
        cuts = iter_batch_slices(columns[0], max_bytes, max_rows)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in cuts]
        )

    return arrow_udf(by_portions, returns)


def sanitize_text(name: str) -> Column:
    """Read a text column with null as the empty text and any broken UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Give the bytes of non-null values end to end, and the offsets at which the values start and end."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Give the boundaries of consecutive runs of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Give ``counts[i]`` consecutive integers from each ``starts[i]``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    """Apply ``function`` to each group of equal, non-null integer ``keys``; the caller bounds the groups.

    Unlike ``applyInArrow``, this moves many small groups to Python and back in one batch.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, rows = [], 0
        for group in iter_sorted_groups(batches, keys):
            if len(result := function(group)):
                results.append(result)
                rows += len(result)
            if rows >= MAX_BATCH_ROWS:
                yield pa.concat_batches(results)
                results, rows = [], 0
        if results:
            yield pa.concat_batches(results)

    return repartition_and_sort(frame, keys).mapInArrow(apply, returns)


def repartition_and_sort(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal out the groups of equal ``keys`` over as many tasks as their size calls for, each group's rows in a row."""
    return frame.repartition(*keys).sortWithinPartitions(*keys)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``keys`` into one batch per key."""
    parts, current = [], None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *changes.tolist(), len(batch)]):
            key = values[start].tolist()
            if parts and key != current:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
            current = key
    if parts:
        yield pa.concat_batches(parts)
