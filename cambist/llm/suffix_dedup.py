"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. For per-shard suffix arrays to find
all duplicate windows, every copy of a window must be co-located in one shard:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-width substrings, so equal windows
   have equal anchors. Adjacent windows usually share an anchor and are grouped into one *segment*.
2. Segments with a unique anchor contain no duplicates. The rest are assigned to a bucket (``shelf``),
   the same for all segments of an anchor, and adjacent segments in a bucket are merged into *passages*.
3. Identical passages are deduplicated and counted, so a text with a billion copies is sorted once.
4. Whole buckets are packed into shards. Each shard's suffix array is built by external induced sorting;
   a window is a duplicate if its suffix shares a ``min_bytes`` prefix with an adjacent suffix or its
   passage has multiple copies.
5. A skewed bucket, such as one caused by a very common line, is salted across tasks. Each part finds
   its local duplicates and keeps one copy of every window; only those copies go through these steps
   again, with progressively wider anchors, up to the window length.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    floor,
    greatest,
    inline,
    inline_outer,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cambist.llm.batches import (
    flatten_bytes,
    repartition_and_sort,
    iter_sorted_groups,
    make_batched_udf,
)
from cambist.llm.disk_queue import SpillConfig
from cambist.llm.fingerprints import hash_windows
from cambist.llm.groups import compute_group_totals, join_group_totals, release_shuffles
from cambist.llm.induced_sort import MAX_LCP_LIMIT, sort_suffixes
from cambist.operators.lookup import lookup_join, estimate_size_bytes
from cambist.session import checkpoint, get_shared_dir

SPILL_DIR_CONF = "spark.cambist.spillDir"

_PASSAGE_WINDOWS = 2**14
_HASH_BATCH_SIZE = 2**15
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2

_SEGMENTS_TYPE = "array<struct<start: int, stop: int, anchor: long, recurs: boolean>>"
_PASSAGES_TYPE = "array<struct<shelf: long, offset: int, digest: binary, data: binary>>"
_ARROW_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "shelf": pa.int64(),
            "offset": pa.int32(),
            "digest": pa.binary(),
            "data": pa.binary(),
        }
    )
)
_RANGES_TYPE = "array<struct<start: int, stop: int>>"
_ARROW_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_EXCERPTS_TYPE = "array<struct<offset: int, data: binary>>"
_ARROW_EXCERPTS_TYPE = pa.list_(pa.struct({"offset": pa.int32(), "data": pa.binary()}))
_ARROW_RESULT_TYPE = pa.struct(
    {"spans": _ARROW_RANGES_TYPE, "kept": pa.binary(), "text": pa.string()}
)
_MARKED_RUN_RE = re.compile(rb"\x01+")


def remove_duplicate_substrings(
    documents_df: DataFrame,
    min_bytes: int = 200,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 2**21,
    shelf_passages: int = 512,
    space: SpillConfig | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that is duplicated within or across documents.

    Duplicates are detected on the input, and all occurrences are removed, including overlapping ones.
    Adds ``removed_spans`` (maximal byte ranges, ``stop`` exclusive), ``kept_bytes``, and ``kept_text``,
    which also drops partially removed characters. Existing columns with those names are replaced.

    A null text has no bytes and its ``kept_text`` is null. Every row is treated as a document, even if its
    ``key`` is null or not unique, so duplicate rows count as duplicates. Empty input yields empty output.
    ``shard_bytes``, ``shelf_passages`` and ``space`` tune execution and never affect the result.
    """
    if not 1 <= min_bytes <= MAX_LCP_LIMIT:
        raise ValueError(f"min_bytes must be between 1 and {MAX_LCP_LIMIT}.")
    search = _DuplicateSubstringSearch(
        min_bytes,
        shard_bytes,
        shelf_passages,
        space or _get_spill_config(documents_df.sparkSession),
    )
    keyed_df = documents_df.select(
        struct(col(key).alias("key"), xxhash64(text).alias("version")).alias("owner"),
        struct("*").alias("row"),
    )
    original_text = col("row")[text].cast("string")
    text_bytes = coalesce(original_text, lit("")).cast("binary")
    texts_df = keyed_df.select("owner", text_bytes.alias("data"))
    widths = sorted({max(min_bytes // 4, 1), max(7 * min_bytes // 8, 1), min_bytes})
    duplicates_df = checkpoint(
        search.repeated_windows(
            texts_df.filter(F.length("data") >= min_bytes), widths, by_home=True
        )
    )
    release_shuffles(documents_df.sparkSession)

    remove_udf = make_batched_udf(
        partial(_remove_spans, length=min_bytes),
        f"spans {_RANGES_TYPE}, kept binary, text string",
    )
    joined_df = keyed_df.join(duplicates_df.hint("merge"), "owner", "left")
    result = remove_udf(when(col("windows").isNotNull(), text_bytes), "windows")
    new_cols = {
        "removed_spans": result["spans"],
        "kept_bytes": coalesce(result["kept"], text_bytes),
        "kept_text": coalesce(result["text"], original_text),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in documents_df.columns
        if name.lower() not in new_cols
    ]
    return joined_df.select(
        *passthrough_cols, *[column.alias(name) for name, column in new_cols.items()]
    )


def deduplicate_text_column(
    documents_df: DataFrame,
    min_bytes: int = 200,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` of ``remove_duplicate_substrings``, leaving other columns unchanged."""
    other_cols = [col(f"`{name}`") for name in documents_df.columns if name != text]
    wrapped_df = documents_df.select(
        col(key).alias("key"),
        col(text).alias("text"),
        struct(*other_cols).alias("others"),
    )
    deduped_df = remove_duplicate_substrings(wrapped_df, min_bytes, "key")
    output_cols = {
        name: deduped_df.kept_text if name == text else deduped_df.others[name]
        for name in documents_df.columns
    }
    return deduped_df.select(
        *[column.alias(name) for name, column in output_cols.items()]
    )


class _DuplicateSubstringSearch:
    def __init__(
        self, length: int, shard_bytes: int, shelf_passages: int, space: SpillConfig
    ):
        self._length = length
        self._shard_bytes = shard_bytes
        self._shelf_passages = shelf_passages
        self._space = space

    def repeated_windows(
        self, texts: DataFrame, widths: list[int], by_home: bool = False
    ) -> DataFrame:
        """Return the ranges of duplicate ``windows`` for each owner in ``texts`` (``owner``, ``data``) that has any.

        By default each anchor gets its own bucket. With ``by_home``, an anchor is bucketed by one of the
        texts that contain it, which keeps a duplicated span contiguous.
        """
        occurrences_df = checkpoint(self._passages(texts, widths[0], by_home))
        release_shuffles(texts.sparkSession)
        passages_df = checkpoint(
            occurrences_df.groupBy("shelf", "digest", "data").agg(
                count("*").alias("group_size")
            )
        )
        duplicates_df = self._search_shelves(passages_df, widths[1:])
        matched_df = join_group_totals(
            occurrences_df.select("owner", "offset", "digest"),
            duplicates_df,
            "digest",
            ["owner", "offset"],
        )
        return matched_df.groupBy("owner").agg(_collect_windows())

    def _passages(self, texts: DataFrame, width: int, by_home: bool) -> DataFrame:
        """Return every occurrence of a passage that may contain a duplicate, with its ``shelf`` and ``offset``."""
        segments_df = checkpoint(self._shared_segments(texts, width, by_home))
        release_shuffles(texts.sparkSession)
        merge_udf = make_batched_udf(
            partial(_merge_segments, length=self._length), _PASSAGES_TYPE
        )
        passages_df = texts.join(segments_df.hint("merge"), "owner").withColumn(
            "passages", merge_udf("data", "segments")
        )
        return passages_df.select("owner", inline_outer("passages"))

    def _shared_segments(
        self, texts: DataFrame, width: int, by_home: bool
    ) -> DataFrame:
        """Return each text's ``segments`` whose anchor occurs more than once, sorted and with their bucket IDs."""
        segments_udf = make_batched_udf(
            partial(_find_segments, length=self._length, width=width), _SEGMENTS_TYPE
        )
        segmented_df = checkpoint(
            texts.select("owner", segments_udf("data").alias("segments"))
        )
        segments_df = segmented_df.select("owner", inline("segments"))
        shared_anchors_df = compute_group_totals(
            segments_df,
            "anchor",
            F.max("recurs").alias("recurs"),
            F.min(F.hash("owner", floor(col("start") / _PASSAGE_WINDOWS))).alias(
                "home"
            ),
            keep=(col("group_size") > 1) | col("recurs"),
        )
        bucket_id = col("home" if by_home else "anchor").cast("long")
        candidates_df = join_group_totals(
            segments_df.drop("recurs"), shared_anchors_df, "anchor", ["owner", "start"]
        )
        bucketed_segment = struct("start", "stop", bucket_id.alias("shelf"))
        return candidates_df.groupBy("owner").agg(
            sort_array(collect_set(bucketed_segment)).alias("segments")
        )

    def _search_shelves(
        self, passages_df: DataFrame, remaining_widths: list[int]
    ) -> DataFrame:
        """Return the ``digest``, ``group_size`` and duplicate ``windows`` of each distinct passage that has any."""
        num_parts = ceil(
            greatest(
                count("*") / self._shelf_passages,
                F.sum(F.length("data")) / self._shard_bytes,
            )
        )
        skewed_df = compute_group_totals(
            passages_df,
            "shelf",
            num_parts.alias("parts"),
            keep=(col("parts") > 1) & bool(remaining_widths),
        )
        skewed_bytes = estimate_size_bytes(skewed_df)
        salted_df = lookup_join(
            passages_df,
            skewed_df.drop("group_size"),
            ["shelf"],
            ["digest"],
            size=skewed_bytes,
        ).fillna(1, "parts")
        salted_df = salted_df.withColumn(
            "shelf", xxhash64("shelf", pmod(xxhash64("digest"), col("parts")))
        )
        search_fn = partial(
            _build_and_search_shards,
            shard_bytes=self._shard_bytes,
            length=self._length,
            space=self._space,
        )
        schema = f"digest binary, group_size long, windows {_RANGES_TYPE}, excerpts {_EXCERPTS_TYPE}"
        results_df = checkpoint(
            repartition_and_sort(salted_df, ["shelf"]).mapInArrow(search_fn, schema)
        )
        duplicates_df = results_df.filter(size("windows") > 0).drop("excerpts")
        if not skewed_bytes:
            return duplicates_df
        excerpts_df = results_df.select("digest", "group_size", inline("excerpts"))
        texts_df = excerpts_df.select(
            struct("digest", "group_size", "offset").alias("owner"), "data"
        )
        cross_part_df = self.repeated_windows(texts_df, remaining_widths).select(
            "owner.*", "windows"
        )
        combined_df = duplicates_df.withColumn("offset", lit(0)).unionByName(
            cross_part_df
        )
        return checkpoint(
            combined_df.groupBy("digest", "group_size").agg(_collect_windows())
        )


def _collect_windows() -> Column:
    """Aggregate the ``windows`` of a group, shifting each by its row's ``offset``."""

    def shift_range(window_range: Column) -> Column:
        return struct(
            *[
                (window_range[field] + col("offset")).alias(field)
                for field in ("start", "stop")
            ]
        )

    return flatten(collect_set(transform("windows", shift_range))).alias("windows")


def _build_and_search_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int, length: int, space: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's buckets into shards and search each shard in turn."""
    buckets, buffered_bytes = [], 0
    for bucket in iter_sorted_groups(batches, ["shelf"]):
        buckets.append(bucket)
        buffered_bytes += bucket["data"].nbytes
        if buffered_bytes >= shard_bytes:
            yield _search_shard(pa.concat_batches(buckets), length, space)
            buckets, buffered_bytes = [], 0
    if buckets:
        yield _search_shard(pa.concat_batches(buckets), length, space)


def _search_shard(
    shard: pa.RecordBatch, length: int, space: SpillConfig
) -> pa.RecordBatch:
    """Build a suffix array over a shard's passages and return each passage's ranges of duplicate ``windows``.

    Passages from a salted bucket also get ``excerpts``, which together cover all of their distinct windows.
    """
    data, offsets = flatten_bytes(shard["data"])
    starts = offsets + np.arange(len(offsets))
    text = space.zeros(starts[-1] + 1, np.uint16)
    has_copies = space.zeros(starts[-1] + 1, bool)
    for start, (data_start, data_stop), num_copies in zip(
        starts, pairwise(offsets), shard["group_size"].to_numpy()
    ):
        stop = start + data_stop - data_start
        np.add(data[data_start:data_stop], np.uint16(_FIRST_BYTE), out=text[start:stop])
        text[stop], has_copies[start:stop] = _SEPARATOR, num_copies > 1
    text[-1] = _END

    suffix_array, lcp = sort_suffixes(text, 256 + _FIRST_BYTE, length, space)
    is_duplicate = space.zeros(len(text), bool)
    is_redundant = space.zeros(len(text), bool)
    is_salted = shard["parts"].to_numpy() > 1
    for block in space.blocks(len(text), 1):
        positions = suffix_array[block]
        matches = lcp[block] >= length
        predecessors = suffix_array[block.start - 1 : block.stop - 1][matches]
        is_duplicate[positions[matches | has_copies[positions]]] = is_duplicate[
            predecessors
        ] = is_redundant[positions[matches]] = True

    # Exclude each passage's trailing suffixes: they cross into the next passage and are not valid windows.
    window_slices = [slice(start, stop - length) for start, stop in pairwise(starts)]
    excerpts = [[] for _ in window_slices]
    for row in np.flatnonzero(is_salted):
        passage = shard["data"][row].as_py()
        retained_ranges = _find_marked_runs(~is_redundant[window_slices[row]])
        excerpts[row] = [
            (start, passage[start : stop + length - 1])
            for start, stop in retained_ranges
        ]
    windows = pa.array(
        [
            _find_marked_runs(is_duplicate[window_slice])
            for window_slice in window_slices
        ],
        _ARROW_RANGES_TYPE,
    )
    columns = [
        shard["digest"],
        shard["group_size"],
        windows,
        pa.array(excerpts, _ARROW_EXCERPTS_TYPE),
    ]
    return pa.record_batch(columns, ["digest", "group_size", "windows", "excerpts"])


def _find_marked_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    return [run.span() for run in _MARKED_RUN_RE.finditer(mask.tobytes())]


def _find_segments(texts: pa.Array, length: int, width: int) -> pa.Array:
    """Split each text into runs of windows sharing an anchor; ``recurs`` flags possible duplicates within a run."""
    data, offsets = flatten_bytes(texts)
    run_starts, anchors, recurs = _find_anchor_runs(data, length, width)
    window_ends = offsets[1:] - length + 1
    boundaries = np.unique(
        np.concatenate([run_starts, offsets, window_ends]), return_counts=True
    )[0]
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < window_ends[text_idx]
    starts, stops, text_idx = (
        boundaries[:-1][is_valid],
        boundaries[1:][is_valid],
        text_idx[is_valid],
    )
    run_idx = np.searchsorted(run_starts, starts, "right") - 1
    columns = [
        (bounds - offsets[text_idx]).astype(np.int32) for bounds in (starts, stops)
    ] + [anchors[run_idx], recurs[run_idx]]
    segments = pa.StructArray.from_arrays(
        columns, ["start", "stop", "anchor", "recurs"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), segments)


def _find_anchor_runs(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start position, its anchor, and whether that anchor recurs within the run."""
    run_starts = []
    anchors = []
    recurring_runs = []
    num_runs = 0
    for batch_start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        hashes = hash_windows(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + length], width
        ).view(np.int64)
        min_hashes = _sliding_minima(hashes, length - width + 1)
        same_anchor = min_hashes[1:] == min_hashes[:-1]
        change_idx = np.flatnonzero(np.append(batch_start == 0, ~same_anchor))
        recurrence_idx = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == min_hashes[:-1])
        )
        recurring_runs.append(
            np.unique(
                num_runs - 1 + np.searchsorted(change_idx, recurrence_idx, "right")
            )
        )
        run_starts.append(batch_start + change_idx)
        anchors.append(min_hashes[change_idx])
        num_runs += len(change_idx)
    recurs = np.zeros(num_runs, bool)
    recurs[np.concatenate(recurring_runs)] = True
    return np.concatenate(run_starts), np.concatenate(anchors), recurs


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _merge_segments(texts: pa.Array, segments: pa.Array, length: int) -> pa.Array:
    """Merge each text's consecutive, overlapping segments in the same bucket into passages of bounded size."""
    starts, stops, bucket_ids = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    text_idx = np.repeat(np.arange(len(texts)), segments.value_lengths().to_numpy())
    is_boundary = (
        (text_idx[1:] != text_idx[:-1])
        | (bucket_ids[1:] != bucket_ids[:-1])
        | (starts[1:] >= stops[:-1] + length)
    )
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    last_idx = np.flatnonzero(np.append(is_boundary, True))
    contents = texts.to_pylist()
    passages = [[] for _ in range(len(texts))]
    merged = np.column_stack(
        [text_idx[first_idx], bucket_ids[first_idx], starts[first_idx], stops[last_idx]]
    )
    for row, bucket_id, start, stop in merged.tolist():
        for offset in range(start, stop, _PASSAGE_WINDOWS):
            data = contents[row][
                offset : min(offset + _PASSAGE_WINDOWS, stop) + length - 1
            ]
            passages[row].append(
                (
                    bucket_id,
                    offset,
                    xxhash.xxh3_128_digest(data, bucket_id % 2**64),
                    data,
                )
            )
    return pa.array(passages, _ARROW_PASSAGES_TYPE)


def _remove_spans(texts: pa.Array, windows: pa.Array, length: int) -> pa.Array:
    """Merge each text's duplicate windows into spans and return the spans with the remaining bytes and text."""
    results = []
    for data, ranges in zip(texts.to_pylist(), windows.to_pylist()):
        if ranges is None:
            results.append(([], None, None))
            continue
        spans = []
        for start, stop in sorted(
            (window_range["start"], window_range["stop"] + length - 1)
            for window_range in ranges
        ):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
            else:
                spans.append((start, stop))
        kept_chunks = [
            data[prev_span[1] : next_span[0]]
            for prev_span, next_span in pairwise([(0, 0), *spans, (len(data), 0)])
        ]
        results.append(
            (
                spans,
                b"".join(kept_chunks),
                "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
            )
        )
    return pa.array(results, _ARROW_RESULT_TYPE)


def _get_spill_config(spark: SparkSession) -> SpillConfig:
    """Configure spilling to ``SPILL_DIR_CONF`` (default: the shared directory), which must be mounted on executors."""
    spill_uri = urlparse(spark.conf.get(SPILL_DIR_CONF, None) or get_shared_dir(spark))
    if spill_uri.scheme not in ("", "file"):
        raise ValueError(
            f"Files in {spill_uri.geturl()} cannot be memory-mapped; set {SPILL_DIR_CONF} to a mounted folder."
        )
    return SpillConfig(unquote(spill_uri.path))
