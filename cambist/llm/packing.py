"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost. With a per-document
attention mask, the cost is the sum of the squared piece lengths. Pieces are assigned longest first
to the best-fitting open sequence with enough capacity in every dimension. They are hash-partitioned
into bounded-size pools that are packed independently, which wastes less than one sequence per pool.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from cambist.llm.batches import map_groups
from cambist.session import checkpoint

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"


class SequenceCapacity(NamedTuple):
    """Capacity limits for one sequence. ``attention`` defaults to the cost of one full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = RESIDUAL_NORM,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    pool_pieces: int = 2**14,
) -> DataFrame:
    """Pack rows by their ``length`` column, adding or replacing ``sequence_id`` and ``offset``.

    Demand and remaining capacity are normalized by the total capacity. ``residual_norm`` selects the
    sequence with the smallest weighted squared residual, and ``dot_product`` the one whose load has the
    largest weighted dot product with the piece's demand. Ties go to the sequence opened first.
    Offsets are contiguous and start at 0.

    Every row is assigned, including duplicates. A null length is treated as 0, and a piece that exceeds
    any capacity limit gets its own sequence. Empty input produces empty output.
    """
    if rule not in (RESIDUAL_NORM, DOT_PRODUCT):
        raise ValueError(
            f"The rule must be {RESIDUAL_NORM} or {DOT_PRODUCT}, not {rule}."
        )
    # Checkpoint the row ids so that pool and sequence assignments stay the same across task retries.
    indexed_df = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            struct("*").alias("row"),
        )
    )
    num_pools = indexed_df.count() // pool_pieces + 1

    def pack_pool(pool: pa.RecordBatch) -> pa.RecordBatch:
        pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
        local_ids, offsets = pack_best_fit(
            pool["length"].to_numpy(), capacity, rule, weights
        )
        sequence_ids = local_ids * num_pools + pool["pool"][0].as_py()
        return pa.record_batch(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled_df = indexed_df.select(
        "number", "length", pmod(xxhash64("number"), lit(num_pools)).alias("pool")
    )
    assignments_df = map_groups(
        pooled_df, ["pool"], pack_pool, "number long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments_df.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``token_ids``, with the piece start offsets as ``boundaries``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        col("parts.offset").alias("boundaries"),
        token_ids.alias("token_ids"),
    )


def pack_best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    rule: str,
    weights: tuple[float, float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each one's zero-based sequence id and offset in that sequence."""
    limits = capacity.vector()[:, None]
    scale = np.array(weights) / limits[:, 0].astype(float) ** 2
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])[:, :, None]
    remaining = np.tile(limits, len(lengths))
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_open = 0
    for i, demand in enumerate(demands):
        candidates = np.flatnonzero((remaining[:, :num_open] >= demand).all(axis=0))
        if not len(candidates):
            best_id, num_open = num_open, num_open + 1
        elif rule == RESIDUAL_NORM:
            best_id = candidates[
                np.argmin(
                    scale
                    @ np.square(
                        remaining.take(candidates, axis=1) - demand, dtype=float
                    )
                )
            ]
        else:
            best_id = candidates[
                np.argmax(
                    (scale * demand[:, 0])
                    @ (limits - remaining.take(candidates, axis=1))
                )
            ]
        sequence_ids[i], offsets[i] = best_id, capacity.tokens - remaining[0, best_id]
        remaining[:, best_id] -= demand[:, 0]
    return sequence_ids, offsets
