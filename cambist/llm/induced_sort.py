"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with the priority queues and LCP induction of
Bingmann, Fischer and Osipov (2013). A leftmost S-type (LMS) suffix is smaller than the suffixes
at both adjacent positions. Once the LMS suffixes are sorted, an ascending pass over the symbols
induces the order of all L-type suffixes, and a descending pass that of the S-type suffixes.
The LMS suffixes are sorted by replacing each LMS substring with its rank and recursively sorting
the suffixes of this reduced text.

Each pass holds one block of suffixes in memory at a time. Pending suffixes are stored in a disk-backed
queue as (position, LCP) records; texts and results are memory-mapped files.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from cambist.llm.disk_queue import DiskQueue, SpillConfig

MAX_LCP_LIMIT = 2**15

_LCP_BITS = 16
_UP, _DOWN = 1, -1
_BANDS = 24
_MIN_BAND_SIZE = 2048
_MAX_COMPARISON_WIDTH = 64


class SuffixArray(NamedTuple):
    """Sorted suffix positions and the LCP length of each suffix with the previous one."""

    positions: np.ndarray
    common: np.ndarray


class _Block(NamedTuple):
    """A block of suffixes sorted by an induction pass, with a mask separating induced suffixes from seeds."""

    positions: np.ndarray
    common: np.ndarray
    induced: np.ndarray


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, space: SpillConfig
) -> SuffixArray:
    """Sort all suffixes of ``text``, capping LCP values at ``max_lcp``, which must not exceed ``MAX_LCP_LIMIT``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique sentinel of 0.
    """
    level = _RecursionLevel(text, alphabet_size, space)
    lms_suffixes = _sort_lms_suffixes(level, max_lcp)
    ascending = level.sweep(lms_suffixes, _UP, max_lcp)
    # The sentinel is the only suffix that is never induced, so it seeds the descending pass along with the L-type suffixes.
    seeds = _reverse_suffixes(
        (
            _filter_suffixes(b, b.induced | (b.positions == len(text) - 1))
            for b in ascending
        ),
        len(text),
        space,
    )
    return _reverse_suffixes(
        (SuffixArray(*block[:2]) for block in level.sweep(seeds, _DOWN, max_lcp)),
        len(text),
        space,
    )


class _RecursionLevel:
    """One SA-IS recursion level. Symbols are grouped into *bands*: one symbol, or several whose suffixes fit a block."""

    def __init__(self, text: np.ndarray, alphabet_size: int, space: SpillConfig):
        self.text, self.space = text, space
        counts = space.zeros(alphabet_size, np.int64)
        for chunk in space.blocks(len(text)):
            np.add.at(counts, text[chunk], 1)
        band_size = min(max(len(text) // _BANDS, _MIN_BAND_SIZE), space.block)
        self._band_of = space.zeros(alphabet_size, np.int32)
        self._symbols_in = np.zeros(2 * len(text) // band_size + 2, np.int64)
        offset = 0
        for chunk in space.blocks(alphabet_size):
            bucket_ends = offset + np.cumsum(counts[chunk])
            # A symbol whose bucket crosses a multiple of the band size gets its own band.
            self._band_of[chunk] = (bucket_ends - counts[chunk]) // band_size + (
                bucket_ends - 1
            ) // band_size
            np.add.at(self._symbols_in, self._band_of[chunk][counts[chunk] > 0], 1)
            offset = bucket_ends[-1]

    def by_first_symbol(self, positions: np.ndarray) -> SuffixArray:
        """Sort suffixes by their first symbol only."""
        sorted_positions = self.space.zeros(len(positions), positions.dtype)
        offset = 0
        with DiskQueue(self.space) as queue:
            for chunk in self.space.blocks(len(positions)):
                symbols, order = _stable_sort_with_indices(self.text[positions[chunk]])
                queue.push(
                    self._band_of[symbols], positions[chunk][order].astype(np.int64)
                )
            for band in np.flatnonzero(self._symbols_in).tolist():
                while len(block := queue.pop(band)):
                    sorted_positions[offset : offset + len(block)] = block[
                        _stable_sort_with_indices(self.text[block])[1]
                    ]
                    offset += len(block)
        return SuffixArray(
            sorted_positions, np.broadcast_to(np.uint16(0), len(sorted_positions))
        )

    def sweep(
        self, seeds: SuffixArray, direction: int, max_lcp: int
    ) -> Iterator[_Block]:
        """Run one induction pass, yielding the seeds and all suffixes they induce, sorted in ``direction``.

        An LCP of 0 in a seed or a queued record means that it has not been computed yet.
        """
        seed_counts = np.zeros_like(self._symbols_in)
        for chunk in self.space.blocks(len(seeds.positions)):
            seed_counts += np.bincount(
                self._band_of.take(self.text.take(seeds.positions[chunk])),
                minlength=len(seed_counts),
            )
        offset, last_position = 0, None
        with DiskQueue(self.space) as queue:
            for band in np.flatnonzero(self._symbols_in)[::direction].tolist():
                band_seeds = SuffixArray(
                    *(column[offset : offset + seed_counts[band]] for column in seeds)
                )
                offset += seed_counts[band]
                for block in self._blocks_of(band, queue, band_seeds, direction):
                    if max_lcp:
                        self._measure(block, last_position, max_lcp)
                    self._push_predecessors(block, band, queue, direction, max_lcp)
                    last_position = block.positions[-1]
                    yield block

    def turning(
        self, blocks: Iterable[_Block], direction: int
    ) -> Iterator[SuffixArray]:
        """Yield the induced suffixes at L/S type boundaries, where induction stops."""
        for block in blocks:
            induced = block.positions[block.induced]
            prev_symbols = self.text[induced - 1]
            symbols = self.text[induced]
            boundaries = induced[
                (induced > 0)
                & (
                    (prev_symbols < symbols)
                    if direction == _UP
                    else (prev_symbols > symbols)
                )
            ]
            yield SuffixArray(boundaries, np.zeros(len(boundaries), np.uint16))

    def _blocks_of(
        self, band: int, queue: DiskQueue, seeds: SuffixArray, direction: int
    ) -> Iterator[_Block]:
        if self._symbols_in[band] > 1:
            queued = _unpack_suffixes(queue.pop(band))
            if len(queued.positions) or len(seeds.positions):
                yield self._merge_band(band, queued, seeds, direction)
            return
        while len(records := queue.pop(band)):
            yield _Block(*_unpack_suffixes(records), np.ones(len(records), bool))
        for chunk in self.space.blocks(len(seeds.positions)):
            positions = seeds.positions[chunk].astype(np.int64)
            yield _Block(
                positions, seeds.common[chunk].copy(), np.zeros(len(positions), bool)
            )

    def _merge_band(
        self, band: int, queued: SuffixArray, seeds: SuffixArray, direction: int
    ) -> _Block:
        """Sort a multi-symbol band. Per symbol, the order is: queued suffixes, those induced within the band, seeds."""
        seed_start = len(queued.positions)
        num_inputs = len(queued.positions) + len(seeds.positions)
        frontiers = [np.concatenate([queued.positions, seeds.positions])]
        successor_chunks = []
        start = 0
        is_induced = np.arange(num_inputs) < seed_start
        while len(frontier := frontiers[-1]):
            prev_symbols = self.text[frontier - 1]
            sources = np.flatnonzero(
                self._induces(frontier, prev_symbols, is_induced, direction)
                & (self._band_of[prev_symbols] == band)
            )
            successor_chunks.append(start + sources)
            frontiers.append(frontier[sources] - 1)
            start, is_induced = start + len(frontier), True
        positions = np.concatenate(frontiers)
        successors = np.concatenate(successor_chunks)

        tiebreakers = np.arange(len(positions))
        tiebreakers[seed_start:num_inputs] += len(successors)
        tiebreakers[num_inputs:] = seed_start
        keys = (
            self.text[positions].astype(np.int64) * (direction * len(positions))
            + tiebreakers
        )
        keys[num_inputs:] += _rank_linked_lists(
            keys[successors], successors - num_inputs
        )
        order = np.argsort(keys)
        lcp = np.concatenate(
            [queued.common, seeds.common, np.zeros(len(successors), np.uint16)]
        )
        return _Block(
            positions[order], lcp[order], (order < seed_start) | (order >= num_inputs)
        )

    def _induces(
        self,
        positions: np.ndarray,
        prev_symbols: np.ndarray,
        is_induced: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        symbols = self.text[positions]
        in_later_bucket = (
            (prev_symbols > symbols) if direction == _UP else (prev_symbols < symbols)
        )
        return (positions > 0) & (
            in_later_bucket | (is_induced & (prev_symbols == symbols))
        )

    def _measure(self, block: _Block, last_position: int | None, max_lcp: int) -> None:
        """Fill in the LCP values that were not induced by comparing the text directly."""
        missing = np.flatnonzero(block.common == 0)
        if last_position is None:
            missing = missing[1:]
        prev_positions = np.where(
            missing > 0, block.positions[missing - 1], last_position or 0
        )
        block.common[missing] = _extend_lcp(
            self.text, block.positions[missing], prev_positions, 0, max_lcp
        )

    def _push_predecessors(
        self, block: _Block, band: int, queue: DiskQueue, direction: int, max_lcp: int
    ) -> None:
        """Enqueue the suffixes a block induces. For equal first symbols, the LCP is the successors' LCP plus one."""
        prev_symbols = self.text[block.positions - 1]
        band_distances = direction * (self._band_of.take(prev_symbols) - band)
        include_current_band = self._symbols_in[band] == 1 and block.induced[0]
        sources = np.flatnonzero(
            (band_distances >= (0 if include_current_band else 1))
            & (block.positions > 0)
        )
        symbols, order = _stable_sort_with_indices(prev_symbols[sources])
        sources = sources[order]
        records = (block.positions[sources] - 1) << _LCP_BITS
        if max_lcp and len(ties := np.flatnonzero(symbols[1:] == symbols[:-1])):
            successor_lcp = _range_minima(
                block.common, sources[ties] + 1, sources[1:][ties] + 1
            )
            records[1:][ties] |= np.minimum(successor_lcp + 1, max_lcp)
        queue.push(self._band_of[symbols], records)


def _sort_lms_suffixes(level: _RecursionLevel, max_lcp: int) -> SuffixArray:
    """Sort the LMS suffixes via the reduced text and map its LCP values back to the original text."""
    text, space = level.text, level.space
    lms_positions = _find_lms_positions(text, space)
    order, reduced_text, num_distinct = _rank_lms_substrings(level, lms_positions)
    reduced_lcp = space.zeros(len(lms_positions), np.uint16)
    if num_distinct < len(lms_positions):
        # Each reduced symbol covers at least two original symbols, so the LCP cap can be halved.
        order, reduced_lcp = sort_suffixes(
            reduced_text, num_distinct, -(-max_lcp // 2), space
        )
    result = SuffixArray(
        space.zeros(len(lms_positions), lms_positions.dtype),
        space.zeros(len(lms_positions), np.uint16),
    )
    result.positions[0] = len(text) - 1
    for chunk in space.blocks(len(lms_positions), 1):
        result.positions[chunk] = positions = lms_positions[order[chunk]]
        known_lcp = lms_positions[order[chunk] + reduced_lcp[chunk]] - positions
        result.common[chunk] = _extend_lcp(
            text,
            positions,
            result.positions[chunk.start - 1 : chunk.stop - 1],
            known_lcp,
            max_lcp,
        )
    return result


def _find_lms_positions(text: np.ndarray, space: SpillConfig) -> np.ndarray:
    """Return the LMS positions (S-type positions preceded by an L-type one), including the sentinel."""
    lms_positions = space.zeros(len(text) // 2 + 1, _get_index_dtype(len(text)))
    count = 0
    run_ends = np.zeros(0, np.int64)
    for chunk in space.blocks(len(text) - 1):
        run_ends = np.concatenate(
            [
                run_ends[-1:],
                chunk.start + np.flatnonzero(text[1:][chunk] != text[chunk]),
            ]
        )
        is_l_type = text[run_ends] > text[1:][run_ends]
        chunk_lms = run_ends[:-1][is_l_type[:-1] & ~is_l_type[1:]] + 1
        lms_positions[count : count + len(chunk_lms)] = chunk_lms
        count += len(chunk_lms)
    lms_positions[count] = len(text) - 1
    return lms_positions[: count + 1]


def _rank_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort the LMS substrings and return their sort order, dense ranks and distinct count."""
    text, space = level.text, level.space
    leftmost_l = _reverse_suffixes(
        level.turning(level.sweep(level.by_first_symbol(lms_positions), _UP, 0), _UP),
        len(lms_positions),
        space,
    )
    sorted_lms = _reverse_suffixes(
        level.turning(level.sweep(leftmost_l, _DOWN, 0), _DOWN),
        len(lms_positions),
        space,
    ).positions

    index_lookup = space.zeros(len(text) // 2 + 1, lms_positions.dtype)
    for chunk in space.blocks(len(lms_positions)):
        index_lookup[lms_positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
    order = space.zeros(len(lms_positions), lms_positions.dtype)
    ranks = space.zeros(len(lms_positions), lms_positions.dtype)
    last_rank = 0
    order[0] = len(lms_positions) - 1
    for chunk in space.blocks(len(sorted_lms)):
        positions = sorted_lms[chunk]
        order[1:][chunk] = lms_indices = index_lookup[positions >> 1]
        lengths = lms_positions[lms_indices + 1] - positions + 1
        prev_positions = lms_positions[order[chunk]]
        is_equal = (
            lms_positions.take(order[chunk] + 1, mode="clip") - prev_positions + 1
            == lengths
        )
        is_equal[is_equal] = (
            _extend_lcp(
                text,
                positions[is_equal],
                prev_positions[is_equal],
                0,
                lengths[is_equal],
            )
            == lengths[is_equal]
        )
        ranks[lms_indices] = last_rank + np.cumsum(~is_equal)
        last_rank += np.count_nonzero(~is_equal)
    return order, ranks, last_rank + 1


def _filter_suffixes(block: _Block, mask: np.ndarray) -> SuffixArray:
    """Filter a block by ``mask``, resetting the LCP for recomputation wherever the previous suffix was dropped."""
    return SuffixArray(
        block.positions[mask], (block.common * np.append(False, mask[:-1]))[mask]
    )


def _reverse_suffixes(
    chunks: Iterable[SuffixArray], capacity: int, space: SpillConfig
) -> SuffixArray:
    """Store a stream of suffixes in reverse order, shifting LCP values so each still refers to the previous suffix."""
    positions = space.zeros(capacity, np.int64)
    lcp = space.zeros(capacity + 1, np.uint16)
    stop = capacity
    for chunk in chunks:
        start = stop - len(chunk.positions)
        positions[start:stop], lcp[start + 1 : stop + 1] = (
            chunk.positions[::-1],
            chunk.common[::-1],
        )
        stop = start
    return SuffixArray(positions[stop:], lcp[stop:capacity])


def _rank_linked_lists(keys: np.ndarray, next_indices: np.ndarray) -> np.ndarray:
    """Rank linked lists of keys by pointer doubling. A negative index marks a tail, whose key must be unique."""
    next_indices = np.where(next_indices < 0, np.arange(len(keys)), next_indices)
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(keys):
            return ranks
        keys = ranks * len(keys) + ranks[next_indices]
        next_indices = next_indices[next_indices]


def _extend_lcp(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    known_lcp: np.ndarray | int,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Extend the LCP of each pair of distinct suffixes from ``known_lcp``, capped at ``max_lcp``."""
    lcp = np.zeros(len(left_starts), np.int64) + known_lcp
    limits = np.zeros_like(lcp) + max_lcp
    pending = np.flatnonzero(
        (lcp < limits) & (text[left_starts + lcp] == text[right_starts + lcp])
    )
    width = 4
    while len(pending):
        left = left_starts[pending] + lcp[pending]
        right = right_starts[pending] + lcp[pending]
        width = min(
            2 * width, _MAX_COMPARISON_WIDTH, len(text) - max(left.max(), right.max())
        )
        windows = as_strided(text, (len(text) - width + 1, width), 2 * text.strides)
        mismatches = windows[left] != windows[right]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[pending] += np.where(is_full_match, width, first_mismatch)
        pending = pending[is_full_match]
        pending = pending[lcp[pending] < limits[pending]]
    return np.minimum(lcp, limits)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table."""
    powers = np.frexp(stops - starts)[1] - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        step = 2 ** (power - 1)
        count = len(values) - 2**power + 1
        np.minimum(
            table[power - 1, :count],
            table[power - 1, step : step + count],
            out=table[power, :count],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    index_bits = len(symbols).bit_length()
    keys = np.sort((symbols.astype(np.int64) << index_bits) | np.arange(len(symbols)))
    return keys >> index_bits, keys & (2**index_bits - 1)


def _unpack_suffixes(records: np.ndarray) -> SuffixArray:
    return SuffixArray(records >> _LCP_BITS, records.astype(np.uint16))


def _get_index_dtype(length: int) -> type:
    return np.int32 if length < 2**31 - MAX_LCP_LIMIT else np.int64
