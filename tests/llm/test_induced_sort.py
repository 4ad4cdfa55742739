"""Tests comparing external induced sorting with brute-force suffix sorting."""

import os
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cambist.llm.disk_queue import DiskQueue, SpillConfig
from cambist.llm.induced_sort import sort_suffixes


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    period=st.lists(st.integers(1, 2), max_size=40)
    | st.lists(st.integers(1, 30), max_size=40),
    repeats=st.integers(1, 5),
    limit=st.sampled_from([1, 3, 10, 300]),
    memory_bytes=st.sampled_from([32, 2**20]),
    block=st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path_factory, period, repeats, limit, memory_bytes, block
):
    text = [*period * repeats, 0]
    spill_config = SpillConfig(str(tmp_path_factory.getbasetemp()), memory_bytes, block)
    suffix_array, lcp = sort_suffixes(
        np.array(text, np.uint16), 31, limit, spill_config
    )
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert suffix_array.tolist() == expected_order
    assert lcp.tolist() == [0, *np.minimum(expected_lcp, limit)]


def test_sorts_shard_larger_than_memory_and_removes_spill_files(tmp_path):
    half = np.random.default_rng(0).integers(1, 5, 500_000, np.uint8)
    text = np.concatenate([half, half, np.zeros(1, np.uint8)])
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(
        text, 5, 50, SpillConfig(str(tmp_path), memory_bytes=2**15, block=2**12)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.nbytes + lcp.nbytes) / 4
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
    for rank in range(1, len(text), 4999):
        prev_suffix, suffix = (
            text[start:].tobytes() for start in suffix_array[rank - 1 : rank + 1]
        )
        assert prev_suffix < suffix
        assert lcp[rank] == len(os.path.commonprefix([prev_suffix[:50], suffix[:50]]))
    assert not list(tmp_path.iterdir())


def test_disk_queue_preserves_fifo_order_across_spills(tmp_path):
    with DiskQueue(SpillConfig(str(tmp_path), memory_bytes=40, block=4)) as queue:
        for start in range(0, 15, 3):
            queue.push(np.array([1, 1, 2]), np.arange(start, start + 3))
        assert [queue.pop(1).tolist() for _ in range(4)] == [
            [0, 1, 3, 4],
            [6, 7, 9, 10],
            [12, 13],
            [],
        ]
        assert [queue.pop(2).tolist() for _ in range(2)] == [[2, 5, 8, 11], [14]]
