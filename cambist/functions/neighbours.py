"""Rolling median helpers, since Spark's built-in ``median`` does not support sliding window frames."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    array_size,
    collect_list,
    concat,
    get,
    shiftright,
    sort_array,
)


def collect_neighbours(value: Column, window: WindowSpec, radius: int) -> Column:
    """Collect the sorted values of up to ``radius`` rows on each side, excluding the current row."""
    neighbour_arrays = [
        collect_list(value).over(window.rowsBetween(*frame))
        for frame in ((-radius, -1), (1, radius))
    ]
    return sort_array(concat(*neighbour_arrays))


def sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty. Even lengths average the two middle values."""
    count = array_size(sorted_values)
    return (
        get(sorted_values, shiftright(count - 1, 1))
        + get(sorted_values, shiftright(count, 1))
    ) / 2
