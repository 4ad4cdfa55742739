"""Order statuses. Matching is exact and case-sensitive, so 'Complete' does not count as settled."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

# Settled orders count as revenue, open orders may count later, and canceled orders never count.
SETTLED_STATUSES = ("complete", "closed")
OPEN_STATUSES = ("pending", "processing", "on_hold")
CANCELED_STATUSES = ("canceled",)


def has_status(statuses: Sequence[str]) -> Column:
    """Check whether ``order_status`` is in ``statuses``. A null status returns null."""
    return col("order_status").isin(list(statuses))
