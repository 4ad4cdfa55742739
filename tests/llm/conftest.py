"""The test corpora are tiny, so a few shuffle partitions are enough to distribute them."""

import pytest

from cambist.session import setting


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield
