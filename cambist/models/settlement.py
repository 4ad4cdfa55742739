"""Estimating the probability that an order is settled rather than cancelled.

A logistic regression uses the payment method, whether the buyer is a guest, and the order amount
in euros. Orders are first grouped by their feature values, so training iterates over a few hundred
weighted rows regardless of order volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    rint,
    when,
)

from cambist.functions.statuses import (
    CANCELED_STATUSES,
    OPEN_STATUSES,
    SETTLED_STATUSES,
    has_status,
)
from cambist.models.linear import fit_linear_predictor
from cambist.operators.lookup import lookup_join
from cambist.schemas import EUR_COLUMN
from cambist.session import checkpoint

# Pseudo-count that smooths each payment method's settlement rate towards the overall rate.
_PRIOR_ORDERS = 10
_SIZE_STEPS = 4


def estimate_expected_revenue(
    converted_orders: DataFrame, training_cutoff: date
) -> DataFrame:
    """Weight euro amounts by settlement probability, trained on closed orders dated before ``training_cutoff``.

    Open orders get the role ``open``. Later closed (settled or cancelled) orders get ``test``, for evaluation.
    """
    abs_amount = F.abs(col(EUR_COLUMN).cast("double"))
    feature_columns = {
        "method": coalesce("payment_method", lit("")),
        "guest": col("customer_id").isNull(),
        "unvalued": abs_amount.isNull() | (abs_amount == 0),
        "size": rint(log(greatest(abs_amount, lit(1.0))) * _SIZE_STEPS) / _SIZE_STEPS,
    }
    orders_with_features = converted_orders.withColumns(feature_columns)
    is_closed = has_status(SETTLED_STATUSES + CANCELED_STATUSES)
    training_groups = checkpoint(
        orders_with_features.filter(is_closed & (col("order_date") < training_cutoff))
        .groupBy(*feature_columns)
        .agg(
            F.count("*").alias("orders"),
            count_if(has_status(SETTLED_STATUSES)).alias("settled"),
        )
    )
    order_count, settled_count = (
        count or 0
        for count in training_groups.agg(F.sum("orders"), F.sum("settled")).first()
    )
    overall_settlement_rate = (settled_count + 1) / (order_count + 2)
    method_settlement_rate = (
        F.sum("settled") + _PRIOR_ORDERS * overall_settlement_rate
    ) / (F.sum("orders") + _PRIOR_ORDERS)
    method_encodings = training_groups.groupBy("method").agg(
        _log_odds(method_settlement_rate).alias("method_odds")
    )
    log_odds = coalesce("method_odds", _log_odds(lit(overall_settlement_rate)))
    if 0 < settled_count < order_count:
        features = [log_odds, col("guest"), col("unvalued"), col("size")]
        group_settlement_rate = col("settled") / col("orders")
        log_odds = fit_linear_predictor(
            training_groups.join(method_encodings, "method"),
            "binomial",
            features,
            group_settlement_rate,
            col("orders"),
        )

    orders_to_score = orders_with_features.filter(
        has_status(OPEN_STATUSES) | (is_closed & (col("order_date") >= training_cutoff))
    )
    return (
        lookup_join(orders_to_score, method_encodings, ["method"], ["order_id"])
        .select(
            "order_id",
            when(is_closed, "test").otherwise("open").alias("role"),
            EUR_COLUMN,
            (1 / (1 + exp(-log_odds))).alias("settle_chance"),
        )
        .withColumn(
            "expected_eur", col(EUR_COLUMN).cast("double") * col("settle_chance")
        )
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
