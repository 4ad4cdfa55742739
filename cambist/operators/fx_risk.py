"""One-day value at risk (VaR) of open orders in euros, by historical simulation over all past rate changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, lit, max_by, row_number

from cambist.functions.money import EURO
from cambist.functions.statuses import OPEN_STATUSES, has_status
from cambist.session import checkpoint


def compute_value_at_risk(
    orders: DataFrame, rates: DataFrame, return_period_days: int = 20
) -> DataFrame:
    """Compute VaR and expected shortfall (``shortfall_eur``) at a tail probability of ``1 / return_period_days``.

    Returns one row per foreign currency with open revenue and at least two positive rates, plus a
    portfolio row that nets each day's gains and losses. Orders are aggregated first, so each window
    partition has at most one row per calendar day.
    """
    series = rates.filter((col("rate_to_eur") > 0) & (col("currency_code") != EURO))
    positions = checkpoint(_compute_open_positions(orders, series))
    rate = col("rate_to_eur")
    rate_change = rate - lag(rate).over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    relative_losses = series.withColumn(
        "share_lost", rate_change.cast("double") / rate
    ).dropna(subset="share_lost")
    losses = relative_losses.join(positions, "currency_code").withColumn(
        "loss", col("exposure_eur") * col("share_lost")
    )

    total_exposure = lit(positions.agg(F.sum("exposure_eur")).first()[0])
    currency_losses = losses.select(
        lit("currency").alias("level"), "currency_code", "exposure_eur", "loss"
    )
    portfolio_losses = losses.groupBy("rate_date").agg(F.sum("loss").alias("loss"))
    scenarios = currency_losses.union(
        portfolio_losses.select(lit("portfolio"), lit(None), total_exposure, "loss")
    )
    scenario_window = Window.partitionBy("level", "currency_code")
    return (
        scenarios.withColumn("scenario_count", count("*").over(scenario_window))
        .withColumn("place", row_number().over(scenario_window.orderBy(desc("loss"))))
        .filter((col("place") - 1) * return_period_days < col("scenario_count"))
        .groupBy("level", "currency_code", "exposure_eur", "scenario_count")
        .agg(
            F.min("loss").alias("value_at_risk_eur"), avg("loss").alias("shortfall_eur")
        )
    )


def _compute_open_positions(orders: DataFrame, series: DataFrame) -> DataFrame:
    """Convert each currency's open revenue to euros at its latest rate."""
    open_amounts = (
        orders.filter(has_status(OPEN_STATUSES))
        .groupBy("currency_code")
        .agg(F.sum("revenue").alias("amount"))
    )
    latest_rates = series.groupBy("currency_code").agg(
        max_by("rate_to_eur", "rate_date").alias("newest"), count("*").alias("quotes")
    )
    positions = open_amounts.join(latest_rates, "currency_code").filter(
        col("amount").isNotNull() & (col("quotes") > 1)
    )
    return positions.select(
        "currency_code",
        (col("amount").cast("double") / col("newest")).alias("exposure_eur"),
    )
