"""Run jobs on randomized data and compare stored orders with a Python reference model that does a full conversion."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cambist.plans import convert, order_table
from cambist.schemas import EUR_COLUMN
from tests import rows

DAYS = [
    date(2024, month, 1) + timedelta(offset)
    for month in (1, 3, 6)
    for offset in (-7, -1, 0, 6)
]
CURRENCY_CODES = ["USD", "GBP", "EUR"]


class StoredOrdersModel:
    """Reference model with orders as ``[date, currency, revenue, revenue_eur]`` by ID and rates by (date, currency)."""

    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.rates = {
            (day, currency): self.any_rate()
            for day in DAYS[::2]
            for currency in CURRENCY_CODES
        }
        self.orders = {order_id: [*self.any_values(), None] for order_id in range(60)}

    def any_rate(self):
        return self.chance.choice([None, Decimal(-2), *map(Decimal, range(1, 8))])

    def any_values(self):
        return (
            self.chance.choice([*DAYS, None]),
            self.chance.choice(CURRENCY_CODES),
            Decimal(self.chance.randrange(100)),
        )

    def revise_a_rate(self):
        self.rates[self.chance.choice(DAYS), self.chance.choice(CURRENCY_CODES)] = (
            self.any_rate()
        )
        del self.rates[self.chance.choice(list(self.rates))]

    def edit_orders(self, step):
        deleted_id, updated_id = self.chance.sample(list(self.orders), 2)
        del self.orders[deleted_id]
        self.orders[updated_id][:3] = self.any_values()
        changed_at = f"2024-07-{step + 1:02}"
        return [
            (step, deleted_id, "delete", changed_at),
            (
                100 + step,
                updated_id,
                "update",
                changed_at,
                *self.orders[updated_id][:3],
            ),
        ]

    def convert(self, rule):
        for order in self.orders.values():
            day, currency, revenue, _ = order
            if rule is convert.AS_OF:
                recent_rates = (
                    self.rates.get((day - timedelta(age), currency))
                    for age in range(8 if day else 0)
                )
                rate = (
                    1
                    if currency == "EUR"
                    else next(
                        (rate for rate in recent_rates if rate and rate > 0), None
                    )
                )
            elif (day, currency) in self.rates:
                rate = 1 if currency == "EUR" else self.rates[day, currency] or 1
            else:
                continue
            order[3] = rate and (revenue / rate).quantize(
                Decimal("1e-6"), ROUND_HALF_UP
            )


@pytest.mark.parametrize(
    "rule", [convert.SAME_DAY, convert.AS_OF], ids=lambda rule: rule.name
)
def test_incremental_partition_rewrites_match_full_conversion(spark, root, rule):
    model = StoredOrdersModel(rule.name)
    root.orders.replace(
        rows.orders(
            spark,
            [(order_id, *values[:3]) for order_id, values in model.orders.items()],
        )
    )
    for step, job in enumerate(
        ["convert", "merge", "restate", "add", "merge", "convert", "add", "restate"]
    ):
        model.revise_a_rate()
        root.rates.replace(
            rows.rates(spark, [(*key, rate) for key, rate in model.rates.items()])
        )
        if job == "convert":
            convert.convert_stored_orders(root, rule)
        elif job == "restate":
            convert.restate_orders(root, rule)
        elif job == "merge":
            order_table.merge_into_orders(
                root, rows.changes(spark, model.edit_orders(step)), rule
            )
        else:
            model.orders[1000 + step] = [*model.any_values(), None]
            convert.append_orders(
                root,
                rows.orders(spark, [(1000 + step, *model.orders[1000 + step][:3])]),
                rule,
            )
        model.convert(rule)
        stored_df = root.orders.read().select(
            "order_id", "order_date", "currency_code", "revenue", EUR_COLUMN
        )
        assert sorted(stored_df.collect()) == sorted(
            (order_id, *values) for order_id, values in model.orders.items()
        ), job
