"""Small synthetic input tables consisting mostly of edge cases."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from cambist.sources.datasets import SCHEMAS, dataset_path

# Date ranges around a cut-off, a year boundary, a leap day, a bad load and the last run.
_DATE_RANGES = {
    date(2023, 2, 24): 8,
    date(2023, 4, 26): 9,
    date(2023, 12, 20): 80,
    date(2024, 4, 6): 10,
    date(2024, 9, 26): 9,
}
DAYS = [
    start + timedelta(offset)
    for start, length in _DATE_RANGES.items()
    for offset in range(length)
]

_BASE_RATES = {
    "USD": "1.1",
    "GBP": "0.85",
    "JPY": "150",
    "PLN": "4.4",
    "IDR": "16361.391237",
    "EUR": "1",
    "usd": "2",
}
_CURRENCY_CODES = [
    *_BASE_RATES,
    "USD",
    "USD",
    "EUR",
    "CHF",
    "USD ",
    "USD\n",
    "€",
    "",
    None,
]
_STATUSES = ["complete"] * 5 + [
    "closed",
    "pending",
    "on_hold",
    "canceled",
    " Closed ",
    "complete\t",
    "",
    None,
]
_AMOUNTS = ["0", "0.01", "-0.01", "19.99", "19.99", "-250", "99999999999.99", None]
_LOAD_LABELS = [
    "20230428",
    "20240102",
    "20240301",
    "20240411",
    "20240412",
    "20240415",
    "20240927",
]
_VALUE_TEXTS = [
    "",
    "NaN",
    "nan",
    "1e3",
    " 1.5",
    "1.",
    ".5",
    "+1",
    "1,5",
    "-2.0000005",
    "1.2345675",
    "123456789012",
]
_DATE_TEXTS = [
    "2023-02-29",
    "2024-1-02",
    "2024-01-02 ",
    "2024-01",
    "0000-01-01",
    "２０２４-01-02",
    "",
]
_TITLES = [
    None,
    "",
    ' padded, "quoted" ',
    "back\\slash",
    'a\\"b',
    "two\nlines",
    "cr\r\nlf",
]
_HEADERS = [
    "FREQ,CURRENCY,TIME_PERIOD,OBS_VALUE",
    'NOTE,obs_value,"Currency",Time_Period,freq',
    "\ufeffTIME_PERIOD,OBS_VALUE,CURRENCY,FREQ,NOTE",
    "FREQ,CURRENCY,TIME_PERIOD,OBS_VALUE,currency",
    "FREQ, CURRENCY,TIME_PERIOD,OBS_VALUE",
]


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder``; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        parquet.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            dataset_path(folder, name),
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "shop_orders": _generate_orders(rng),
        "order_changes": _generate_changes(rng),
        "rate_files": _files(rng),
        "prepared_rates": _generate_prepared_rates(rng),
        "exchange_rates": _rates(rng),
        "rate_feed": _generate_feed(rng),
        "feed_holidays": [
            (date(2023, 12, 25), "winter"),
            (date(2024, 1, 1), None),
            (date(2024, 1, 6), "a Saturday"),
        ],
        "rate_landings": _generate_landings(rng),
    }


def _random_rate(rng: random.Random, currency: str) -> Decimal | None:
    factor = rng.choices(
        [rng.uniform(0.97, 1.03), 1, 1.1, 10, -1, None], [30, 4, 2, 1, 1, 2]
    )[0]
    return (
        None
        if factor is None
        else round(Decimal(_BASE_RATES.get(currency, "1")) * Decimal(str(factor)), 6)
    )


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return midnight + timedelta(
        days=rng.choice([0, 1, 1, 2, 40, 200]), microseconds=rng.choice([-1, 0, 1])
    )


def _random_order_values(rng: random.Random) -> tuple:
    amount = rng.choice([*_AMOUNTS, *[f"{rng.lognormvariate(4, 1):.2f}"] * 8])
    day = rng.choices([rng.choice(DAYS), date(2024, 4, 10), None], [12, 6, 1])[0]
    return (
        day,
        rng.choice(_CURRENCY_CODES),
        amount and Decimal(amount),
        rng.choice(_STATUSES),
    )


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for order_id in [-(2**63), -5, 0, *range(1, 1500), 10**15, 2**63 - 1]:
        values = _random_order_values(rng)
        booked_at = (
            None
            if rng.random() < 0.05
            else _random_timestamp(rng, values[0] or DAYS[0])
        )
        note = rng.choice([None, None, "", ' a "note",\r\nみぬ ' * 50])
        rows.append(
            (
                order_id,
                *values,
                rng.choice([1, 1, 2, None]),
                rng.choice(["card", None]),
                booked_at,
                note,
            )
        )
    return rows


def _generate_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(5000), 900):
        change_type = rng.choice(["update", "update", "insert", "delete"])
        order_id = rng.choice([3, rng.randrange(1200, 1600), rng.randrange(1200, 1600)])
        timestamp = _random_timestamp(rng, rng.choice(DAYS[20:24]))
        values = (
            (None,) * 4
            if change_type == "delete" and rng.random() < 0.7
            else _random_order_values(rng)
        )
        rows += [
            (change_id, order_id, change_type, timestamp, timestamp, *values)
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _rates(rng: random.Random) -> list[tuple]:
    rows = [
        (day, currency, _random_rate(rng, currency))
        for day in DAYS
        for currency in _BASE_RATES
        if rng.random() < 0.6
    ]
    rows = [
        row
        for row in rows
        if row[1] != "EUR" and not (row[1] == "GBP" and row[0].month == 1)
    ]
    return [
        *rows,
        (date(2024, 4, 10), "EUR", Decimal(0)),
        (DAYS[0], "EUR", Decimal(2)),
        (DAYS[1], "XTS", Decimal(0)),
    ]


def _generate_prepared_rates(rng: random.Random) -> list[tuple]:
    rows = []
    for day in [*DAYS, None]:
        for currency in [*_BASE_RATES, "", None]:
            for label in rng.choices(_LOAD_LABELS, k=rng.choice([1, 2, 5])):
                rows += [
                    (
                        label,
                        day,
                        currency,
                        _random_rate(rng, currency),
                        rng.choice(["D", None]),
                    )
                ] * rng.choice([1, 2])
        rows.append(("20240411", day, "BGN", Decimal("1.9558"), "D"))
    rows = [row for row in rows if row[1:3] != (date(2024, 4, 10), "USD")]
    rows += [
        ("20240412", date(2024, 4, 10), "USD", Decimal(0), "D"),
        ("20240415", date(2024, 4, 10), "USD", 1, "D"),
    ]
    rows += [
        ("20221010", None, None, None, None),
        ("20221011", DAYS[0], "BGN", Decimal(3), "D"),
    ]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for day in [*map(str, DAYS), "2024-02", "2024-02-30"]:
        for currency in [*_BASE_RATES, "CHF"]:
            for freq, base in [("D", "EUR"), ("D", "USD"), ("M", "EUR")]:
                value = (
                    rng.choice([None, *_VALUE_TEXTS])
                    if rng.random() < 0.3
                    else str(_random_rate(rng, currency))
                )
                title = rng.choice(_TITLES)
                rows.append(
                    (
                        f"{freq}.{currency}.{base}",
                        freq,
                        currency,
                        base,
                        day,
                        value,
                        rng.choice(["A", ""]),
                        title,
                    )
                )
    return rows


def _generate_payload(rng: random.Random, header: str, error_rate: float) -> str:
    """Generate the contents of a raw CSV file with deliberately malformed records."""
    lines = (
        [header]
        if header.startswith("\ufeff")
        else [""] * rng.choice([0, 2]) + [header]
    )
    for _ in range(rng.randrange(1, 30)):
        currency = rng.choice(list(_BASE_RATES))
        fields = {
            "freq": rng.choice(["D", "D", "", '""']),
            "currency": rng.choice([currency, f'"{currency}"']),
            "time_period": str(rng.choice(DAYS[-20:])),
            "obs_value": str(_random_rate(rng, currency) or ""),
            "note": rng.choice(
                ["", '"a, ""b"", c"', 'mid"quote', '"closed"early', "lone\rreturn"]
            ),
        }
        edge_cases = {
            "currency": ["", " USD", '"U""S"'],
            "time_period": _DATE_TEXTS,
            "obs_value": _VALUE_TEXTS,
        }
        for name, values in (edge_cases | {"note": ['"open, quote', "a,b"]}).items():
            if rng.random() < error_rate:
                fields[name] = rng.choice(values)
        line = ",".join(
            fields[name.strip('\ufeff" ').lower()] for name in header.split(",")
        )
        lines += [
            line,
            rng.choice([line, header, " "]) if rng.random() < error_rate else "",
        ]
    return rng.choice(["\n", "\r\n"]).join(lines[: rng.choice([None, -1])])


def _files(rng: random.Random) -> list[tuple]:
    loads = {
        "20240927": ["", "\ufeff", "\r\n\n", _HEADERS[0]],
        "20240930": [_generate_payload(rng, header, 0) for header in _HEADERS[:3]]
        + ["", ""],
        "20241001": [_generate_payload(rng, _HEADERS[0], 0), "FREQ,CUR"],
        "20241003": [_generate_payload(rng, header, 0.2) for header in _HEADERS * 5],
    }
    loads["20241003"] += [
        "<html>\n<p>Error</p>",
        f"{_HEADERS[0]}\r\nD,USD,2024-10-01,1.5\r",
        "",
    ]
    loads["20241003"] += loads["20241003"][:2]
    files = [
        (label, payload) for label, payloads in loads.items() for payload in payloads
    ]
    file_ids = rng.sample(range(-5, 1000), len(files))
    return [
        (i, label, "same name.csv", _random_timestamp(rng, DAYS[-1]), text)
        for i, (label, text) in zip(file_ids, files)
    ]


def _generate_landings(rng: random.Random) -> list[tuple]:
    landings = [
        ("20241001", 1),
        ("20241001", 2),
        ("20241001", 3),
        ("20241002", 1),
        ("20241003", 1),
        ("20241003", 2),
    ]
    files = [
        (*landing, _generate_payload(rng, header, 0.1))
        for landing in landings
        for header in _HEADERS[:4]
    ]
    files += [("20241002", 2, ""), ("20240930", 1, "<html>")]
    landed_at = _random_timestamp(rng, DAYS[-1])
    return [
        (i, label, "same name.csv", landed_at, text, landing_no)
        for i, (label, landing_no, text) in enumerate(files)
    ]
