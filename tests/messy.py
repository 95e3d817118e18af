"""Generate small extracts with all kinds of data quality issues, at far higher rates than a real source.

All names, addresses and amounts are synthetic. Values come from tiny ranges, so that ties,
boundary cases and changes back to an earlier value are common.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from tests.support import DAYS
from tillhouse.tables import LOAD_DATE, TABLES, SourceTable

ORDER_DAYS = [
    date(1969, 12, 31),
    *(
        date(year, month, day)
        for year in (2023, 2024)
        for month in (2, 9, 10)
        for day in (1, 16, 28)
    ),
    *DAYS,
    date(2034, 5, 5),
]
CURRENCIES = ["USD", "USD", "EUR", "EUR", "eur", "EUR ", "UNKNOWN"]
PRICES = [
    Decimal(text)
    for text in ("0", "7.5", "9", "10", "10", "10.0099", "-1.2399", "12345678.9999")
]
VALUES_BY_COLUMN = {
    "customer_key": range(1, 28),
    "store_key": range(1, 6),
    "product_key": range(1, 10),
    "quantity": [-2, -1, 0, 1, 1, 2, 3, 127, 128],
    "age": [-1, 0, 9, 10, 35],
    "working_day": [0, 1, 1],
    "gender": ["male", "female", "male", "female", "Male", "female "],
    "currency_code": CURRENCIES,
    "birthday": [date(1900, 1, 1), date(1980, 2, 29)],
}
VALUES_BY_TYPE = {
    "bigint": [1, 2],
    "int": [1, 2],
    "double": [0.0, 1.5, float("nan"), float("inf")],
    "date": ORDER_DAYS,
    "string": ["René", "René", "RENÉ ", "a'b\nc", "", " "],
    "decimal(19,4)": PRICES,
    "decimal(18,6)": [
        Decimal(text) for text in ("0", "1", "1.01", "1.010001", "0.912345")
    ],
}
ORDER_LINE_KEYS = list(product(range(1, 61), range(1, 5)))
KEYS = {
    "currency_exchange": list(
        product(ORDER_DAYS[1::3], ("USD", "EUR"), ("USD", "EUR"))
    ),
    "customer": list(product(range(1, 26))),
    "date": list(product(range(len(ORDER_DAYS) + 3))),
    "order_rows": ORDER_LINE_KEYS,
    "orders": list(product(range(1, 121))),
    "product": list(product(range(1, 9))),
    "sales": ORDER_LINE_KEYS,
    "store": list(product(range(1, 5))),
}
# Not every table is extracted on every day.
LOAD_DAYS = {
    "store": DAYS[:-1],
    "product": DAYS[1:],
    "sales": DAYS[:2] + DAYS[3:],
    "date": DAYS[::2],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return {
        name: generate_messy_loads(table, Random(f"{seed} {name}"))
        for name, table in TABLES.items()
    }


def generate_messy_loads(table: SourceTable, rng: Random) -> list[dict]:
    """Generate updates, deletes and reinserts across loads, with duplicates, conflicts and null keys within each."""
    current_rows = [_generate_initial_row(table, key, rng) for key in KEYS[table.name]]
    rows = []
    for load_date in LOAD_DAYS.get(table.name, DAYS):
        current_rows = [
            _mutate_row(table, row, rng) if rng.random() < 0.3 else row
            for row in current_rows
        ]
        for row in current_rows:
            null_key_row = {**row, rng.choice(table.key): None}
            scenarios = [
                [row],
                [],
                [row, row],
                [row, row, _mutate_row(table, row, rng)],
                [row, null_key_row, null_key_row],
            ]
            (emitted_rows,) = rng.choices(scenarios, weights=[76, 8, 8, 4, 4])
            rows += [{**record, LOAD_DATE: load_date} for record in emitted_rows]
    rng.shuffle(rows)
    return rows


def _generate_initial_row(table: SourceTable, key: tuple, rng: Random) -> dict:
    row = dict(zip(table.key, key)) | {
        column: _value(table, column, rng) for column in table.attributes
    }
    if table.name == "date":
        day = ORDER_DAYS[row["date_key"] % len(ORDER_DAYS)]
        row |= {
            "calendar_date": day,
            "calendar_year": day.year,
            "month_number": day.month,
            "month_name": f"{day:%m}",
        }
    if row.get("order_date") and row["delivery_date"]:
        row["delivery_date"] = row["order_date"] + timedelta(
            days=rng.choice([-1, 0, 3, 7, 8, 15, 400])
        )
    return row


def _mutate_row(table: SourceTable, row: dict, rng: Random) -> dict:
    columns = rng.choices(table.attributes, k=1 + len(table.attributes) // 8)
    return row | {column: _value(table, column, rng) for column in columns}


def _value(table: SourceTable, column: str, rng: Random):
    return (
        None
        if rng.random() < 0.08
        else rng.choice(
            VALUES_BY_COLUMN.get(column, VALUES_BY_TYPE[table.columns[column]])
        )
    )
