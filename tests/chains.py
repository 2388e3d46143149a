"""Raw test tables for synthetic retail chains. All names and values are fictional, and invalid records are intentional."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyshelf.sources.inputs import SOURCES
from tallyshelf.sources.schema import TableSpec

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

FIRST_DAY = date(2018, 11, 20)
HISTORY_DAYS = 800
INT32_MAX = 2**31 - 1
QUOTED_FAMILY = 'TEA, "LOOSE"\nLEAF'


def day(offset: int) -> date:
    """Return the date `offset` days after the start of the synthetic history."""
    return FIRST_DAY + timedelta(days=offset)


def upload_timestamp(hours: float) -> datetime:
    """Return an upload timestamp the given number of hours after the end of the synthetic history."""
    return datetime(2021, 1, 28, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a raw table name or a DDL string like 'name type, name type'."""
    column_types = (SOURCES.get(schema) or TableSpec("rows", schema)).types
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows. See `make_arrow_table` for the `schema` format."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_chain(
    data_dir: Path, tables: dict[str, list[tuple]], row_group_size: int | None = None
) -> str:
    """Write all raw tables to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SOURCES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size,
        )
    return str(data_dir)


def with_row_ids(rows: list[tuple]) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_sales(rng: random.Random) -> list[tuple]:
    def generate_series(
        store, family, start, stop, mean_units, promo_rate=0.2, density=0.97
    ):
        for offset in range(start, stop):
            if offset % 365 != 35 and rng.random() < density:
                promo_count = rng.randint(1, 12) if rng.random() < promo_rate else 0
                units = round(
                    rng.expovariate(1 / mean_units) * (1.6 if promo_count else 1), 3
                )
                anomalous_units = rng.choice([0.0, 0.0, 0.0, -1.25, units * 30])
                yield day(offset), store, family, round(
                    anomalous_units if rng.random() < 0.1 else units, 3
                ), promo_count

    def generate_constant_series(store, family, start, stop, units, promo_interval=0):
        for offset in range(start, stop):
            yield day(offset), store, family, units, int(
                bool(promo_interval) and offset % promo_interval == 0
            )

    end = HISTORY_DAYS
    rows = [
        row
        for store in (1, 2, 3, 140, 9)
        for row in generate_series(store, "RICE", 0, end, 40 * store)
    ]
    rows += [
        *generate_series(1, QUOTED_FAMILY, 0, end, 6, promo_rate=0.8),
        *generate_series(1, "CRÈME", 30, 380, 3),
        *generate_series(2, "CRÈME", 760, end, 3),
        *generate_series(2, "SALT", 0, end, 0.4, promo_rate=0),
        *generate_series(2, "", 500, end, 2, promo_rate=0.5, density=0.15),
        *generate_series(3, "rice ", 100, 200, 5),
        *generate_series(3, "LOSS LEADER", 395, end, 9),
        *generate_series(3, "BATTERIES", 0, end, 2, promo_rate=0.95),
        *generate_series(140, "BATTERIES", 200, 205, 2, promo_rate=1),
        *generate_constant_series(1, "CANDLES", 300, 420, 0.0, promo_interval=5),
        *generate_constant_series(4, "RICE", 700, end, 0.0),
        *generate_constant_series(8, "RICE", 600, 640, 0.0),
        *generate_series(8, "RICE", 640, end, 15),
        *(
            row
            for store in (5, 6, 7)
            for row in generate_constant_series(store, "SOAP", 770, end, 0.1)
        ),
        *generate_constant_series(10, "RICE", 50, 53, -2.0),
        *generate_constant_series(11, "MATCHES", end - 1, end, 7.0),
    ]
    rng.shuffle(rows)
    return with_row_ids(rows)


def _generate_purchase_lines(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    lines = []
    for _, sale_date, store, family, units, _ in sales[::7]:
        ordered_qty = float(round(abs(units) * rng.uniform(3, 9)))
        receipt_date = rng.choice(
            [sale_date] * 5
            + [None, *(sale_date + timedelta(days=n) for n in (2, -9, 70))]
        )
        received_qty = rng.choice(
            [ordered_qty] * 5
            + [None, 0.0, round(ordered_qty * 0.73, 2), ordered_qty + 1]
        )
        supplier = rng.choice(["S1", "S1", "S2", "S3", "S4", "s1", "GONE"])
        dates = (sale_date - timedelta(days=5), sale_date, receipt_date)
        lines.append(
            (
                *dates,
                store,
                family,
                supplier,
                ordered_qty,
                received_qty,
                1.5,
                round(rng.uniform(1.3, 1.7), 2),
                None,
            )
        )
    lines = with_row_ids(lines)
    return lines + lines[:20] + lines[3:4] * 400


def _generate_feed(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    def format_csv_line(sale_date, family, units, promo_count):
        return f'{sale_date},"{family.replace(chr(34), 2 * chr(34))}",{units},{promo_count}'

    uploads = []
    for _, sale_date, store, family, units, promo_count in sales[:120]:
        for version in range(rng.randint(1, 3)):
            reported_units = rng.choice([units, round(units + version + 0.5, 3), 90000])
            uploads.append(
                (
                    upload_timestamp(rng.randint(0, 3)),
                    store,
                    format_csv_line(
                        sale_date, family, reported_units, promo_count + version % 2
                    ),
                )
            )
    uploads += [
        (upload_timestamp(5), 1, format_csv_line(day(offset), "RICE", 12.5, 0))
        for offset in (-3, 35, HISTORY_DAYS + 1)
    ]
    uploads += [
        (upload_timestamp(6), 77, format_csv_line(day(10), family, 1e5, 0) + "\r")
        for family in ("RICE", "NEW")
    ]
    malformed_lines = [
        None,
        "",
        "date,family,units,onpromotion",
        "2021-02-30,RICE,1,0",
        "2021-01-02,RICE,NaN,0",
        '"' * 5001,
    ]
    uploads = with_row_ids(
        uploads + [(upload_timestamp(7), 2, line) for line in malformed_lines]
    )
    return uploads + uploads[::9]


def make_edge_case_chain() -> dict[str, list[tuple]]:
    """Build a dataset skewed toward one family, with ties, returns, gaps, inactive and unknown stores, and incomplete master data."""
    rng = random.Random(7)
    sales = _generate_sales(rng)
    store_days = sorted({(row[1], row[2]) for row in sales})
    transactions = [
        (*key, rng.choice([None, 0, 35, 80, 120]))
        for key in store_days
        if rng.random() < 0.9
    ]
    forecast_series = [(1, "RICE"), (2, "SALT"), (4, "RICE"), (50, "RICE"), (99, "NEW")]
    return {
        "daily_sales": sales,
        "forecast_horizon": with_row_ids(
            [
                (day(HISTORY_DAYS + n), store, family, n % 3)
                for n in range(16)
                for store, family in forecast_series
            ]
        ),
        "store_master": [
            (1, "Alder", "North", "A", 1),
            (2, "ALDER", "North", "A", 1),
            (3, "Birch ", None, "B", 2),
            (4, None, None, None, None),
            *((store, "Cedar", "South", "C", 3) for store in (5, 6, 7)),
            (8, "Élan", "South", None, 2),
            (11, "", "South", "D", 9),
            (50, "Alder", "North", "B", 1),
            (60, "Unused", "North", "E", 4),
            (140, "Cedar", "South", "A", None),
        ],
        "store_price_index": [(1, 1.04), (2, 0.97), (5, 1.0), (60, 1.2)],
        "store_transactions": transactions + transactions[:50] + [(day(-40), 1, 10)],
        "oil_prices": [
            (day(n), None if n % 23 < 2 else round(50 + n / 40 + rng.random(), 2))
            for n in range(4, HISTORY_DAYS - 16)
            if day(n).weekday() < 5
        ],
        "holiday_events": [
            (date(2019, 1, 1), "Holiday", "National", "Land", "New Year", False),
            (date(2019, 1, 1), "Holiday", "National", "Land", "New Year", False),
            (date(2019, 1, 1), "Additional", "National", "Land", None, False),
            (date(2019, 5, 1), None, "National", "Land", "May", False),
            (date(2019, 5, 1), "Event", "National", "Land", "May", False),
            (date(2019, 8, 9), "Holiday", "National", "Land", "Moved", True),
            (date(2019, 8, 12), "Holiday", "National", "Land", "Unsure", None),
            (date(2020, 2, 29), "Holiday", "national", "Land", "Misspelt", False),
            (date(2020, 6, 1), "Holiday", "Local", "Alder", "Fair", False),
            (date(2020, 11, 2), None, "National", None, None, False),
            (
                day(HISTORY_DAYS + 3),
                "Bridge",
                "National",
                "Land",
                'The "long"\nweekend',
                False,
            ),
        ],
        "product_families": [
            ("RICE", "Dry", "DRY", 2.0, 0.7),
            (QUOTED_FAMILY, "Dry", "DRY", 5.0, 0.45),
            ("SALT", None, "DRY", 0.8, 0.93),
            ("", "", "DRY", 1.1, 0.61),
            ("CRÈME", "Cold", "COLD", 3.0, 0.87),
            ("LOSS LEADER", "Cold", "COLD", 1.0, 1.07),
            ("BATTERIES", "Home", "SOLO", 4.0, 0.52),
            ("CANDLES", "Home", "NOBODY", 2.5, 0.53),
            ("SOAP", "Home", "DRY", 1.5, 0.64),
            ("MATCHES", "Home", "DRY", 0.5, 0.34),
            ("UNSOLD", "Home", "NOBODY", 9.0, 0.5),
        ],
        "supplier_master": [
            ("S1", "One, Ltd", "DRY", 5, 0.10, 0.95, 1.02, 24),
            ("S2", 'The "Two"', "DRY", 9, 0.20, 0.90, 0.95, 6),
            ("S3", "Three", "DRY", 31, 0.10, 1.00, 1.02, 1),
            ("S4", "Four", "COLD", 1, 0.40, 1.00, 0.00, 0),
            ("S5", "Five", "COLD", 2, 0.02, 0.80, 1.10, 12),
            ("S6", "Six", "SOLO", 30, 0.20, 0.99, 0.90, 10),
        ],
        "purchase_lines": _generate_purchase_lines(rng, sales),
        "sales_feed": _generate_feed(rng, sales),
    }


def make_extreme_chain() -> dict[str, list[tuple]]:
    """Build a dataset with missing years, huge and negative values, zero prices, and names that stress sorting and CSV handling."""
    rng = random.Random(11)
    families = [
        "A",
        "a",
        " A",
        "é",
        "😀",
        "￮",
        "Z\r",
        'B,"x"',
        "NULL",
        "\\N",
        "#c",
        "FREE",
        "GIFT",
        "PUSHED",
        "RETURNS",
    ]
    dates = [date(2012, 12, 20) + timedelta(n) for n in range(30)]
    dates += [date(2015, 1, 1) + timedelta(n) for n in range(800) if n % 97 > 20]
    dates += [date(2019, 12, 1) + timedelta(n) for n in range(31)]

    def generate_series(store: int, family: str):
        density = rng.choice([1, 1, 0.5, 0.02, 0, 0])
        mean_units = rng.choice([0.01, 1, 50, 1e6])
        signs = [-1] if family == "RETURNS" else [1] * 8 + [0, -1]
        promo_counts = (
            [1, 2, 3] if family == "PUSHED" else [0] * 6 + [-2, 1, 5, INT32_MAX]
        )
        for sale_date in dates:
            if rng.random() < density:
                units = round(rng.expovariate(1 / mean_units), 3) * rng.choice(signs)
                yield sale_date, store, family, units, rng.choice(promo_counts)

    def make_product_family_row(family: str) -> tuple:
        price = 0.0 if family == "FREE" else round(rng.uniform(0.5, 9), 2)
        cost_ratio = 0.0 if family == "GIFT" else round(rng.uniform(0.3, 1.2), 4)
        return (
            family,
            rng.choice([None, "Dry"]),
            rng.choice(["DRY", "COLD", "SOLO"]),
            price,
            cost_ratio,
        )

    rows = [
        row
        for store in (-5, 0, 7, 2**40, 2**62 + 1)
        for family in families
        for row in generate_series(store, family)
    ]
    rng.shuffle(rows)
    sales = [(7919 * index - 2**50, *row) for index, row in enumerate(rows)]
    purchase_lines = [
        (*line[:9], line[0] % 3 - 1.0, line[0] % 4 * 0.75, "")
        for line in _generate_purchase_lines(rng, sales)
    ]
    return make_edge_case_chain() | {
        "daily_sales": sales,
        "forecast_horizon": with_row_ids(
            [
                (dates[-7] + timedelta(n), store, "A", 0)
                for n in range(16)
                for store in (0, 8)
            ]
        ),
        "store_master": [
            (-5, None, None, None, None),
            (0, "", "", "", -1),
            (7, "😀", None, "all", INT32_MAX),
        ],
        "store_price_index": [(-5, 3.0), (0, 0.0), (7, 0.001)],
        "store_transactions": [
            (sale_date, 7, rng.choice([None, 0, -4, INT32_MAX])) for sale_date in dates
        ],
        "oil_prices": [(dates[0], None), (date(2030, 1, 1), -37.6)],
        "holiday_events": [
            (d, None, "National", None, rng.choice([None, "😀", "￮"]), False)
            for d in dates[::9] * 3
        ],
        "product_families": [
            make_product_family_row(family) for family in families if family != "a"
        ],
        "purchase_lines": purchase_lines,
        "sales_feed": _generate_feed(rng, sales),
    }
