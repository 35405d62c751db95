"""Small synthetic retail datasets for tests: one covering edge cases and one with a known sales pattern."""

import csv
import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import ALL_TABLES, FEATURE_INPUTS, Table

Tables = dict[str, list[tuple]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
}
NAN = float("nan")
WIDE_ITEM, WIDE_STORE = 2**62 + 1, 2**40 + 7
EDGE_CASE_END = date(2017, 3, 2)
SYNTHETIC_END = date(2017, 4, 30)
WEEKLY_PATTERN = (0, 1, 2, 3, 5, 9, 7)
PROMOTION_BOOST = 20


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def write_table(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return str(data_dir)


def write_csv_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the feature input tables to `data_dir` as CSV, with the columns in reverse order."""
    for table in FEATURE_INPUTS:
        with open(
            data_dir / f"{table.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                row[::-1] for row in [tuple(table.columns), *tables[table.name]]
            )
    return str(data_dir)


def synthetic_units(item: int, store: int, day: date, promoted: bool = False) -> float:
    return float(
        10
        + 4 * item
        + store
        + WEEKLY_PATTERN[day.weekday()]
        + PROMOTION_BOOST * promoted
    )


def make_synthetic_tables() -> Tables:
    """Build tables for three stores and four items whose sales equal `synthetic_units`. Only item 4 is promoted."""
    ids = count(1)
    stores = (1, 2, 3)
    items = (1, 2, 3, 4)
    history_dates = days(SYNTHETIC_END - timedelta(259), SYNTHETIC_END)
    forecast_dates = days(SYNTHETIC_END + timedelta(1), SYNTHETIC_END + timedelta(16))

    def is_promoted(item: int, store: int, day: date) -> bool:
        return item == 4 and random.Random(f"{store} {day}").random() < 0.4

    return {
        "daily_sales": [
            (
                next(ids),
                day,
                store,
                item,
                synthetic_units(item, store, day, promoted),
                promoted,
            )
            for day, store, item in product(history_dates, stores, items)
            for promoted in [is_promoted(item, store, day)]
        ],
        "forecast_requests": [
            (next(ids), day, store, item, is_promoted(item, store, day))
            for day, store, item in product(forecast_dates, stores, items)
        ],
        "stores": [
            (store, "Town", "Shire", "AB"[store % 2], store) for store in stores
        ],
        "products": [
            (item, ("Bread", "Tins")[item % 2], 100 + item, item % 2 == 0)
            for item in items
        ],
        "store_traffic": [
            (day, store, 100 * store + day.weekday())
            for day, store in product(history_dates, stores)
        ],
        "holiday_events": [
            (date(2017, 1, 1), "Holiday", "National", "Land", "New Year", False)
        ],
    }


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Build tables covering data quality edge cases.

    Includes duplicates, restatements, late-arriving rows, nulls, NaN, returns, 64-bit keys, orphan keys and
    near-identical names.
    """
    rng = random.Random(seed)
    end = EDGE_CASE_END

    def days_ago(offset: int) -> date:
        return end - timedelta(offset)

    def random_units() -> float | None:
        return rng.choice(
            [
                None,
                NAN,
                0.0,
                -0.0,
                -2.0,
                0.5,
                1.5,
                2.5,
                *[round(rng.uniform(0, 40), 3)] * 12,
            ]
        )

    def random_promo_flag() -> bool | None:
        return rng.choice([None, True, True, False, False, False, False])

    # (item, store, first date, last date, fraction of days with a row)
    series_specs = [
        (1, 1, date(2015, 12, 20), end, 0.9),
        (1, 2, days_ago(300), end, 0.6),
        (1, 3, days_ago(200), end, 0.7),
        (1, 4, days_ago(200), end, 0.7),
        (1, 99, days_ago(190), end, 0.5),
        (1, WIDE_STORE, days_ago(260), days_ago(60), 0.8),
        (WIDE_ITEM, 1, days_ago(240), end, 0.08),
        (-5, 2, days_ago(220), end, 0.5),
        (3, 1, days_ago(230), end, 0.5),
        (4, 2, days_ago(210), end, 0.5),
        (98, 1, days_ago(170), end, 0.5),
        (2, 1, date(2015, 11, 1), date(2015, 12, 31), 0.5),
        *[
            (20 + age, 1 + age % 2, days_ago(age), end, 0.8)
            for age in (0, 1, 5, 12, 13, 14, 15, 16, 17, 20, 30, 44)
        ],
        *[
            (20 + age, 1 + age % 2, days_ago(age), end, 0.8)
            for age in (118, 119, 120, 135, 136, 137, 138)
        ],
    ]
    rows = [
        (day, store, item, random_units(), random_promo_flag())
        for item, store, first_date, last_date, density in series_specs
        for day in days(first_date, last_date)
        if day == first_date or rng.random() < density
    ]
    rows += [(day, 1, 5, 3.3, False) for day in days(days_ago(180), end)]
    rows += [(day, 2, 6, -1.0, True) for day in days(days_ago(150), days_ago(100))]
    rows += [
        (days_ago(90), 2, 7, 3e15, False),
        *[(day, 2, 7, 0.001, None) for day in days(days_ago(70), days_ago(30))],
    ]
    rows += [
        (*row[:3], random_units(), random_promo_flag())
        for row in rng.sample(rows[:-300], 150)
    ]
    rows.sort(
        key=lambda row: row[0] + timedelta(rng.choice([0] * 20 + [1, 16, 17, 80]))
    )
    sales = [(2**60 + 3 * index, *row) for index, row in enumerate(rows)]
    sales += rng.sample(sales, 60) + [sales[500]] * 40
    rng.shuffle(sales)

    corrected_keys = [
        row[1:4] for row in rng.sample([row for row in sales if row[3] in (1, 3)], 40)
    ]
    corrected_keys += [
        (days_ago(400), 1, 3),
        (days_ago(9), 7, 77),
        (days_ago(-2), 1, 1),
        (date(2015, 12, 1), 2, 4),
    ]
    corrections = [
        (index, *key, random_units(), random_promo_flag())
        for index, key in enumerate(corrected_keys + corrected_keys[:9])
    ]

    requested_series = [
        (1, 1),
        (1, 2),
        (1, 99),
        (WIDE_ITEM, 1),
        (2, 1),
        (5, 1),
        (6, 2),
        (20, 1),
        (138, 1),
        (139, 2),
    ]
    requested_series += [(3, 2), (1, 8), (8, 1), (9, 1), (97, 1), (97, 96)]
    request_keys = [
        (days_ago(-n), store, item)
        for item, store in requested_series
        for n in range(1, 18)
        if rng.random() < 0.9
    ]
    requests = [
        (900 - index, *key, random_promo_flag())
        for index, key in enumerate(request_keys + request_keys[::7])
    ]

    traffic = [
        (day, store, rng.choice([None, 0, *[rng.randrange(50, 900)] * 20]))
        for store, first_date, last_date in [
            (1, date(2015, 12, 1), days_ago(-40)),
            (2, days_ago(280), days_ago(25)),
            (4, days_ago(100), end),
            (99, days_ago(100), end),
            (WIDE_STORE, date(2016, 1, 1), end),
        ]
        for day in days(first_date, last_date)
        if rng.random() < 0.7 and not days_ago(-5) < day < days_ago(-30)
    ]
    traffic += rng.sample(traffic, 30) + [
        (day, store, 400) for day, store, _ in rng.sample(traffic, 30)
    ]
    traffic += [
        (date(2015, 12, 31), 3, 70),
        (days_ago(3), 3, None),
        (days_ago(-60), 50, 12),
        (days_ago(8), 51, 2**31 - 1),
    ]

    holiday_types = [
        "Holiday",
        "Additional",
        "Bridge",
        "Transfer",
        "Event",
        "Work Day",
        "holiday",
        "Event ",
        None,
    ]
    holidays = [
        (
            days_ago(rng.randrange(-30, 70)),
            rng.choice(holiday_types),
            rng.choice(
                [
                    "National",
                    "Regional",
                    "Regional",
                    "Local",
                    "Local",
                    "Local",
                    "local",
                    None,
                ]
            ),
            rng.choice(["Ayr", "Ayr ", "Bree", "Côte", "Dale", "all", None]),
            rng.choice(['a "feast", with\na line end', None]),
            rng.choice([None, False, False, True]),
        )
        for _ in range(300)
    ]
    return {
        "daily_sales": sales,
        "sales_corrections": corrections + corrections[:3],
        "forecast_requests": requests,
        "stores": [
            (1, "Ayr", "Bree", "hall", 1),
            (2, "Bree", "Côte", "Hall", 2),
            (3, "Ayr", "Dale", "kiosk", 3),
            (4, None, "all", None, 3),
            (8, "Ayr ", None, "kiosk", None),
            (WIDE_STORE, "unknown", "Bree", "all", -4),
        ],
        "products": [
            (1, "Bread", 10, True),
            (WIDE_ITEM, "bread ", 10, None),
            (-5, 'Tea, "loose"', 11, False),
            (3, None, 12, True),
            (4, "all", None, False),
            (5, "\U0001f34e", 13, False),
            (6, "Ｆish", 14, True),
            (7, "unknown", 14, False),
            (8, "Bread", 10, True),
            (9, "Never sold", 15, False),
            (157, "One fit row", 16, False),
            *[
                (item, "Young", 17, item % 3 == 0)
                for item in (*range(20, 70), 138, 139, 140, 155, 156, 158)
            ],
        ],
        "store_traffic": traffic,
        "holiday_events": holidays + holidays[:10],
        "csv_files": [
            (index, kind, content)
            for index, (kind, content) in enumerate(EDGE_CASE_FILES)
        ],
    }


# Synthetic, intentionally malformed CSV files.
EDGE_CASE_FILES = [
    ("sales", None),
    ("sales", ""),
    ("sales", "date,store_nbr,item_nbr\r\n"),
    ("sales", "\ndate,store_nbr,item_nbr\n2016-01-01"),
    (
        "sales",
        "item_nbr,till,date,store_nbr,date\r\n007,t,2016-02-29,1,x\r\n\r\n7,,2017-02-29,1,\r\n7,,1500-03-01,1,",
    ),
    ("sales", "Date,store_nbr,item_nbr\n2016-01-01,1,2\n"),
    (
        "sales",
        "date,store_nbr,item_nbr,unit_sales,onpromotion\n"
        "2016-01-01,1,2,-1.25,TRUE\n2016-01-01,1,2,,\n2016-01-01,1,2,,\n2016-1-1,1,2,1,true\n \n"
        "2016-01-01, 1,2,1,true\n2016-01-01,1,1234567890123456789,1,true\n2016-01-01,1,٣,1,true\n"
        "2016-01-01,1,2,1.,true\n2016-01-01,1,2,1e3,true\n2016-01-01,1,2,NaN,true\n2016-01-01,1,2,1,1\n"
        '0000-01-01,1,2,1,true\n"2016-01-01",1,2,1,true\n2016-01-01,1,2\n2016-01-01,1,2,1,true,\n'
        "date,store_nbr,item_nbr,unit_sales,onpromotion\n2016-01-01,1,2,1,true\r",
    ),
    (
        "requests",
        "id,date,store_nbr,item_nbr\n1,2017-01-01,1,2\n2,2017-01-01,1,2\n02,2017-01-02,1,2\n3,2017-01-01,1,2",
    ),
    (
        "requests",
        "unit_sales,id,date,store_nbr,item_nbr,onpromotion\n4.5,1,2017-01-03,1,2,\n,4,2017-01-03,1,2,False",
    ),
    ("requests", "id,date,store_nbr,item_nbr\n3,2017-13-01,1,2\n-6,2017-01-01,1,2"),
    ("requests", "date,store_nbr,item_nbr\n2017-01-01,1,2"),
    (
        "products",
        'item_nbr,"family",class,perishable\r\n1,Old,1,1\r\n2,"Tea, ""loose""",0012,0\r\n"3","",,\r\n4,Ba"d,1,1\r\n'
        '5,"open,1,1\r\n6,"a"b,1,1\r\n7, padded ,12345,1\r\n8,"""",1,yes\r\n9,"""",1,TRUE\r\n10, Crêpe ,1,false\r\n',
    ),
    ("products", "family,item_nbr\nFirst,1\nLast,1\n,11\nShort\n"),
    ("products", 'item_nbr,fam"ily\n12,x\n'),
    ("stores", "item_nbr\n13\n"),
]
