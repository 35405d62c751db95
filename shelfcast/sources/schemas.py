"""Schemas and keys of the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SERIES_KEY = ["item_nbr", "store_nbr"]
SERIES_DAY_KEY = ["item_nbr", "store_nbr", "date"]
STORE_DAY_KEY = ["store_nbr", "date"]


@dataclass(frozen=True)
class Table:
    """An input table's schema: its columns, their Spark types, and which are non-nullable.

    `optional` columns are extras read only if the CSV header includes them. `dispensable` columns are
    part of the schema but may be missing from the source.
    """

    name: str
    columns: Mapping[str, str]
    never_null: tuple[str, ...]
    optional: Mapping[str, str] = field(default_factory=dict)
    dispensable: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_COMMON_COLUMNS = {
    "id": "bigint",
    "date": "date",
    "store_nbr": "bigint",
    "item_nbr": "bigint",
}

SALES = Table(
    "daily_sales",
    {**_COMMON_COLUMNS, "unit_sales": "float", "onpromotion": "boolean"},
    never_null=tuple(_COMMON_COLUMNS),
    dispensable=("id",),
)
CORRECTIONS = Table("sales_corrections", SALES.columns, SALES.never_null)
REQUESTS = Table(
    "forecast_requests",
    {**_COMMON_COLUMNS, "onpromotion": "boolean"},
    never_null=tuple(_COMMON_COLUMNS),
    optional={"unit_sales": "float"},
)
STORES = Table(
    "stores",
    {
        "store_nbr": "bigint",
        "city": "string",
        "state": "string",
        "type": "string",
        "cluster": "tinyint",
    },
    never_null=("store_nbr",),
)
PRODUCTS = Table(
    "products",
    {
        "item_nbr": "bigint",
        "family": "string",
        "class": "smallint",
        "perishable": "boolean",
    },
    never_null=("item_nbr",),
)
TRAFFIC = Table(
    "store_traffic",
    {"date": "date", "store_nbr": "bigint", "transactions": "int"},
    never_null=("date", "store_nbr"),
)
HOLIDAYS = Table(
    "holiday_events",
    {
        "date": "date",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "description": "string",
        "transferred": "boolean",
    },
    never_null=("date",),
    dispensable=("description",),
)
LANDING_FILES = Table(
    "csv_files",
    {"file_id": "bigint", "kind": "string", "content": "string"},
    never_null=("file_id", "kind"),
)

FEATURE_INPUTS = (SALES, REQUESTS, STORES, PRODUCTS, TRAFFIC, HOLIDAYS)
ALL_TABLES = (*FEATURE_INPUTS, CORRECTIONS, LANDING_FILES)
