"""The eight source tables: their declared columns, keys and tracked columns."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillhouse.functions.sql import quoted

LOAD_DATE = "load_date"
SOURCE_SCHEMA = "dbo"
LINE_KEY = ("order_key", "line_number")


class MissingColumnsError(ValueError):
    """Raised when the input is missing a required column."""


@dataclass(frozen=True)
class SourceTable:
    """Schema and versioning configuration for a source table.

    ``tracked`` lists the columns whose changes create a new version; ``None`` tracks them all.
    ``hashed_key`` names a surrogate for a composite key, for tools that need a single-column key.
    ``aliases`` maps source column names to declared names where they differ beyond case and underscores.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    tracked: tuple[str, ...] | None = None
    hashed_key: str | None = None
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in table order."""
        return [column for column in self.columns if column not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in self.columns.items()
        )

    @property
    def extract_ddl(self) -> str:
        """The DDL schema of an extract: the source columns plus the load date."""
        return f"{self.ddl}, {LOAD_DATE} date"

    def renamed(self, df: DataFrame) -> DataFrame:
        """Rename columns to their declared names, matching aliases and variants like ``OrderKey`` for ``order_key``."""
        name_mapping = {name: name for name in self.columns} | self.aliases
        input_columns = df.columns
        missing_lookup = {
            _normalize_name(alias): name
            for alias, name in name_mapping.items()
            if name not in input_columns
        }
        renames = {
            column: missing_lookup[_normalize_name(column)]
            for column in input_columns
            if _normalize_name(column) in missing_lookup
        }
        return df.withColumnsRenamed(renames) if renames else df

    def declared(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select the declared columns, cast to their declared types, plus ``passthrough_columns``.

        Other columns are dropped. Missing columns raise ``MissingColumnsError``.
        """
        df = self.renamed(df)
        missing = [
            column
            for column in (*self.columns, *passthrough_columns)
            if column not in df.columns
        ]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )
        cast_exprs = [
            f"cast({quoted(name)} as {dtype}) as {quoted(name)}"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs, *passthrough_columns)

    def with_columns_of(self, df: DataFrame) -> SourceTable:
        """Return a copy of this table with the source columns of ``df``. Already declared columns keep their types."""
        columns = {
            name: self.columns.get(name, dtype)
            for name, dtype in self.renamed(df).dtypes
            if name != LOAD_DATE
        }
        return replace(self, columns=columns)


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(", "))


CURRENCY_EXCHANGE = SourceTable(
    "currency_exchange",
    _parse_columns(
        "rate_date date, from_currency string, to_currency string, exchange_rate decimal(18,6)"
    ),
    key=("rate_date", "from_currency", "to_currency"),
    hashed_key="exchange_key",
    aliases={"Date": "rate_date", "Exchange": "exchange_rate"},
)

CUSTOMER = SourceTable(
    "customer",
    _parse_columns(
        "customer_key bigint, geo_area_key bigint, start_dt date, end_dt date, continent string, "
        "gender string, title string, given_name string, middle_initial string, surname string, "
        "street_address string, city string, state_code string, state_full string, zip_code string, "
        "country string, country_full string, birthday date, age int, occupation string, "
        "company string, vehicle string, latitude double, longitude double"
    ),
    key=("customer_key",),
    tracked=(
        "street_address",
        "city",
        "state_code",
        "zip_code",
        "occupation",
        "company",
    ),
    aliases={"State": "state_code"},
)

DATE = SourceTable(
    "date",
    _parse_columns(
        "calendar_date date, date_key bigint, calendar_year int, year_quarter string, "
        "year_quarter_number int, quarter_name string, year_month_name string, year_month_short string, "
        "year_month_number int, month_name string, month_short string, month_number int, "
        "day_of_week string, day_of_week_short string, day_of_week_number int, working_day int, "
        "working_day_number int"
    ),
    key=("date_key",),
    aliases={
        "Date": "calendar_date",
        "Year": "calendar_year",
        "Quarter": "quarter_name",
        "YearMonth": "year_month_name",
        "Month": "month_name",
    },
)

ORDER_ROWS = SourceTable(
    "order_rows",
    _parse_columns(
        "order_key bigint, line_number int, product_key bigint, quantity int, "
        "unit_price decimal(19,4), net_price decimal(19,4), unit_cost decimal(19,4)"
    ),
    key=LINE_KEY,
    hashed_key="order_row_key",
)

ORDERS = SourceTable(
    "orders",
    _parse_columns(
        "order_key bigint, customer_key bigint, store_key bigint, order_date date, delivery_date date, "
        "currency_code string"
    ),
    key=("order_key",),
)

PRODUCT = SourceTable(
    "product",
    _parse_columns(
        "product_key bigint, product_code string, product_name string, manufacturer string, brand string, "
        "color string, weight_unit string, weight double, list_cost decimal(19,4), "
        "list_price decimal(19,4), category_key bigint, category_name string, sub_category_key bigint, "
        "sub_category_name string"
    ),
    key=("product_key",),
    aliases={"Cost": "list_cost", "Price": "list_price"},
)

SALES = SourceTable(
    "sales",
    _parse_columns(
        "order_key bigint, line_number int, order_date date, delivery_date date, customer_key bigint, "
        "store_key bigint, product_key bigint, quantity int, unit_price decimal(19,4), "
        "net_price decimal(19,4), unit_cost decimal(19,4), currency_code string, exchange_rate decimal(18,6)"
    ),
    key=LINE_KEY,
    hashed_key="sales_key",
)

STORE = SourceTable(
    "store",
    _parse_columns(
        "store_key bigint, store_code bigint, geo_area_key bigint, country_code string, "
        "country_name string, state_name string, open_date date, close_date date, description string, "
        "square_meters int, store_status string"
    ),
    key=("store_key",),
    aliases={"State": "state_name", "Status": "store_status"},
)

TABLES = {
    table.name: table
    for table in (
        CURRENCY_EXCHANGE,
        CUSTOMER,
        DATE,
        ORDER_ROWS,
        ORDERS,
        PRODUCT,
        SALES,
        STORE,
    )
}
GROWING_TABLES = ("customer", "orders", "order_rows", "sales")
