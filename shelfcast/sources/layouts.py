"""The six CSV file layouts and their required columns."""

from dataclasses import dataclass

# Declared type of each header name; a name has the same meaning in every layout.
HEADER_TYPES = {
    "date": "STRING",
    "date_block_num": "BIGINT",
    "shop_id": "BIGINT",
    "shop_name": "STRING",
    "item_id": "BIGINT",
    "item_name": "STRING",
    "item_category_id": "BIGINT",
    "item_category_name": "STRING",
    "item_price": "DOUBLE",
    "item_cnt_day": "DOUBLE",
    "ID": "BIGINT",
    "item_cnt_month": "DOUBLE",
}

# Header names that map to a different column name in the tables.
RENAMED_HEADERS = {"date": "sale_date", "ID": "request_id"}


def column_name(header: str) -> str:
    """Return the table column name for a CSV header name."""
    return RENAMED_HEADERS.get(header, header)


@dataclass(frozen=True)
class Layout:
    """Describes a file kind: its default file name, target table, headers and unique key.

    ``multi_line`` marks files with free-text fields that may contain quoted line breaks. These
    cannot be split across tasks, so a large one should be delivered as a folder of part files.
    """

    kind: str
    file_name: str
    table: str
    headers: tuple[str, ...]
    key: str | None = None
    multi_line: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The table column names corresponding to the headers."""
        return tuple(map(column_name, self.headers))

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{column_name(name)} {HEADER_TYPES[name]}" for name in self.headers
        )


SALES = Layout(
    kind="sales",
    file_name="sales_train.csv",
    table="daily_sales",
    headers=(
        "date",
        "date_block_num",
        "shop_id",
        "item_id",
        "item_price",
        "item_cnt_day",
    ),
)
ITEMS = Layout(
    kind="items",
    file_name="items.csv",
    table="item_catalog",
    headers=("item_id", "item_name", "item_category_id"),
    key="item_id",
    multi_line=True,
)
SHOPS = Layout(
    kind="shops",
    file_name="shops.csv",
    table="shops",
    headers=("shop_id", "shop_name"),
    key="shop_id",
    multi_line=True,
)
CATEGORIES = Layout(
    kind="categories",
    file_name="item_categories.csv",
    table="item_categories",
    headers=("item_category_id", "item_category_name"),
    key="item_category_id",
    multi_line=True,
)
REQUESTS = Layout(
    kind="requests",
    file_name="test.csv",
    table="forecast_requests",
    headers=("ID", "shop_id", "item_id"),
    key="request_id",
)
SUBMISSION = Layout(
    kind="submission",
    file_name="sample_submission.csv",
    table="submission_template",
    headers=("ID", "item_cnt_month"),
    key="request_id",
)

LAYOUTS = (SALES, ITEMS, SHOPS, CATEGORIES, REQUESTS, SUBMISSION)
