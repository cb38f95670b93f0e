"""Audit and load downloaded CSV files, quarantining invalid files and records.

The load jobs write their tables and quarantine to ``output_dir``. Rerunning a job on the same
folder ingests only unprocessed files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import REQUEST_COLUMNS
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns, union_all
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.delivery_store import DeliveryStore
from shelfcast.sinks.outputs import OutputStore, resolve_output_folder
from shelfcast.sources.deliveries import audit_files, infer_column_types
from shelfcast.sources.layouts import CATEGORIES, ITEMS, REQUESTS, SALES, SHOPS, Layout
from shelfcast.sources.tables import read_table


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against its declared schema, and count accepted and rejected records."""
    return audit_files(read_table(spark, data_dir, "csv_files"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "csv_files"))


def load_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales files into a typed table without deduplicating records or files."""
    store = _load_delivery_store(
        resolve_output_folder(spark, output_dir, "sales"), data_dir, [SALES]
    )
    return store.table(SALES).select("file_id", *SALES.columns)


def load_dimensions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the item, shop and category tables, and return their union with names unmodified."""
    dimension_columns = {
        ITEMS: ("item_id", "item_name", "item_category_id"),
        SHOPS: ("shop_id", "shop_name", "NULL"),
        CATEGORIES: ("item_category_id", "item_category_name", "NULL"),
    }
    store = _load_delivery_store(
        resolve_output_folder(spark, output_dir, "dimensions"),
        data_dir,
        list(dimension_columns),
    )
    return union_all(
        store.table(layout).selectExpr(
            "file_id",
            "file_kind",
            f"{key} AS entity_id",
            f"{name} AS entity_name",
            f"bigint({parent}) AS parent_category_id",
        )
        for layout, (key, name, parent) in dimension_columns.items()
    )


def load_requests_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the request files into a table deduplicated by request id.

    Incomplete records are quarantined, as are all records of an id that maps to multiple shop-item
    pairs. A new file can conflict with an old one, so each load rewrites the table and quarantine.
    """
    folder = resolve_output_folder(spark, output_dir, "requests")
    store = _load_delivery_store(folder, data_dir, [REQUESTS])
    records = store.table(REQUESTS)
    complete_records = records.filter(all_not_null(REQUEST_COLUMNS))
    requests_by_id = aggregate(
        complete_records,
        ["request_id"],
        is_consistent="min(shop_id) = max(shop_id) AND min(item_id) = max(item_id)",
        shop_id="min(shop_id)",
        item_id="min(item_id)",
        n_records="count(*)",
    )

    def build_quarantine() -> DataFrame:
        conflicting_ids = requests_by_id.filter("NOT is_consistent").select(
            "request_id"
        )
        conflicting_records = Lookup.computed(conflicting_ids, "request_id").attach(
            complete_records, "semi"
        )
        return union_all(
            [
                store.quarantine(),
                with_columns(
                    records.filter(f"NOT ({all_not_null(REQUEST_COLUMNS)})"),
                    reason="'incomplete'",
                ),
                with_columns(conflicting_records, reason="'conflicting_pair'"),
            ]
        )

    outputs = OutputStore(folder / f"after-{store.loads.next_number()}-loads")
    outputs.table("quarantine", build_quarantine)
    return outputs.table(
        "requests", lambda: requests_by_id.filter("is_consistent").drop("is_consistent")
    )


def _load_delivery_store(
    folder: Location, data_dir: str, layouts: Sequence[Layout]
) -> DeliveryStore:
    store = DeliveryStore(folder, layouts)
    store.load(read_table(folder.spark, data_dir, "csv_files"))
    return store
