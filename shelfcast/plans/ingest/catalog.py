"""Keep the stored item catalog in sync with downloaded item files."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.folders import Location
from shelfcast.frames import aggregate
from shelfcast.operators.lookup import shuffle_join
from shelfcast.session import run_concurrently
from shelfcast.sinks.delivery_store import DeliveryStore
from shelfcast.sinks.outputs import resolve_output_folder
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable
from shelfcast.sources.layouts import ITEMS
from shelfcast.sources.tables import read_table

ITEM_VALUES = "struct(item_name, item_category_id)"


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the item files into the catalog, and mark each item inserted, updated or unchanged.

    The stored catalog is seeded from ``item_catalog``, which is also the baseline for outcomes.
    """
    catalog = read_table(spark, data_dir, "item_catalog")
    folder = resolve_output_folder(spark, output_dir, "catalog")
    target = open_catalog_table(folder)
    deliveries = DeliveryStore(folder, [ITEMS])
    run_concurrently(
        spark,
        lambda: target.merge(0, catalog),
        lambda: deliveries.load(read_table(spark, data_dir, "csv_files")),
    )
    upsert_item_records(target, deliveries.table(ITEMS))
    return _add_merge_outcome(target.read(), catalog)


def open_catalog_table(folder: Location) -> KeyedTable:
    """Open the catalog table stored under ``folder``."""
    return KeyedTable(folder / "catalog", ["item_id"], ITEMS.schema)


def upsert_item_records(target: KeyedTable, records: DataFrame) -> None:
    """Atomically upsert each item's latest record, including null values. Nothing is deleted.

    Ties in download time are broken by the highest file id, then the highest record number.
    """
    latest = aggregate(
        records.filter("item_id IS NOT NULL"),
        ["item_id"],
        item=f"max_by({ITEM_VALUES}, struct(fetched_at, file_id, record_no))",
    )
    compared = _add_merge_outcome(latest.select("item_id", "item.*"), target.read())
    changes = materialize(
        compared.filter("outcome <> 'unchanged'").drop("outcome"), "item-changes"
    )
    if not changes.isEmpty():
        target.merge(target.next_version(), changes)


def _add_merge_outcome(items: DataFrame, baseline: DataFrame) -> DataFrame:
    outcome_expr = f"""CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier <=> {ITEM_VALUES} THEN 'unchanged'
        ELSE 'updated'
    END"""
    baseline_values = baseline.selectExpr("item_id", f"{ITEM_VALUES} AS earlier")
    joined = shuffle_join(items, baseline_values, ["item_id"], "left")
    return joined.selectExpr(*items.columns, f"{outcome_expr} AS outcome")
