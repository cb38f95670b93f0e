"""Join daily sales to their dimension tables and filter them to the forecast scope."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.columns import SHOP_ITEM_MONTH_COLUMNS
from shelfcast.frames import aggregate
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.session import run_concurrently


def enrich_sales(
    sales: DataFrame, catalog: DataFrame, shops: DataFrame, categories: DataFrame
) -> DataFrame:
    """Left join item, shop and category attributes to sales. Unmatched IDs get null attributes.

    Attribute names that collide with an existing column get a trailing underscore.
    """
    lookups = run_concurrently(
        sales.sparkSession,
        lambda: Lookup.stored(catalog, "item_id"),
        lambda: Lookup.stored(shops, "shop_id"),
        lambda: Lookup.stored(categories, "item_category_id"),
    )
    for lookup in lookups:
        attributes = [name for name in lookup.table.columns if name not in lookup.keys]
        aliases = _resolve_name_collisions(attributes, sales.columns)
        table = lookup.table.select(*lookup.keys, *attributes).toDF(
            *lookup.keys, *aliases
        )
        sales = (
            replace(lookup, table=table).attach(sales).select(*sales.columns, *aliases)
        )
    return sales


def _resolve_name_collisions(
    new_names: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    names = list(existing_names)
    for name in new_names:
        while name.lower() in map(str.lower, names):
            name += "_"
        names.append(name)
    return names[len(existing_names) :]


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a key column."""
    return df.select(key).dropna().distinct()


@dataclass(frozen=True)
class Scope:
    """The shops and items that appear in at least one forecast request.

    Shops and items are matched independently, so a pair can be in scope without being requested.
    """

    shops: Lookup
    items: Lookup
    n_requests: int

    @classmethod
    def of(cls, requests: DataFrame, catalog: DataFrame) -> Scope:
        """Build the scope from ``requests``, looking up each item's category in ``catalog``."""
        n_requests = requests.count()
        categories = catalog.select("item_id", "item_category_id")
        items = shuffle_join(
            distinct_keys(requests, "item_id"), categories, ["item_id"], "left"
        )
        return cls(
            Lookup.computed(
                distinct_keys(requests, "shop_id"), "shop_id", max_rows=n_requests
            ),
            Lookup.computed(items, "item_id", max_rows=n_requests),
            n_requests,
        )

    def stored(self) -> Scope:
        """Return a materialized copy of the scope for reuse across batches."""
        shops, items = run_concurrently(
            self.shops.table.sparkSession,
            lambda: Lookup.computed(self.shops.table, "shop_id"),
            lambda: Lookup.computed(self.items.table, "item_id"),
        )
        return Scope(shops, items, self.n_requests)


def scope_to_requests(sales: DataFrame, scope: Scope) -> DataFrame:
    """Filter to in-scope sales and add each item's category, which may be null."""
    return scope.items.attach(scope.shops.attach(sales, "semi"), "inner")


def filter_eligible_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    """Filter to in-scope sales with a non-null month and item category."""
    sales_with_month = sales.filter("date_block_num IS NOT NULL")
    return scope_to_requests(sales_with_month, scope).filter(
        "item_category_id IS NOT NULL"
    )


def aggregate_cells(
    sales: DataFrame, scope: Scope, by: Sequence[str] = (), /, **agg_exprs: str
) -> DataFrame:
    """Aggregate eligible sales by month, shop, item and any low-cardinality ``by`` columns.

    Small shop or item lookups filter the sales before the shuffle. Large lookups are joined after
    aggregation, once hot item keys have been reduced to one row per shop and month.
    """
    if scope.items.is_small and scope.shops.is_small:
        return aggregate(
            filter_eligible_sales(sales, scope),
            [*SHOP_ITEM_MONTH_COLUMNS, "item_category_id", *by],
            **agg_exprs,
        )
    return filter_eligible_cells(
        aggregate(
            prefilter_sales(sales, scope), [*SHOP_ITEM_MONTH_COLUMNS, *by], **agg_exprs
        ),
        scope,
    )


def prefilter_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    """Drop sales with null keys and apply the scope filters that do not require a shuffle."""
    sales = sales.dropna(subset=list(SHOP_ITEM_MONTH_COLUMNS))
    for lookup in (scope.shops, scope.items):
        if lookup.is_small:
            sales = lookup.attach(sales, "semi")
    return sales


def filter_eligible_cells(cells: DataFrame, scope: Scope) -> DataFrame:
    """Filter aggregated ``prefilter_sales`` output to eligible cells and add the item category."""
    cells = scope.items.attach(cells, "inner", skewed=False).filter(
        "item_category_id IS NOT NULL"
    )
    return cells if scope.shops.is_small else scope.shops.attach(cells, "semi")
