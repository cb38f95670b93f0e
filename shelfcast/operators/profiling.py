"""Profile table shapes, schemas and value ranges."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.errors import InputError
from shelfcast.frames import (
    aggregate,
    aggregate_to_rows,
    with_columns,
    create_literal_table,
    union_all,
)
from shelfcast.functions.numeric import double_literal, finite_or_null, nan_to_null
from shelfcast.operators.imputation import ImputationValues
from shelfcast.operators.lookup import shuffle_join
from shelfcast.sinks.scratch import materialize

# Absolute tolerance for checking whether a value is outside the training range.
RANGE_TOLERANCE = 1e-6


def profile_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's name, position, type and non-null count, in one pass per table."""

    def column_profile_exprs(
        table_name: str, table: DataFrame
    ) -> Iterator[dict[str, str]]:
        for position, (name, dtype) in enumerate(table.dtypes, start=1):
            value_expr = (
                nan_to_null(f"`{name}`")
                if dtype in ("float", "double")
                else f"`{name}`"
            )
            yield {
                "table_name": f"'{table_name}'",
                "column_name": f"'{name}'",
                "column_no": str(position),
                "data_type": f"'{dtype.removesuffix('_ntz')}'",
                "n_rows": "count(*)",
                "n_non_null": f"count({value_expr})",
            }

    return union_all(
        aggregate_to_rows(table, [], column_profile_exprs(name, table))
        for name, table in tables.items()
    )


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"{len(table.columns)}L AS n_columns",
        )
        for name, table in tables.items()
    )


def get_max_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with the maximum value of each key column."""
    return aggregate(table, [], **{f"max_{key}": f"max({key})" for key in keys})


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return aggregate(unioned, [], **{name: f"max({name})" for name in unioned.columns})


def preview_table(table: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by a unique key, with a one-based ``row_no``."""
    struct_fields = ", ".join(dict.fromkeys([key, *table.columns]))
    top_rows = aggregate(
        table.orderBy(key).limit(n_rows),
        [],
        kept=f"sort_array(collect_list(struct({struct_fields})))",
    )
    numbered = top_rows.selectExpr("posexplode(kept) AS (place, kept)")
    return numbered.selectExpr("place + 1 AS row_no", "kept.*")


def require_unique(table: DataFrame, key: str, source: str) -> None:
    """Raise ``InputError`` on duplicate non-null keys, which would cause join fan-out."""
    counts = aggregate(table.filter(f"{key} IS NOT NULL"), [key], n_rows="count(*)")
    if duplicate := counts.filter("n_rows > 1").first():
        raise InputError(
            f"{source} repeats {key} {duplicate[key]} in {duplicate.n_rows} rows"
        )


def compute_stage_totals(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct shop and item counts, and total ``item_cnt`` per stage.

    Inputs are pre-aggregated by shop-item pair, with ``n_rows`` holding the original row count.
    Empty stages are included in the result.
    """
    tagged = union_all(
        pairs.selectExpr(
            f"'{name}' AS stage", "shop_id", "item_id", "item_cnt", "n_rows"
        )
        for name, pairs in stages.items()
    )
    stage_names = create_literal_table(
        tagged.sparkSession, [(name,) for name in stages], "stage STRING"
    )
    return aggregate(
        union_all([tagged.filter("n_rows > 0"), stage_names]),
        ["stage"],
        n_rows="coalesce(sum(n_rows), 0)",
        n_shops="count(DISTINCT shop_id)",
        n_items="count(DISTINCT item_id)",
        total_units="coalesce(sum(item_cnt), 0D)",
    )


def count_imputed_values(
    unimputed: DataFrame, features: Sequence[str], imputation: ImputationValues
) -> DataFrame:
    """Count median-imputed, mean-imputed and remaining nulls per split and feature."""
    flagged = with_columns(
        unimputed, **{f"{name}_was_missing": f"{name} IS NULL" for name in features}
    )

    def imputation_count_exprs(name: str) -> dict[str, str]:
        remaining_nulls = f"count_if({name} IS NULL)"
        has_mean = imputation.means.get(name) is not None
        return {
            "feature": f"'{name}'",
            "n_rows": "count(*)",
            "n_missing": f"count_if({name}_was_missing)",
            "n_median": f"count_if({name}_was_missing) - {remaining_nulls}",
            "n_mean": remaining_nulls if has_mean else "0L",
            "n_unfilled": "0L" if has_mean else remaining_nulls,
        }

    return aggregate_to_rows(
        imputation.apply_medians(flagged),
        ["split"],
        map(imputation_count_exprs, features),
    )


def compute_feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute finite ranges and count values outside the training range, per split and feature.

    Training rows are scanned once. Other splits are scanned again once the training range is known.
    """

    def summary_stat_exprs(name: str) -> dict[str, str]:
        finite = finite_or_null(name)
        return {
            "feature": f"'{name}'",
            "n_finite": f"count({finite})",
            "n_infinite": f"count({name}) - count({finite})",
            "n_null": f"count(*) - count({name})",
            "min_value": f"min({finite})",
            "max_value": f"max({finite})",
            "mean_value": f"try_divide(sum({finite}), count({finite}))",
        }

    def out_of_range_exprs(name: str) -> dict[str, str]:
        low, high = map(double_literal, train_ranges.get(name, (None, None)))
        in_range = f"BETWEEN {low} - {RANGE_TOLERANCE} AND {high} + {RANGE_TOLERANCE}"
        return {
            "feature": f"'{name}'",
            "n_outside_train": f"count_if({finite_or_null(name)} NOT {in_range})",
        }

    ranges = materialize(
        aggregate_to_rows(df, ["split"], map(summary_stat_exprs, features)), "ranges"
    )
    train_stats = ranges.filter("split = 'train'").collect()
    train_ranges = {row.feature: (row.min_value, row.max_value) for row in train_stats}
    out_of_range_counts = aggregate_to_rows(
        df.filter("split <> 'train'"), ["split"], map(out_of_range_exprs, features)
    )
    joined = shuffle_join(ranges, out_of_range_counts, ["split", "feature"], "left")
    return with_columns(joined, n_outside_train="coalesce(n_outside_train, 0)")
