"""Running totals and exact quantiles for groups of any size.

A plain window function and the built-in exact ``percentile`` both process an entire group in one
task. This module splits each group into ordered buckets, so a task only needs a single bucket or
the per-bucket totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.frames import aggregate, with_columns, union_all
from shelfcast.functions.numeric import nan_to_null
from shelfcast.sinks.scratch import materialize

# Monotonic log-scale bucketing. Bucket width is 0.1% of the value's magnitude, or 0.001 near zero.
VALUE_BUCKET = "rint(signum(value) * log1p(abs(value)) * 1000)"


def running_total(
    df: DataFrame, by: Sequence[str], order_col: str, bucket_expr: str, value_col: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value_col`` within each group.

    Rows are ordered by ``order_col``, which must be non-null and unique within its group.
    ``bucket_expr`` must be monotonically non-decreasing in ``order_col``.
    """
    bucketed = with_columns(df, bucket=bucket_expr)
    bucket_totals = aggregate(
        bucketed, [*by, "bucket"], bucket_total=f"sum({value_col})"
    )
    group_window = (
        f"PARTITION BY {', '.join(by)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    bucket_offsets = bucket_totals.selectExpr(
        *by,
        "bucket",
        f"sum(bucket_total) OVER ({group_window} AND 1 PRECEDING) AS {value_col}",
        f"sum(bucket_total) OVER ({group_window} AND UNBOUNDED FOLLOWING) AS group_total",
    )
    # Each bucket's offset row holds the sum of all earlier buckets. Its null sort key puts it first.
    bucket_window = f"PARTITION BY {', '.join(by)}, bucket ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    running_totals = with_columns(
        union_all([bucketed, bucket_offsets]),
        running_total=f"sum({value_col}) OVER ({bucket_window})",
        group_total=f"first(group_total) OVER ({bucket_window})",
    )
    return running_totals.filter(f"{order_col} IS NOT NULL").drop("bucket")


def value_counts(
    df: DataFrame, by: Sequence[str], value_expr: str, weight: str = "1"
) -> DataFrame:
    """Materialize the weighted count (``n_rows``) of each distinct non-null ``value`` per group."""
    values = with_columns(df, value=value_expr).filter("value IS NOT NULL")
    return materialize(
        aggregate(values, [*by, "value"], n_rows=f"sum({weight})"), "value-counts"
    )


def compute_exact_quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from ``value_counts`` output, one column per named probability.

    The quantile at probability p is the sorted value at zero-based position p * (n - 1), with
    linear interpolation. Interpolating between -inf and +inf returns null.
    """
    cumulative_counts = running_total(counts, by, "value", VALUE_BUCKET, "n_rows")

    def quantile_sql(probability: float) -> str:
        position = f"{probability}D * (group_total - 1)"
        lower = f"min(IF(running_total > floor({position}), value, NULL))"
        upper = f"min(IF(running_total > ceil({position}), value, NULL))"
        fraction = f"max({position} % 1)"
        interpolated = nan_to_null(f"(1 - {fraction}) * {lower} + {fraction} * {upper}")
        return f"IF({lower} = {upper}, {lower}, {interpolated})"

    return aggregate(
        cumulative_counts,
        by,
        **{name: quantile_sql(p) for name, p in probabilities.items()},
    )
