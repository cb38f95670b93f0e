"""Operators return complete, exact results and balance partitions under key skew."""

from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from shelfcast.frames import aggregate, with_columns, create_literal_table
from shelfcast.operators.lookup import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    MAX_SMALL_TABLE_ROWS,
    Lookup,
    salted_join,
    shuffle_join,
)
from shelfcast.operators.ordering import add_row_numbers, sort_rows
from shelfcast.operators.panel import build_panel_grid
from shelfcast.operators.quantiles import (
    compute_exact_quantiles,
    running_total,
    value_counts,
)
from tests.tables import INF, assert_same_table, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the rows share one key and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 > 0 THEN id % 400 END AS key"
    return spark.range(0, 8000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def names(spark):
    return spark.range(300).selectExpr("int(id) AS key", "'name ' || id AS name")


@pytest.fixture
def uncoalesced(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_partition_share(df):
    sizes_df = aggregate(
        with_columns(df, task="spark_partition_id()"), ["task"], n_rows="count(*)"
    )
    return aggregate(sizes_df, [], share="max(n_rows) / sum(n_rows)").first().share


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(facts, names, how):
    lookup = Lookup.stored(names, "key")
    assert not lookup.is_small
    assert_same_table(lookup.attach(facts, how), facts.join(names, "key", how))


@pytest.mark.usefixtures("as_if_huge", "uncoalesced")
def test_salted_lookup_splits_hot_key(facts, names):
    assert largest_partition_share(facts.join(names, "key", "left")) >= 0.5
    assert largest_partition_share(Lookup.stored(names, "key").attach(facts)) < 0.3


@pytest.mark.usefixtures("as_if_huge", "uncoalesced")
def test_salting_by_id_splits_hot_key_from_single_partition(spark, names):
    facts_df = spark.range(8000, numPartitions=1).selectExpr("id", "7 AS key")
    joined_df = salted_join(facts_df, names, ["key"], "inner", spread_by="id")
    assert joined_df.count() == 8000
    assert largest_partition_share(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_key_rows", [2, 10**6])
def test_shuffle_lookup_partition_count_scales_with_fact_rows(
    facts, names, set_conf, monkeypatch, hot_key_rows
):
    set_conf(HOT_KEY_SETTING, hot_key_rows)
    monkeypatch.setattr("shelfcast.operators.lookup.FACTS_PER_TASK", 400)
    joined_df = Lookup.stored(names, "key").attach(facts)
    assert joined_df.rdd.getNumPartitions() == 20
    assert_same_table(joined_df, facts.join(names, "key", "left"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("limit", [-1, 240, 10**6])
def test_sparse_lookup_matches_plain_join_at_any_broadcast_limit(
    facts, names, set_conf, how, limit
):
    set_conf(BROADCAST_SETTING, limit)
    set_conf(HOT_KEY_SETTING, 1000)
    joined_df = Lookup.stored(names, "key").attach_sparse(facts, how)
    assert_same_table(joined_df, facts.join(names, "key", how))


def test_sparse_lookup_shuffles_few_unmatched_rows(spark, names, set_conf, monkeypatch):
    set_conf(BROADCAST_SETTING, 2400)
    shuffled_row_counts = []

    def shuffle_join_spy(left_df, *args):
        shuffled_row_counts.append(left_df.count())
        return shuffle_join(left_df, *args)

    monkeypatch.setattr("shelfcast.operators.lookup.shuffle_join", shuffle_join_spy)
    joined_df = Lookup.stored(names, "key").attach_sparse(
        spark.range(20_000).toDF("key")
    )
    assert joined_df.count() == 20_000
    assert 300 <= sum(shuffled_row_counts) < 1000


@pytest.mark.usefixtures("as_if_huge", "uncoalesced")
def test_sparse_lookup_splits_hot_key(facts, names, set_conf):
    set_conf(BROADCAST_SETTING, 2400)
    assert (
        largest_partition_share(
            Lookup.stored(names, "key").attach_sparse(facts, "inner")
        )
        < 0.3
    )


def test_string_length_counts_toward_broadcast_limit(names, set_conf):
    set_conf(BROADCAST_SETTING, 50_000)
    assert Lookup.stored(names, "key").is_small
    assert not Lookup.stored(
        with_columns(names, name="repeat(name, 100)"), "key"
    ).is_small


def test_lookup_measures_actual_size_when_row_bound_is_loose(spark, set_conf):
    set_conf(BROADCAST_SETTING, 1000)
    assert Lookup.computed(spark.range(10), "id", max_rows=10**9).is_small
    assert not Lookup.computed(spark.range(1000), "id", max_rows=1000).is_small


def test_large_lookup_is_broadcastable_when_filtered_to_few_keys(
    facts, names, set_conf
):
    set_conf(BROADCAST_SETTING, 1000)
    lookup = Lookup.stored(names, "key")
    subset_df = facts.filter("key IN (7, 9, 399)")
    assert not lookup.narrowed_to(facts).is_small
    assert lookup.narrowed_to(subset_df).is_small
    assert_same_table(
        lookup.narrowed_to(subset_df).attach(subset_df),
        subset_df.join(names, "key", "left"),
    )


def test_small_lookup_is_not_truncated_above_row_limit(spark):
    assert (
        Lookup.short(spark.range(MAX_SMALL_TABLE_ROWS + 5), "id").table.count()
        == MAX_SMALL_TABLE_ROWS + 5
    )


def test_grid_is_complete_across_multiple_shop_blocks(spark):
    monthly_df = spark.range(23).selectExpr("id - 5 AS shop_id", "id % 4 AS item_id")
    assert collect_sorted_rows(build_panel_grid(monthly_df, shops_per_block=4)) == list(
        product(range(-5, 18), range(4))
    )


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(0, 5, 4001) * rng.choice([-1, 1], 4001),
        "packed": 1000 + rng.random(500) * 1e-9,
        "mostly zero": np.append(np.zeros(900), rng.integers(-3, 50, 100)),
        "two": np.array([1.0, 2.0]),
        None: np.array([5.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = value_counts(
        create_literal_table(spark, rows, "name STRING, x DOUBLE"), ["name"], "x"
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    actual = {
        name: quantiles
        for name, *quantiles in collect_sorted_rows(
            compute_exact_quantiles(counts_df, ["name"], probabilities)
        )
    }
    for name, values in groups.items():
        assert actual[name] == approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14
        )


@pytest.mark.parametrize(
    ("values", "median"),
    [([1, INF], INF), ([INF, INF], INF), ([-INF, 1, INF], 1), ([-INF, INF], None)],
)
def test_medians_with_infinities(spark, values, median):
    df = create_literal_table(
        spark, [(0, value) for value in values], "shop INT, x DOUBLE"
    )
    medians_df = compute_exact_quantiles(
        value_counts(df, ["shop"], "x"), ["shop"], {"median": 0.5}
    )
    assert collect_sorted_rows(medians_df) == [(0, median)]


def test_running_totals_carry_across_buckets(spark):
    df = spark.range(100).selectExpr("0 AS key", "id", "id % 7 - 2 AS amount")
    totals = list(accumulate(row_id % 7 - 2 for row_id in range(100)))
    totals_df = running_total(df, ["key"], "id", "id DIV 8", "amount")
    expected = [(row_id, total, totals[-1]) for row_id, total in enumerate(totals)]
    assert (
        collect_sorted_rows(totals_df, "id", "running_total", "group_total") == expected
    )


def test_sort_is_global_and_splits_duplicate_keys_across_files(spark, facts, tmp_path):
    output_dir = tmp_path / "sorted"
    sort_rows(facts, ["key"], rows_per_file=(1000, 1000)).write.parquet(str(output_dir))
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(output_dir.glob("part-*"))
    ]
    expected = sorted(
        (row.key for row in facts.collect()), key=lambda key: (key is None, key)
    )
    assert [key for keys in keys_per_file for key in keys] == expected
    assert max(map(len, keys_per_file)) < 0.3 * len(expected)
    numbered_df = add_row_numbers(spark.read.parquet(str(output_dir)))
    assert collect_sorted_rows(numbered_df) == list(enumerate(expected, start=1))
