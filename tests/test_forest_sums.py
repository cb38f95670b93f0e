"""A forest training pass processes only the rows in each tree's bootstrap sample."""

import pyarrow as pa

from shelfcast.models.forest import _build_bootstrap_blocks
from shelfcast.models.forest_trees import Forest, Node, _partial_sums


def test_out_of_bag_rows_are_not_routed_through_tree(spark, monkeypatch):
    binned_df = spark.range(0, 300, 1, 1).selectExpr(
        "id % 3 AS x", "id % 5 AS label", "1L AS copies"
    )
    blocks_df = _build_bootstrap_blocks(binned_df, ["drawn"], 0)
    pdf = pa.ipc.open_stream(blocks_df.first().block).read_pandas()
    n_in_bag = int((pdf.drawn > 0).sum())
    forest = Forest(1, [Node(0)])
    route = forest.router()

    def route_with_count_check(bins, tree):
        if len(bins) != n_in_bag:
            raise ValueError(f"{len(bins)} rows were routed, but only {n_in_bag} drawn")
        return route(bins, tree)

    monkeypatch.setattr(Forest, "router", lambda _: route_with_count_check)
    sums = _partial_sums(blocks_df, ["x"], ["drawn"], forest, [0], 4).collect()
    assert n_in_bag < len(pdf)
    assert sums == [
        (0, 0, x, group.drawn.sum(), (group.drawn * group.label).sum())
        for x, group in pdf.groupby("x")
    ]
