"""Connected components for graphs of any size, by iterative contraction with DataFrame joins."""

from itertools import count, product

from pyspark.sql import DataFrame

from shelfcast.frames import aggregate, with_columns
from shelfcast.llm.corpus import materialize_and_count, materialize_narrow
from shelfcast.operators.lookup import Lookup, fits_broadcast

# Pointer jumping: applying each round's labels twice roughly halves the number of rounds.
HOPS_PER_ROUND = 2


def connected_components(input_edges: DataFrame) -> Lookup:
    """Return a lookup from each ``node`` in the (``a``, ``b``) edges to its ``component`` label.

    Each round relabels every node with the minimum node in its neighbourhood and drops the
    resulting self-loops. The ordering alternates between node value, which collapses stars at once,
    and a new hash, which shrinks any graph by a constant fraction, so the number of rounds is
    logarithmic in the largest component. Each round is materialized, and its joins salt hot keys.
    """
    edges, n_edges = materialize_and_count(_deduplicate_edges(input_edges), "edges")
    n_initial_edges = n_edges
    label_maps: list[Lookup] = []
    for iteration in count():
        label_maps += [_find_min_neighbours(edges, n_edges, iteration)] * HOPS_PER_ROUND
        for label_map, endpoint in product(label_maps[-HOPS_PER_ROUND:], "ab"):
            edges = relabel(edges, endpoint, label_map)
        edges, n_edges = materialize_and_count(
            _deduplicate_edges(edges), "edges", n_edges
        )
        if not n_edges:
            break
    labels_df = label_maps[0].table
    for label_map in label_maps[1:]:
        labels_df = relabel(labels_df, "component", label_map)
    return _materialize_labels(labels_df, 2 * n_initial_edges)


def merge_components(components: Lookup, new_edges: DataFrame) -> Lookup:
    """Incrementally update the components with new edges, without reprocessing earlier edges."""
    merged = connected_components(
        relabel(relabel(new_edges, "a", components), "b", components)
    )
    labels_df = relabel(components.table, "component", merged).unionByName(merged.table)
    return Lookup.computed(labels_df.select("node", "component").distinct(), "node")


def relabel(df: DataFrame, column: str, label_map: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its component label. Unmatched nodes are unchanged."""
    lookup_df = label_map.table.selectExpr(f"node AS {column}", "component AS new_name")
    joined_df = Lookup(lookup_df, (column,), label_map.is_small).attach(df)
    return with_columns(joined_df, **{column: f"coalesce(new_name, {column})"}).drop(
        "new_name"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, n_edges: int, iteration: int) -> Lookup:
    def sort_key(node: str) -> str:
        return f"xxhash64({node}, {iteration})" if iteration % 2 else node

    min_endpoint = f"IF({sort_key('a')} < {sort_key('b')}, a, b)"
    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    labels_df = aggregate(
        candidates_df, ["node"], component=f"min_by(offer, {sort_key('offer')})"
    )
    return _materialize_labels(labels_df, 2 * n_edges)


def _materialize_labels(df: DataFrame, max_rows: int) -> Lookup:
    materialized_df = materialize_narrow(
        df.select("node", "component"), "components", max_rows
    )
    return Lookup(materialized_df, ("node",), fits_broadcast(materialized_df, max_rows))
