"""Shop-item and shop-item-month tables, hash-partitioned by item to allow partition pruning."""

import math

from pyspark.sql import DataFrame

from shelfcast.columns import SHOP_ITEM_KEY
from shelfcast.folders import Location
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable

PARTITION_ROWS_SETTING = "spark.shelfcast.rowsPerPart"
DEFAULT_ROWS_PER_PARTITION = 5_000_000

MAX_PARTITIONS = 4096


def item_partition_sql(df: DataFrame, n_rows: int) -> str:
    """Return the SQL partition expression for a table expected to hold ``n_rows`` rows."""
    rows_per_partition = int(
        df.sparkSession.conf.get(
            PARTITION_ROWS_SETTING, str(DEFAULT_ROWS_PER_PARTITION)
        )
    )
    n_partitions = min(math.ceil(n_rows / rows_per_partition), MAX_PARTITIONS)
    return f"pmod(xxhash64(item_id), {n_partitions})" if n_partitions > 1 else "0"


def repartition_for_write(df: DataFrame, partition_sql: str) -> DataFrame:
    """Rebalance rows by partition to reduce the number of output files."""
    if partition_sql == "0":
        return df
    return (
        df.selectExpr("*", f"{partition_sql} AS part")
        .hint("rebalance", "part")
        .drop("part")
    )


class PairTable:
    """A write-once lookup table with one row per shop-item pair, reused across batches."""

    def __init__(self, folder: Location) -> None:
        metadata = KeyedTable(folder, (), "").note()
        self.part = metadata["part"]
        self.table = KeyedTable(folder, (), metadata["schema"], self.part)

    @staticmethod
    def write(df: DataFrame, folder: Location) -> None:
        df = materialize(df, "pairs")
        partition_sql = item_partition_sql(df, df.count())
        schema = df.schema.toDDL()
        table = KeyedTable(folder, (), schema, partition_sql)
        table.merge(
            0,
            repartition_for_write(df, partition_sql),
            note={"part": partition_sql, "schema": schema},
        )

    def rows_for(self, facts_df: DataFrame) -> Lookup:
        """Look up the rows for the shop-item pairs in ``facts_df``."""
        return lookup_pairs(self.table, facts_df)


def lookup_pairs(table: KeyedTable, facts_df: DataFrame) -> Lookup:
    """Look up the shop-item pairs in ``facts_df``, reading only the relevant partitions."""
    pair_keys = Lookup.computed(
        facts_df.select(*SHOP_ITEM_KEY).distinct(), *SHOP_ITEM_KEY
    )
    matched_df = pair_keys.attach(
        table.read(table.parts_of(pair_keys.table)), "semi", skewed=False
    )
    return Lookup.computed(matched_df, *SHOP_ITEM_KEY)
