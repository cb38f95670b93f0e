"""Size-aware and skew-aware joins.

Spark decides what to broadcast from compressed file sizes, which greatly underestimate the sparse
tables used here. All joins in the library therefore go through this module: a table is broadcast
only after its size has been measured or bounded, and is shuffled otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.frames import aggregate, with_columns, union_all
from shelfcast.session import get_shuffle_partitions
from shelfcast.sinks.scratch import materialize

BROADCAST_SETTING = "spark.shelfcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

HOT_KEY_SETTING = "spark.shelfcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000

# With fewer salt values, too many of them would hash to the same partition.
MIN_SALTS = 64

# Each shuffle join task sorts its fact rows in memory, so rows per task must not grow with the input.
FACTS_PER_TASK = 1_000_000

MAX_SMALL_TABLE_ROWS = 20_000

FIELD_BYTES = 8

# Each key sets two bits in one 64-bit Bloom filter word. At this load the false positive rate is 40%.
MAX_KEYS_PER_FILTER_WORD = 32
FILTER_WORD_BYTES = 3 * FIELD_BYTES


@dataclass(frozen=True)
class Lookup:
    """A lookup table, its join keys, and whether it is known to be small enough to broadcast."""

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def stored(cls, table: DataFrame, *keys: str) -> Lookup:
        """Wrap a table that is cheap to rescan and measure its size, including strings and arrays."""
        size_exprs = [str(_fixed_row_bytes(table))]
        for name, dtype in table.dtypes:
            if dtype == "string":
                size_exprs.append(f"coalesce(octet_length({name}), 0L)")
            elif dtype.startswith("array"):
                size_exprs.append(f"coalesce(array_size({name}), 0L) * {FIELD_BYTES}")
        row_bytes = " + ".join(size_exprs)
        n_bytes = (
            aggregate(table, [], n_bytes=f"coalesce(sum({row_bytes}), 0)")
            .first()
            .n_bytes
        )
        return cls(table, keys, n_bytes <= _get_broadcast_limit(table))

    @classmethod
    def computed(
        cls, table: DataFrame, *keys: str, max_rows: int | None = None
    ) -> Lookup:
        """Materialize a table and measure its size.

        For a numeric table, both steps are skipped if ``max_rows`` rows fit the broadcast limit.
        """
        if max_rows is not None and fits_broadcast(table, max_rows):
            return cls(table, keys, True)
        return cls.stored(materialize(table, "lookup"), *keys)

    @classmethod
    def short(cls, table: DataFrame, *keys: str) -> Lookup:
        """Like ``computed``, but faster for a numeric table that is expected to have few rows.

        A table with one row per shop or category is collected in a single job, without a write.
        """
        if fits_broadcast(table, MAX_SMALL_TABLE_ROWS):
            arrow_table = table.limit(MAX_SMALL_TABLE_ROWS + 1).toArrow()
            if arrow_table.num_rows <= MAX_SMALL_TABLE_ROWS:
                return cls(
                    table.sparkSession.createDataFrame(arrow_table, table.schema),
                    keys,
                    True,
                )
        return cls.computed(table, *keys)

    def narrowed_to(self, facts: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in ``facts``, to avoid shuffling it for only a few rows."""
        if self.is_small:
            return self
        fact_keys = Lookup.computed(facts.select(*self.keys).distinct(), *self.keys)
        if not fact_keys.is_small:
            return self
        return Lookup.computed(fact_keys.attach(self.table, "semi"), *self.keys)

    def attach(
        self, facts: DataFrame, how: str = "left", skewed: bool = True
    ) -> DataFrame:
        """Join ``facts`` to the lookup table; ``how`` is left, inner, semi or anti.

        Pass ``skewed=False`` to skip hot key detection when keys cannot be skewed, as in panel data.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), list(self.keys), how)
        join_fn = salted_join if skewed else shuffle_join
        return join_fn(facts, self.table, self.keys, how)

    def attach_sparse(
        self, facts: DataFrame, how: str = "left", skewed: bool = True
    ) -> DataFrame:
        """Like ``attach``, optimized for a materialized table that few fact rows match.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast within the
        same limit, and only the fact rows that pass it are shuffled. Left and anti joins rescan
        ``facts`` for the rest. If there are too many keys for the filter, all fact rows are shuffled.
        """
        max_words = _get_broadcast_limit(facts) // FILTER_WORD_BYTES
        if (
            self.is_small
            or (n_keys := self.table.count()) > max_words * MAX_KEYS_PER_FILTER_WORD
        ):
            return self.attach(facts, how, skewed)
        candidates_df, unmatched_df = _split_by_bloom_filter(
            facts, self.table, self.keys, max(min(n_keys, max_words), 1)
        )
        joined_df = self.attach(candidates_df, how, skewed)
        return (
            union_all([joined_df, unmatched_df])
            if how in ("left", "anti")
            else joined_df
        )


def fits_broadcast(table: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of a numeric table fit within the broadcast limit."""
    return n_rows * _fixed_row_bytes(table) <= _get_broadcast_limit(table)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join two DataFrames that may both be large but have few rows per key."""
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str = "spark_partition_id()",
    n_facts: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``facts`` to spread them across tasks.

    Only hot-key rows of ``table`` are replicated. The salt is derived from ``spread_by``: a row id
    if there is one, or else the input partition id, which also separates duplicate rows and is
    stable across task retries. The task count scales with ``n_facts``, which is counted if not
    given. Hot key detection takes another pass, unless there are too few rows for any key to be hot.
    """
    spark = facts.sparkSession
    key_hash = f"xxhash64({', '.join(keys)})"
    min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    n_facts = facts.count() if n_facts is None else n_facts
    hot_hashes = (
        _find_hot_keys(facts, key_hash, min_rows) if n_facts >= min_rows else []
    )
    if not hot_hashes:
        return _sized_shuffle_join(facts, table, keys, how, n_facts)

    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    n_salts = f"IF({is_hot}, {max(get_shuffle_partitions(spark), MIN_SALTS)}, 1)"
    aligned_df = _align_key_types(table, facts, keys)
    salted_df = with_columns(facts, salt=f"pmod(hash({spread_by}), {n_salts})")
    replicated_df = with_columns(
        aligned_df, salt=f"explode(sequence(0, {n_salts} - 1))"
    )
    return _sized_shuffle_join(
        salted_df, replicated_df, [*keys, "salt"], how, n_facts
    ).drop("salt")


def _sized_shuffle_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, n_facts: int
) -> DataFrame:
    """Run ``shuffle_join`` with partitions sized by row count, since Spark only coalesces them."""
    if n_facts > FACTS_PER_TASK:
        n_tasks = max(
            get_shuffle_partitions(facts.sparkSession),
            math.ceil(n_facts / FACTS_PER_TASK),
        )
        table = _align_key_types(table, facts, keys).repartition(n_tasks, *keys)
        facts = facts.repartition(n_tasks, *keys)
    return shuffle_join(facts, table, keys, how)


def _split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows that may match ``table`` and rows that definitely do not."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 12), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    )
    indexed_df = with_columns(
        _align_key_types(table, facts, keys), filter_word=word_index
    )
    bloom_df = aggregate(indexed_df, ["filter_word"], filter_bits=f"bit_or({bitmask})")
    probe_df = with_columns(facts, filter_word=word_index, key_bits=bitmask)
    probe_df = probe_df.join(F.broadcast(bloom_df), "filter_word", "left")
    may_match = F.expr("coalesce(filter_bits, 0L) & key_bits = key_bits")
    return probe_df.filter(may_match).select(*facts.columns), probe_df.filter(
        ~may_match
    ).select(*facts.columns)


def _align_key_types(
    table: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys to their types in ``facts``, since hashes depend on the data type."""
    return with_columns(
        table, **{key: f"CAST({key} AS {dict(facts.dtypes)[key]})" for key in keys}
    )


def _find_hot_keys(df: DataFrame, value: str, min_rows: int) -> list[int]:
    counts_df = aggregate(
        df.selectExpr(f"{value} AS value"), ["value"], n_rows="count(*)"
    )
    hot_keys_df = counts_df.filter(f"n_rows >= {min_rows}").orderBy(F.desc("n_rows"))
    return [row.value for row in hot_keys_df.take(MAX_HOT_KEYS)]


def _fixed_row_bytes(table: DataFrame) -> int:
    return FIELD_BYTES * (len(table.columns) + 1)


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
