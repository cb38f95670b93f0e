"""Remove exact and near-duplicate lines across a corpus, entirely in Spark SQL.

1. Normalise each line to its words and rank its bigrams from rarest to most common. Unigrams are
   not selective enough: even rare words produce large buckets as the corpus grows. Bigrams that
   are themselves frequent, such as those of a widely quoted passage, rank last.
2. Bucket each line by its rarest bigrams, using more of them than the allowed edits can remove, so
   similar lines always share a bucket (prefix filtering).
3. Link two lines that share a bucket if their word-level edit distance is small enough.
4. Keep the first occurrence in each connected component.

A cluster of near-duplicates is not compared pairwise. Each line's best candidates (at most three)
are verified first, which connects most of the cluster into preliminary components (the ``chain``
column). Only pairs that are still in different components are verified afterwards.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.frames import aggregate, with_columns, create_literal_table, union_all
from shelfcast.llm.components import connected_components, merge_components, relabel
from shelfcast.llm.corpus import (
    NARROW_ROWS_PER_TASK,
    ROW_KEY,
    WORD_PATTERN,
    with_columns_once,
    wrap_with_row_key,
    sql_let,
    unwrap_rows,
    materialize_and_count,
    materialize_narrow,
)
from shelfcast.operators.lookup import MAX_HOT_KEYS, Lookup, salted_join
from shelfcast.session import defaults_applied, estimate_task_count
from shelfcast.sinks.scratch import WorkingTable, materialize, temporary_scratch

LINES_SQL = r"split(text, '\n')"

# Matching ignores case, punctuation and whitespace. Numbers are normalised to 0 in lines that
# contain a letter. Other lines keep their numbers, since nothing else distinguishes them.
NORMALISED_LINE_SQL = (
    r"IF(line RLIKE r'\p{L}', regexp_replace(lower(line), '[0-9]+', '0'), line)"
)
WORDS_SQL = (
    rf"regexp_extract_all({NORMALISED_LINE_SQL}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
)

LINE_POSITION_SQL = f"struct({', '.join(ROW_KEY)}, line_no)"

TALLY_COLUMNS = ("low_tallies", "high_tallies")
BITMAP_COLUMNS = ("low_bits", "high_bits")
PARTIAL_BITMAP_COLUMNS = tuple(
    f"{name}{index}" for index in range(2) for name in BITMAP_COLUMNS
)
SKETCH_COLUMNS = (
    "n_words",
    *BITMAP_COLUMNS,
    *PARTIAL_BITMAP_COLUMNS,
    *TALLY_COLUMNS,
    "n_meetings",
)
HAMMING_DISTANCE_SQL = " + ".join(
    f"bit_count(a.{name} ^ b.{name})" for name in BITMAP_COLUMNS
)

# Words are ranked by corpus frequency, stored in a hash table with this many slots.
# The ranking does not affect which lines are linked; a good one just keeps the buckets smaller.
RANKING_SLOTS = 2**19

# Bigrams use the same number of slots. At most this top fraction of slots counts as frequent.
FREQUENT_SHARE = 1 / 16
MIN_FREQUENT_COUNT = 16

# From about this many words, a 128-bit bitmap starts to give false positives for unrelated lines.
MIN_WORDS_FOR_PARTIAL_BITMAPS = 96

# Bitmaps are less selective for long lines, so require one more shared bucket per this many words.
WORDS_PER_SHARED_BUCKET = 50

# Sentinel token that pads the start and end of each line.
LINE_END = 0

# The bucket memberships are larger than the text, so a large corpus is shuffled in several passes.
MAX_PASSES = 8
MIN_LINES_PER_PASS = 150_000

# A probe line is replicated to every slice of its bucket, so the slice count is capped at this
# value or the number of cores, whichever is greater.
MAX_SLICES = 16

# Lines up to this length with many likely duplicates include their words in the hot-bucket join.
MAX_CARRIED_WORDS = 128

# Without this, a step's shuffle files stay on disk until a garbage collection happens to free them.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Line matching settings. Two lines are linked if and only if they reach ``min_similarity``."""

    min_similarity: float = 0.8
    """Minimum value of 1 - word edit distance / word count of the longer line."""

    lines_per_slice: int = 512
    """Larger buckets are split into slices of about this size. Does not affect the result."""


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed``.

    The first occurrence by ``doc_id`` and line number is kept. Null ids sort last. Rows that share
    an id are ordered by text hash, and count as one document if the hash also matches. Lines with
    no letter or digit are always kept. A null text stays null and has no lines.
    """
    return unwrap_rows(
        _remove_duplicate_lines(docs, matching),
        text="kept_text",
        n_lines=f"IF(text = '', 0L, size({LINES_SQL}))",
        n_removed="coalesce(array_size(removed), 0L)",
    )


def strip_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Like ``drop_repeated_lines``, but omit the counts and drop rows that become blank."""
    remaining = _remove_duplicate_lines(docs, matching).filter(
        f"removed IS NULL OR kept_text RLIKE r'{WORD_PATTERN}'"
    )
    return unwrap_rows(remaining, text="kept_text")


def repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``ROW_KEY`` and 0-based ``line_no`` of all but the first occurrence in each group."""
    with (
        defaults_applied(docs.sparkSession, SHUFFLE_CLEANUP_CONF),
        WorkingTable("spare-lines") as duplicate_table,
    ):
        # The intermediate tables are larger than the text, so drop them before rewriting it.
        with (
            temporary_scratch(),
            WorkingTable("distinct-lines") as line_table,
            WorkingTable("line-places") as position_table,
        ):
            # The table of words is the largest, so drop it before shuffling any buckets.
            with temporary_scratch():
                occurrences, n_lines = materialize_and_count(
                    _extract_line_occurrences(docs), "lines"
                )
                lines = line_table.replace(
                    _sketch_distinct_lines(occurrences, n_lines, matching)
                )
                positions = position_table.replace(occurrences.drop("words"))
            n_passes = min(max(n_lines // MIN_LINES_PER_PASS, 1), MAX_PASSES)
            groups = _cluster_lines(lines, docs, n_passes, matching)
            duplicates = duplicate_table.replace(
                _find_duplicate_occurrences(positions, lines, groups, n_lines)
            )
        return materialize(duplicates, "spare-lines")


def _sketch_distinct_lines(
    occurrences: DataFrame, n_lines: int, matching: LineMatchConfig
) -> DataFrame:
    # Each task shuffles a count for most hash slots regardless of its input size, so use few tasks.
    n_tasks = estimate_task_count(
        occurrences.sparkSession, n_lines, *NARROW_ROWS_PER_TASK
    )
    lines = _get_distinct_lines(occurrences)
    levels = _word_frequency_levels(
        occurrences.coalesce(n_tasks)
    ), _bigram_frequency_levels(lines.coalesce(n_tasks))
    return _compute_sketches(lines, *levels, matching)


def _find_duplicate_occurrences(
    occurrences: DataFrame, lines: DataFrame, groups: Lookup, n_lines: int
) -> DataFrame:
    group_lookup = Lookup(
        groups.table.toDF("line_key", "group"), ("line_key",), groups.is_small
    )
    repeated = group_lookup.attach_sparse(lines, skewed=False).filter(
        "recurs OR group IS NOT NULL"
    )
    repeated = repeated.selectExpr(
        "line_key", "coalesce(group, line_key) AS group", "first"
    )
    repeated = materialize_narrow(repeated, "repeated-lines", n_lines)
    first_positions = aggregate(repeated, ["group"], first="min(first)").select(
        "first.*"
    )

    repeated_lookup = Lookup.stored(repeated.select("line_key"), "line_key")
    repeated_occurrences = repeated_lookup.attach_sparse(occurrences, "semi")
    duplicates = Lookup.computed(first_positions, *ROW_KEY, "line_no").attach(
        repeated_occurrences, "anti", skewed=False
    )
    return duplicates.select(*ROW_KEY, "line_no").distinct()


def _remove_duplicate_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    duplicates = aggregate(
        repeated_lines(docs, matching), ROW_KEY, removed="collect_list(line_no)"
    )
    joined = Lookup.computed(duplicates, *ROW_KEY).attach_sparse(
        wrap_with_row_key(docs), skewed=False
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), no -> lines[no])"
    deduplicated_text = sql_let(
        "lines", LINES_SQL, rf"array_join({remaining_lines}, '\n')"
    )
    return with_columns(
        joined, kept_text=f"IF(removed IS NULL, row.text, {deduplicated_text})"
    )


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return the position, hashed ``words`` and ``line_key`` hash of each line that has words."""
    return _hash_lines(_explode_lines(docs))


def _get_first_occurrences(
    keys: DataFrame, lines: DataFrame, docs: DataFrame
) -> DataFrame:
    """Like ``_extract_line_occurrences``, but only at the ``first`` position of the given keys."""
    key_lookup = Lookup.computed(keys.distinct(), "line_key")
    first_positions = key_lookup.attach_sparse(lines, "semi", skewed=False).select(
        "first.*"
    )
    position_lookup = Lookup.computed(first_positions, *ROW_KEY, "line_no")
    return _hash_lines(
        position_lookup.attach_sparse(_explode_lines(docs), "semi", skewed=False)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return wrap_with_row_key(docs).selectExpr(
        *ROW_KEY, f"posexplode({LINES_SQL}) AS (line_no, line)"
    )


def _hash_lines(lines: DataFrame) -> DataFrame:
    lines = with_columns_once(lines, words=WORDS_SQL).filter("size(words) > 0")
    word_hashes = f"transform(words, word -> int(xxhash64(word) & {2**31 - 1}))"
    return lines.selectExpr(
        *ROW_KEY, "line_no", "xxhash64(words) AS line_key", f"{word_hashes} AS words"
    )


def _get_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each line's ``first`` position and ``words``. Only repeated lines shuffle words."""
    counts = aggregate(occurrences, ["line_key"], recurs="count(*) > 1")
    repeated_lookup = Lookup.computed(
        counts.filter("recurs").select("line_key"), "line_key"
    )
    singletons = repeated_lookup.attach_sparse(occurrences, "anti")
    singletons = singletons.selectExpr(
        "line_key", f"{LINE_POSITION_SQL} AS first", "false AS recurs", "words"
    )
    repeated = aggregate(
        repeated_lookup.attach_sparse(occurrences, "semi"),
        ["line_key"],
        first=f"min({LINE_POSITION_SQL})",
        recurs="true",
        words="any_value(words)",
    )
    return union_all([singletons, materialize(repeated, "recurring-lines")])


def _word_frequency_levels(occurrences: DataFrame) -> bytes:
    """Return the log-scaled word frequency (0 to 127) of each hash slot."""
    words = occurrences.selectExpr(f"explode(array_append(words, {LINE_END})) AS word")
    return _levels(words.selectExpr(f"word & {RANKING_SLOTS - 1} AS slot")).tobytes()


def _bigram_frequency_levels(lines: DataFrame) -> bytes:
    """Like ``_word_frequency_levels``, but for bigrams, with 0 for all but the frequent ones."""
    words = lines.selectExpr(
        "words", f"posexplode(array_append(words, {LINE_END})) AS (at, word)"
    )
    previous_word = F.expr(f"bigint(coalesce(get(words, at - 1), {LINE_END}))")
    slots = words.select(_bigram_slot(previous_word, F.col("word")).alias("slot"))
    levels = _levels(slots, MIN_FREQUENT_COUNT)
    levels[levels <= np.quantile(levels, 1 - FREQUENT_SHARE)] = 0
    return levels.tobytes()


def _bigram_slot(first: Column, second: Column) -> Column:
    """Hash a bigram to a slot. Only low bits are used, so words and their ranks hash the same."""
    return (first * 40_503 + second).bitwiseAND(RANKING_SLOTS - 1).cast("int")


def _levels(slots: DataFrame, min_count: int = 1) -> np.ndarray:
    counts = aggregate(slots, ["slot"], n="count(*)").filter(f"n >= {min_count}")
    levels = counts.selectExpr(
        "slot", "tinyint(least(4 * log2(2 * n), 127)) AS level"
    ).toArrow()
    levels_by_slot = np.zeros(RANKING_SLOTS, np.int8)
    levels_by_slot[levels["slot"].to_numpy()] = levels["level"].to_numpy()
    return levels_by_slot


def _compute_sketches(
    lines: DataFrame,
    word_levels: bytes,
    bigram_levels: bytes,
    matching: LineMatchConfig,
) -> DataFrame:
    """Replace the ``words`` of each line with its ``SKETCH_COLUMNS`` and ``buckets``.

    Each word toggles one bit of a 128-bit bitmap. Long lines also store separate bitmaps for two
    of three vocabulary partitions (``thirds``), giving 384 bits. Bitmaps are not selective for
    lines that repeat a few words, so those also get a 16-byte histogram of word counts. Similar
    lines share at least the smaller of their ``n_meetings`` buckets, because only n-grams removed
    by edits can rank before their first common n-grams.
    """

    def to_scalar_subquery(levels: bytes) -> Column:
        # A literal would add a megabyte of text to every description of the query plan.
        row = (np.frombuffer(levels, np.int8),)
        return create_literal_table(
            lines.sparkSession, [row], "levels ARRAY<TINYINT>"
        ).scalar()

    def rank_word(word: Column) -> Column:
        level = F.col("word_levels")[word.bitwiseAND(RANKING_SLOTS - 1)]
        return F.shiftleft(level.cast("long"), 32).bitwiseOR(word)

    def rank_bigram(a: Column, b: Column) -> Column:
        bigram_level = F.shiftleft(
            F.col("pair_levels")[_bigram_slot(a, b)].cast("long"), 40
        )
        levels = F.coalesce(bigram_level + a + b, F.lit(0)).bitwiseAND(-(2**32))
        return levels.bitwiseOR(F.hash(a, b).bitwiseAND(2**32 - 1))

    def build_bitmap(half: int, words: str = "words") -> str:
        toggled = f"IF(word & 64 = {64 * half}, bits ^ shiftleft(1L, word), bits)"
        return f"aggregate({words}, 0L, (bits, word) -> {toggled})"

    def build_partial_bitmap(partition: int) -> str:
        words = f"filter(words, word -> shiftright(word, 11) % 3 = {partition})"
        return sql_let(
            "part",
            words,
            f"array({build_bitmap(0, 'part')}, {build_bitmap(1, 'part')})",
        )

    def build_histogram(half: int) -> str:
        count = (
            f"size(filter(words, word -> shiftright(word, 7) & 15 = {8 * half} + slot))"
        )
        packed = f"shiftleft(bytes, 8) | least({count}, 255)"
        histogram = f"aggregate(sequence(0, 7), 0L, (bytes, slot) -> {packed})"
        return f"IF(2 * size(grams) <= size(words), {histogram}, NULL)"

    def rank_bigrams(word_ranks: Column) -> Column:
        left_ranks, right_ranks = (
            F.slice(word_ranks, start, F.size("words") + 1) for start in (1, 2)
        )
        return F.zip_with(left_ranks, right_ranks, rank_bigram)

    if _gram_size(matching) == 1:
        grams = F.transform("words", rank_word)
        max_edited_grams = (
            f"(size(words) - {_min_shared_words('size(words)', matching)})"
        )
    else:
        padded_words = F.expr(f"concat(array({LINE_END}), words, array({LINE_END}))")
        grams = F.transform(
            F.array(F.transform(padded_words, rank_word)), rank_bigrams
        )[0]
        # A longer line allows more edits, but those are insertions, which break only one bigram.
        max_edited_grams = (
            f"(2 * size(words) - {_min_shared_words('2 * size(words)', matching)})"
        )

    # Each table is used once, in the very next step, so Spark does not copy it into the rows.
    ranked = lines.withColumns(
        {
            "word_levels": to_scalar_subquery(word_levels),
            "pair_levels": to_scalar_subquery(bigram_levels),
        }
    )
    ranked = ranked.select(
        *lines.columns, F.sort_array(F.array_distinct(grams)).alias("grams")
    )
    min_shared_buckets = f"least(1 + size(words) DIV {WORDS_PER_SHARED_BUCKET}, size(grams) - {max_edited_grams})"
    partial_bitmaps = f"IF(size(words) < {MIN_WORDS_FOR_PARTIAL_BITMAPS}, NULL, {build_partial_bitmap(0)} || {build_partial_bitmap(1)})"
    ranked = with_columns(
        ranked,
        n_meetings=f"int(greatest({min_shared_buckets}, 1))",
        thirds=partial_bitmaps,
    )
    prefix = f"slice(grams, 1, {max_edited_grams} + n_meetings)"
    return ranked.selectExpr(
        *lines.drop("words").columns,
        "size(words) AS n_words",
        *(
            f"{build_bitmap(half)} AS {name}"
            for half, name in enumerate(BITMAP_COLUMNS)
        ),
        *(
            f"thirds[{index}] AS {name}"
            for index, name in enumerate(PARTIAL_BITMAP_COLUMNS)
        ),
        *(
            f"{build_histogram(half)} AS {name}"
            for half, name in enumerate(TALLY_COLUMNS)
        ),
        "n_meetings",
        f"transform({prefix}, rank -> int(shiftright(shiftleft(rank, 32), 32))) AS buckets",
    )


def _gram_size(matching: LineMatchConfig) -> int:
    """Return the n-gram size of bucket keys. Lines below 0.5 similarity may share no bigram."""
    return 2 if matching.min_similarity >= 0.5 else 1


def _min_shared_words(max_length: str, matching: LineMatchConfig) -> str:
    """Return SQL for the minimum number of words that two similar lines have in common."""
    threshold = Fraction(str(matching.min_similarity))
    if threshold.denominator > 2**31:
        return f"int(ceil({max_length} * {matching.min_similarity}BD))"
    # Integer arithmetic is much faster than decimal, and this runs for every pair in a bucket.
    scaled = f"{max_length} * {threshold.numerator}L + {threshold.denominator - 1}"
    return f"int(({scaled}) DIV {threshold.denominator})"


def _candidate_condition(matching: LineMatchConfig) -> str:
    """Return SQL that holds for similar lines ``a``, ``b`` in each of their first shared buckets."""
    max_length = "greatest(a.n_words, b.n_words)"
    gram_size = _gram_size(matching)
    min_shared = _min_shared_words(max_length, matching)
    # An edit removes ``gram_size`` n-grams from a line, or one fewer if it is an insertion.
    ranks = (
        f"{side}.rank + {gram_size - 1} * ({max_length} - {side}.n_words)"
        for side in "ab"
    )
    bitmap_diffs = []
    for name in BITMAP_COLUMNS:
        first, second = (f"a.{name}{index} ^ b.{name}{index}" for index in range(2))
        bitmap_diffs += [first, second, f"a.{name} ^ b.{name} ^ {first} ^ {second}"]
    partial_bitmap_distance = " + ".join(f"bit_count({diff})" for diff in bitmap_diffs)
    histogram_distance = " + ".join(
        f"abs((shiftright(a.{name}, {shift}) & 255) - (shiftright(b.{name}, {shift}) & 255))"
        for name in TALLY_COLUMNS
        for shift in range(0, 64, 8)
    )
    histogram_missing = (
        f"({side}.{TALLY_COLUMNS[0]} | {side}.{TALLY_COLUMNS[1]}) = 0" for side in "ab"
    )
    max_unshared = f"a.n_words + b.n_words - 2 * {min_shared}"
    return f"""{HAMMING_DISTANCE_SQL} <= {max_unshared}
        AND least(a.n_words, b.n_words) >= {min_shared}
        AND greatest({", ".join(ranks)})
            < {gram_size} * ({max_length} - {min_shared}) + least(a.n_meetings, b.n_meetings)
        AND (least(a.n_words, b.n_words) < {MIN_WORDS_FOR_PARTIAL_BITMAPS}
            OR {partial_bitmap_distance} <= {max_unshared})
        AND ({" OR ".join(histogram_missing)} OR {histogram_distance} <= {max_unshared})"""


def _fill_sketch_nulls(members: DataFrame) -> DataFrame:
    """Fill sketch nulls with 0. Null checks make ``_candidate_condition`` too long to optimise."""
    return with_columns(
        members, **{name: f"coalesce({name}, 0)" for name in ("rank", *SKETCH_COLUMNS)}
    )


def _encode_as_symbols(occurrences: DataFrame) -> DataFrame:
    """Encode each distinct line as ``symbols``, a string with one character per word.

    Each word hash maps to one of about a million code points, so Spark's character-level
    ``levenshtein`` computes the word-level edit distance.
    """
    lines = aggregate(occurrences, ["line_key"], words="any_value(words)")
    code_points = (
        "transform(words, word -> lpad(hex(65536 + (word & 1048575)), 8, '0'))"
    )
    symbols = f"decode(unhex(array_join({code_points}, '')), 'UTF-32') AS symbols"
    return lines.selectExpr("line_key", symbols)


def _cluster_lines(
    lines: DataFrame, docs: DataFrame, n_passes: int, matching: LineMatchConfig
) -> Lookup:
    """Return the connected components of the line similarity graph."""
    members = lines.selectExpr(
        "line_key", *SKETCH_COLUMNS, "posexplode(buckets) AS (rank, bucket)"
    )
    max_slices = max(MAX_SLICES, lines.sparkSession.sparkContext.defaultParallelism)
    n_slices = f"least(ceil(count(*) / {matching.lines_per_slice}), {max_slices})"
    bucket_sizes = aggregate(members, ["bucket"], n_slices=n_slices)
    hot_buckets = Lookup.short(bucket_sizes.filter("n_slices > 1"), "bucket")
    hot_keys = [str(row.bucket) for row in hot_buckets.table.take(MAX_HOT_KEYS + 1)]

    def exclude_hot_buckets(df: DataFrame) -> DataFrame:
        """Drop rows in hot buckets. If there are few such buckets, use a filter to avoid a join."""
        if len(hot_keys) > MAX_HOT_KEYS:
            return hot_buckets.attach(df, "anti")
        return df.filter(f"bucket NOT IN ({', '.join(hot_keys)})") if hot_keys else df

    def find_candidates(pass_index: int) -> DataFrame:
        pass_members = exclude_hot_buckets(
            members.filter(f"pmod(bucket, {n_passes}) = {pass_index}")
        )
        pass_candidates = _meetings(
            pass_members, pass_members, "a.line_key < b.line_key", matching
        )
        return materialize(pass_candidates, "line-meetings")

    candidates = union_all(map(find_candidates, range(n_passes)))
    hot_members = with_columns(
        hot_buckets.attach(members, "inner"), slice="pmod(line_key, n_slices)"
    )
    hot_members = materialize(hot_members, "crowded-buckets")
    candidate_keys = candidates.selectExpr("explode(array(a, b)) AS line_key").union(
        hot_members.select("line_key")
    )
    occurrences = materialize(
        _get_first_occurrences(candidate_keys, lines, docs), "met-lines"
    )

    best_pairs = aggregate(candidates, ["b"], a="max_by(a, n_met)")
    best_pairs = union_all(
        [_find_nearest_neighbours(hot_members, matching), best_pairs]
    )
    best_pairs = materialize(best_pairs.distinct(), "line-pairs")
    candidate_symbols = _materialize_symbols(best_pairs, occurrences)
    components = connected_components(
        _verified(best_pairs, candidate_symbols, matching)
    )
    labelled_members = relabel(
        with_columns(hot_members, chain="line_key"), "chain", components
    )
    inline_symbols = _materialize_symbols(
        _filter_suspect_buckets(hot_members, candidate_symbols), occurrences
    )
    candidates = union_all(
        [
            candidates,
            _find_cross_chain_pairs(labelled_members, inline_symbols, matching),
        ]
    )
    pairs = aggregate(
        candidates, ["a", "b"], met_enough="sum(n_met) >= min(n_meetings)"
    )
    pairs = with_columns(pairs.filter("met_enough"), a_chain="a", b_chain="b")
    pairs = materialize(pairs.drop("met_enough"), "close-lines")
    pairs = relabel(relabel(pairs, "a_chain", components), "b_chain", components)
    unlinked_pairs = materialize(
        pairs.filter("a_chain != b_chain").select("a", "b"), "line-pairs"
    )
    return merge_components(
        components,
        _verified(
            unlinked_pairs, _materialize_symbols(unlinked_pairs, occurrences), matching
        ),
    )


def _find_nearest_neighbours(
    members: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Pair each line with its nearest predecessor in a slice and its nearest bucket representative.

    The representative is the member with the fewest rarer n-grams, typically the original among its
    near-duplicates. Pairs must satisfy ``_candidate_condition``, and each line gets at most two
    neighbours, regardless of how many buckets it is in.
    """
    members = _fill_sketch_nulls(members)
    line_struct = f"struct(line_key, rank, {', '.join(SKETCH_COLUMNS)})"
    window_spec = "PARTITION BY bucket, slice ORDER BY low_bits, high_bits, line_key"
    predecessor_pairs = members.selectExpr(
        f"{line_struct} AS a", f"lag({line_struct}) OVER ({window_spec}) AS b"
    )
    representatives = aggregate(
        members, ["bucket"], b=f"min_by({line_struct}, struct(rank, line_key))"
    )
    representatives = Lookup.short(representatives.select("bucket", "b.*"), "bucket")
    representatives = Lookup(
        representatives.table.selectExpr("bucket", f"{line_struct} AS b"),
        representatives.keys,
        representatives.is_small,
    )
    representative_pairs = representatives.attach(
        members.selectExpr("bucket", f"{line_struct} AS a"), "inner"
    )

    def select_nearest(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(
            f"a.line_key != b.line_key AND {_candidate_condition(matching)}"
        )
        pairs = pairs.selectExpr(
            "a.line_key AS a", "b.line_key AS b", f"{HAMMING_DISTANCE_SQL} AS n_flipped"
        )
        return aggregate(pairs, ["a"], b="min_by(b, n_flipped)")

    return union_all(map(select_nearest, (predecessor_pairs, representative_pairs)))


def _meetings(
    left: DataFrame,
    right: DataFrame,
    where: str,
    matching: LineMatchConfig,
    worth: str = "1",
    last: str = "true",
) -> DataFrame:
    """Return candidate pairs with their shared (``n_met``) and required (``n_meetings``) buckets.

    Each joined row counts as ``worth`` shared buckets. The ``where`` predicate is evaluated before
    the sketch comparison, and the more expensive ``last`` predicate after it.
    """
    left, right = map(_fill_sketch_nulls, (left, right))
    pairs = left.alias("a").join(
        right.alias("b").hint("merge"),
        F.expr(
            f"a.bucket = b.bucket AND {where} AND {_candidate_condition(matching)} AND {last}"
        ),
    )
    candidates = pairs.selectExpr(
        "least(a.line_key, b.line_key) AS a",
        "greatest(a.line_key, b.line_key) AS b",
        "least(a.n_meetings, b.n_meetings) AS n_meetings",
        f"{worth} AS worth",
    )
    return aggregate(
        candidates, ["a", "b"], n_met="sum(worth)", n_meetings="min(n_meetings)"
    )


def _filter_suspect_buckets(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the keys of short lines in buckets where at least half the members are ``candidates``.

    Such buckets are large because their lines are similar, rather than by chance.
    """
    flags = Lookup(
        candidates.selectExpr("line_key", "true AS suspect"), ("line_key",), False
    )
    flagged = flags.attach(members.select("line_key", "bucket"), skewed=False)
    buckets = aggregate(
        flagged, ["bucket"], alike="2 * count(suspect) >= count(*)"
    ).filter("alike")
    short_lines = members.filter(f"n_words <= {MAX_CARRIED_WORDS}")
    return (
        Lookup.short(buckets.select("bucket"), "bucket")
        .attach(short_lines, "semi")
        .select("line_key")
    )


def _find_cross_chain_pairs(
    members: DataFrame, inline_symbols: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return all candidate pairs that share a bucket but not a component (``chain``).

    At least one line of each pair is outside the bucket's largest component, so only those lines
    probe a hot bucket. Lines that share consecutive buckets are joined only in the first, which is
    therefore weighted by the number that can follow. Lines in ``inline_symbols`` are compared word
    by word in the join condition, so lines that only quote the same passage produce no pairs to
    store and shuffle.
    """
    component_sizes = aggregate(
        members.filter("n_slices > 1"), ["bucket", "chain"], n_lines="count(*)"
    )
    largest_components = Lookup.short(
        aggregate(component_sizes, ["bucket"], largest="max_by(chain, n_lines)"),
        "bucket",
    )
    members = with_columns(
        largest_components.attach(members), searches="chain IS DISTINCT FROM largest"
    )
    members = Lookup(inline_symbols, ("line_key",), is_small=False).attach(
        members, skewed=False
    )
    over_rank_desc = "OVER (PARTITION BY line_key ORDER BY rank DESC)"
    members = with_columns(
        members,
        previous=f"lead(bucket) {over_rank_desc}",
        n_onward=f"row_number() {over_rank_desc}",
    )
    members = materialize(members.drop("largest"), "chained-buckets")
    probes = with_columns(
        members.filter("searches"), slice="explode(sequence(0, n_slices - 1))"
    )
    is_similar = _similarity_condition("a.symbols", "b.symbols", matching)
    is_cross_component = "a.slice = b.slice AND (a.chain < b.chain OR NOT b.searches)"
    pre_filter = f"{is_cross_component} AND coalesce(a.previous != b.previous, true)"
    post_filter = f"(a.symbols IS NULL OR b.symbols IS NULL OR {is_similar})"
    return _meetings(
        probes,
        members,
        pre_filter,
        matching,
        "least(a.n_onward, b.n_onward)",
        post_filter,
    )


def _materialize_symbols(keys: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Materialize the ``symbols`` of the lines referenced by any column of ``keys``."""
    line_keys = keys.selectExpr("explode(array(*)) AS line_key").distinct()
    candidates = Lookup.computed(line_keys, "line_key").attach_sparse(
        occurrences, "semi"
    )
    return materialize(_encode_as_symbols(candidates), "suspect-lines")


def _verified(
    pairs: DataFrame, symbols: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Filter materialized pairs (``a``, ``b``) by word similarity, without broadcasting text."""
    n_pairs = pairs.count()
    for side in ("a", "b"):
        side_symbols = symbols.toDF(side, f"{side}_symbols")
        pairs = salted_join(pairs, side_symbols, [side], "inner", n_facts=n_pairs)
    return pairs.filter(
        _similarity_condition("a_symbols", "b_symbols", matching)
    ).select("a", "b")


def _similarity_condition(first: str, second: str, matching: LineMatchConfig) -> str:
    """Return SQL that checks whether two symbol strings are within the allowed edit distance."""
    max_length = f"greatest(length({first}), length({second}))"
    return f"levenshtein({first}, {second}, {max_length} - {_min_shared_words(max_length, matching)}) >= 0"
