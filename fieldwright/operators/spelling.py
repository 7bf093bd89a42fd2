"""Exact edit-distance matching of names, using equi-joins on patterns as blocking keys.

The planner estimates the exploded patterns to be as small as the names they come from, so their
joins use a merge hint to prevent a broadcast.
"""

from __future__ import annotations

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from fieldwright.operators.keyed import semi_join, lookup
from fieldwright.scratch import materialize

MAX_EDITS = 2
# More segments mean more patterns per name, but fewer names per pattern.
_NUM_SEGMENTS = 10
# Patterns shared by more catalog names than this may be split further. Does not affect results.
CROWDED_PATTERN = 16
# The cost of comparing one pair of names, measured in wildcard keys.
KEYS_PER_PAIR = 8
_GAP_COLUMNS = ("gap_a", "gap_b")


def find_single_edit_links(names: DataFrame) -> DataFrame:
    """Return edges that connect all names at most one edit apart, given distinct (id, name) rows.

    Each pattern is the name with a wildcard replacing one character or inserted between two. Two
    names share a pattern if and only if they are one edit apart, so linking each name to its
    pattern's lowest id connects them all without enumerating pairs.
    """
    remainder_sql = (
        "concat(left(name, step div 2), substr(name, step div 2 + step % 2 + 1))"
    )
    patterns_df = (
        _repartition_across_cores(names.toDF("id", "name"))
        .selectExpr("id", "name", "explode(sequence(0, 2 * length(name))) AS step")
        .selectExpr("id", "step div 2 AS position", f"{remainder_sql} AS rest")
        # Hash each pattern to 128 bits so its shuffle size does not depend on the name's length.
        .selectExpr(
            "id", "xxhash64(position, rest) AS high", "xxhash64(rest, position) AS low"
        )
    )
    shared_patterns_df = (
        patterns_df.groupBy("high", "low")
        .agg(F.min("id").alias("lowest_id"), count("*").alias("names"))
        .filter("names > 1")
    )
    links_df = lookup(
        patterns_df, shared_patterns_df.hint("merge"), ["high", "low"], "inner"
    )
    return links_df.filter("id != lowest_id").select("lowest_id", "id")


def find_nearest_names(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the nearest catalog `id` and `distance` for each query `name` within two edits of one.

    Ties are broken by lowest id. Two edits affect at most two segments of a catalog name, so the
    query has the same text before, between and after those segments. Only names that match on all
    three parts are compared, and the number of patterns per name does not grow with its length.

    Names in a product family may differ only within the two segments. Such a skewed pattern is
    split by wildcards in those segments, so a query is compared only with names within two edits.
    """
    catalog = materialize(catalog.dropna().groupBy("name").agg(F.min("id").alias("id")))
    queries = queries.select("name").distinct()
    exact_matches_df = queries.join(catalog, "name").withColumn("distance", lit(0))

    # Shuffle a hash with each pattern instead of the name. A collision only adds a candidate.
    unmatched_df = queries.join(catalog, "name", "left_anti").withColumn(
        "digest", xxhash64("name")
    )
    probes = _build_two_gap_patterns(
        unmatched_df, "digest", growths=list(product((-1, 0, 1), repeat=2))
    )
    entries = _build_two_gap_patterns(catalog, "id", growths=[(0, 0)])
    pairs_df = _candidate_pairs(probes, entries).distinct()
    fuzzy_matches_df = (
        lookup(
            lookup(pairs_df, unmatched_df, ["digest"]),
            catalog.toDF("known_name", "id"),
            ["id"],
        )
        .withColumn("distance", levenshtein("name", "known_name", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("name")
        .agg(F.min(struct("distance", "id")).alias("best"))
    )
    return exact_matches_df.unionByName(fuzzy_matches_df.select("name", "best.*"))


def _repartition_across_cores(names: DataFrame) -> DataFrame:
    """Repartition across all cores, as partitions sized for names are too few for their patterns."""
    spark = names.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), "name"
    )


def _build_two_gap_patterns(
    names: DataFrame, key: str, growths: list[tuple[int, int]]
) -> DataFrame:
    """Build a `pattern` for each pair of omitted segments and each length change in `growths`.

    `gap_a` and `gap_b` hold the name's text in those segments. Adjacent segments form one gap,
    since they also cover two insertions or deletions in the same segment.
    """
    variants = ", ".join(
        f"struct({first}, {second}, {first_growth}, {first_growth + second_growth})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_growth, second_growth in growths
    )

    def start_sql(segment: str, offset: str) -> str:
        return f"(CAST(size * ({segment}) div {_NUM_SEGMENTS} AS INT) + {offset})"

    bounds = [
        start_sql("a", "0"),
        start_sql("a + 1", "shift"),
        start_sql("b", "shift"),
        start_sql("b + 1", "growth"),
    ]
    prefix, gap_a, middle, gap_b, suffix = (
        f"substr(name, {low} + 1, {high} - {low})"
        for low, high in pairwise([0, *bounds, "length"])
    )
    return (
        _repartition_across_cores(names)
        .withColumn("length", length("name"))
        .selectExpr("*", f"inline(array({variants})) AS (a, b, shift, growth)")
        .withColumn("size", col("length") - col("growth"))
        .filter(
            f"size >= 0 AND {bounds[0]} <= {bounds[1]} AND {bounds[2]} <= {bounds[3]}"
        )
        .selectExpr(
            key,
            f"xxhash64(size, a, b, {prefix}, {middle}, {suffix}) AS pattern",
            f"{gap_a} || if(b = a + 1, {gap_b}, '') AS gap_a",
            f"if(b = a + 1, '', {gap_b}) AS gap_b",
        )
    )


def _candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the (query digest, catalog id) pairs to compare, including each query's best match."""

    def join_on_pattern(query_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
        query_df = query_df.select("pattern", "digest")
        catalog_df = catalog_df.select("pattern", "id")
        return lookup(query_df, catalog_df.hint("merge"), ["pattern"], "inner").drop(
            "pattern"
        )

    counts_df = entries.groupBy("pattern").count()
    frequent_df = materialize(
        counts_df.filter(col("count") > CROWDED_PATTERN).select("pattern")
    )
    if frequent_df.isEmpty():
        return join_on_pattern(probes, entries)
    members = materialize(semi_join(probes.unionByName(entries, True), frequent_df))
    skewed_df = materialize(_find_skewed_patterns(members))
    keys_df = _build_wildcard_keys(lookup(members, skewed_df, ["pattern"], "inner"))
    # All names that share a key are equally distant, so only the lowest id can be the best match.
    min_ids_df = (
        keys_df.filter("id IS NOT NULL").groupBy("pattern").agg(F.min("id").alias("id"))
    )
    unskewed_df = lookup(entries, skewed_df.select("pattern"), ["pattern"], "left_anti")
    return join_on_pattern(probes, unskewed_df).union(
        join_on_pattern(keys_df.filter("digest IS NOT NULL"), min_ids_df)
    )


def _find_skewed_patterns(members: DataFrame) -> DataFrame:
    """Return the patterns for which comparing all pairs costs more than building wildcard keys.

    For each gap, `head` and `tail` are the lengths of the prefix and suffix common to all members.
    """

    def common_prefix_length(text_sql: str) -> str:
        low, high = f"min({text_sql})", f"max({text_sql})"
        mismatch_sql = (
            f"n -> n > length({low}) OR substr({low}, n, 1) != substr({high}, n, 1)"
        )
        return f"filter(sequence(1, length({low}) + 1), {mismatch_sql})[0] - 1"

    affix_exprs, core_lengths = [], []
    for gap in _GAP_COLUMNS:
        head = common_prefix_length(gap)
        tail = f"least({common_prefix_length(f'reverse({gap})')}, min(length({gap})) - ({head}))"
        affix_exprs += [f"{head} AS {gap}_head", f"{tail} AS {gap}_tail"]
        core_lengths.append(f"max(length({gap})) - ({head}) - {tail}")
    key_count_sql = f"2 * pow({' + '.join(core_lengths)} + 1, 2) * count(*)"
    should_split_sql = f"double(count(digest)) * count(id) * {KEYS_PER_PAIR} > {key_count_sql} AS is_worth"
    stats_df = members.groupBy("pattern").agg(
        *map(expr, [should_split_sql, *affix_exprs])
    )
    return stats_df.filter("is_worth").drop("is_worth")


def _build_wildcard_keys(members: DataFrame) -> DataFrame:
    """Build a finer `pattern` for each placement of one or two wildcards where the gaps vary.

    As in `find_single_edit_links`, an odd step replaces a character and an even step inserts
    between two. Step -2 means no wildcard, and the character at `seam` separates the two gaps.
    """
    core_a, core_b = (
        f"substr({gap}, {gap}_head + 1, length({gap}) - {gap}_head - {gap}_tail)"
        for gap in _GAP_COLUMNS
    )

    def remove_at_step(text_sql: str, step: str) -> str:
        return f"concat(left({text_sql}, {step} div 2), substr({text_sql}, {step} div 2 + {step} % 2 + 1))"

    positions_sql = "first div 2, second div 2 - first % 2"
    separator_sql = "seam - if(first < 2 * seam, first % 2, 0) - if(second < 2 * seam, second % 2, 0)"
    remainder_sql = remove_at_step(remove_at_step("name", "second"), "first")
    core_exprs = (f"{core_a} || ' ' || {core_b} AS name", f"length({core_a}) AS seam")
    cores_df = members.selectExpr("pattern", "digest", "id", *core_exprs)
    second_steps_sql = "sequence(greatest(first + first % 2, 0), 2 * length(name))"
    return (
        _repartition_across_cores(cores_df)
        .selectExpr(
            "*", "explode(array_prepend(sequence(0, 2 * length(name)), -2)) AS first"
        )
        .selectExpr("*", f"explode({second_steps_sql}) AS second")
        .filter("2 * seam + 1 NOT IN (first, second)")
        .selectExpr(
            "digest",
            "id",
            f"xxhash64(pattern, {positions_sql}, {separator_sql}, {remainder_sql}) AS pattern",
        )
    )
