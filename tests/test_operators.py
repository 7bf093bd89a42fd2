"""Test generic operators against brute-force results, with hot keys spanning many partitions."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array_sort, col, collect_list

from fieldwright.operators import (
    baskets,
    graphs,
    keyed,
    narrowing,
    ordered,
    spelling,
    windows,
)
from fieldwright.scratch import materialize
from tests.support.brute_force import (
    find_connected_components,
    edit_distance,
    traverse_chain,
)
from tests.support.compare import values
from tests.support.fixtures import configured
from tests.support.world import at, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def skewed(rng):
    """Return (key, id, value) tuples in which most rows share one hot key."""
    ids = rng.sample(range(999), 400)
    return [(rng.choice("aaaaaaabcd"), row_id, rng.randint(-20, 20)) for row_id in ids]


@pytest.fixture
def skewed_rows(spark, skewed):
    return create_df(spark, "key string, id bigint, value bigint", skewed)


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_and_last_row_per_key(skewed, skewed_rows):
    for select_fn, reference_fn in [
        (keyed.first_per_key, min),
        (keyed.last_per_key, max),
    ]:
        expected = [
            reference_fn(row for row in skewed if row[0] == key) for key in "abcd"
        ]
        assert (
            values(select_fn(skewed_rows, ["key"], "id"), "key", "id", "value")
            == expected
        )


def test_null_join_keys_never_match(spark):
    df = create_df(spark, "key string", [("a",), ("b",), (None,), ("",)])
    lookup_df = create_df(spark, "key string, found int", [("a", 1), (None, 2)])
    assert values(keyed.lookup(df, lookup_df, ["key"]), "found") == [
        None,
        None,
        None,
        1,
    ]
    assert values(keyed.anti_join(df, lookup_df.select("key")), "key") == [
        None,
        "",
        "b",
    ]


def test_aqe_skew_join_applies_to_lookups_between_aggregations(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 3 > 0, 0, id) AS key", "id")
    lookup_df = spark.range(60_000).groupBy(col("id").alias("key")).count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, small_partition_conf):
        joined_df = keyed.lookup(
            keyed.lookup(df, lookup_df, ["key"]), lookup_df.toDF("key", "more"), ["key"]
        )
        assert (
            get_executed_plan(
                joined_df.groupBy("key").sum("id", "count", "more")
            ).count("skew=true")
            == 2
        )


def test_small_key_set_is_pushed_down_without_shuffle(spark, skewed_rows):
    keys_df = create_df(
        spark, "key string", [("b",), ("b",), (None,), ("it's \\ ${a}",)]
    )
    with configured(spark, {narrowing.MAX_LISTED_SETTING: "2"}):
        pruned_df = narrowing.prune_by_keys(materialize(skewed_rows), keys_df)
    assert set(values(pruned_df, "key")) == {"b"}
    plan = get_executed_plan(pruned_df)
    assert "PushedFilters: [In(key" in plan and "Exchange" not in plan


def test_id_range_filter_is_pushed_down(spark, skewed, skewed_rows):
    ids = sorted(row_id for _, row_id, _ in skewed)[-5:]
    pruned_df = narrowing.prune_by_keys(
        materialize(skewed_rows), create_df(spark, "id bigint", zip(ids))
    )
    assert values(pruned_df, "id") == ids
    assert f"GreaterThanOrEqual(id,{ids[0]})" in get_executed_plan(pruned_df)


@pytest.mark.parametrize("count", [0, 99, 100, 101])
def test_in_list_and_join_key_filters_select_same_rows(
    spark, skewed, skewed_rows, count
):
    ids = sorted(row_id for _, row_id, _ in skewed[:count])
    with configured(spark, {narrowing.MAX_LISTED_SETTING: "100"}):
        filtered_df = narrowing.KeyFilter(create_df(spark, "id int", zip(ids))).select(
            skewed_rows
        )
    assert values(filtered_df, "id") == ids


def test_assigns_consecutive_ids_in_sort_order(skewed, skewed_rows):
    numbered_df = ordered.assign_ids(
        skewed_rows, ["key", "id"], "number", start_after=2**40
    )
    expected = [(2**40 + n, *row[:2]) for n, row in enumerate(sorted(skewed), start=1)]
    assert values(numbered_df, "number", "key", "id") == expected
    assert ordered.assign_ids(skewed_rows.limit(0), ["id"], "number").isEmpty()


def test_with_next_value_pairs_consecutive_values(skewed, skewed_rows):
    ids = sorted(row[1] for row in skewed)
    assert values(ordered.with_next_value(skewed_rows, "id", "to"), "id", "to") == list(
        zip(ids, ids[1:])
    )


def test_running_aggregates_span_range_partitions(skewed, skewed_rows):
    partitioned_df = ordered.partition_by_range(skewed_rows, ["key"], ["id"])
    assert len(set(values(partitioned_df.filter("key = 'a'"), "_range"))) > 3
    running_df = ordered.prefix_scan_ranges(
        partitioned_df, ["key"], ["id"], {"sum": "value"}, {"max": "value"}
    )
    expected = []
    for key, row_id, _ in skewed:
        preceding = [
            value for k, other_id, value in skewed if k == key and other_id < row_id
        ]
        expected.append((row_id, sum(preceding), max(preceding, default=None)))
    assert values(running_df, "id", "sum", "max") == sorted(expected)


def test_exact_quantiles_match_numpy(skewed, skewed_rows):
    probabilities = {
        f"p{percent}": Decimal(percent) / 100 for percent in (0, 50, 93, 100)
    }
    rows = ordered.exact_quantiles(
        skewed_rows, ["key"], "value", **probabilities
    ).collect()
    assert len(rows) == 4
    for row in rows:
        group_values = [value for key, _, value in skewed if key == row.key]
        expected = np.quantile(group_values, [float(p) for p in probabilities.values()])
        assert [float(row[name]) for name in probabilities] == pytest.approx(expected)


@pytest.mark.parametrize("disorder", [0, 40])
def test_trailing_window_counts(spark, rng, skewed, disorder):
    window_size = timedelta(minutes=10)
    events = [
        (key, at(row_id // 9 + rng.randint(0, disorder) * (key != "b")), row_id - 500)
        for key, row_id, _ in skewed
    ]
    events_df = create_df(spark, "key string, time timestamp_ntz, id bigint", events)
    expected = [
        (
            event_id,
            sum(
                k == key and n <= event_id and time - window_size <= t <= time
                for k, t, n in events
            ),
        )
        for key, time, event_id in events
    ]
    counts_df = windows.count_in_trailing_window(
        events_df, "key", "time", "id", window_size
    )
    assert values(counts_df, "id", "count") == sorted(expected)


def test_session_merge_gap_is_inclusive(spark):
    intervals = [
        ("a", 0, 200, 5),
        ("a", 40, 41, 1),
        ("a", 230, 230, 1),
        ("a", 260.1, 261, 2),
    ]
    rows = [
        (key, at(start), at(end), n)
        for key, start, end, n in intervals + [("b", 0, 0, 1)]
    ]
    sessions_df = windows.merge_sessions(
        create_df(
            spark, "key string, start timestamp_ntz, end timestamp_ntz, n bigint", rows
        ),
        *("key", "start", "end", "n"),
        gap=timedelta(minutes=30),
    )
    assert values(sessions_df, *sessions_df.columns) == [
        ("a", at(0), at(230), 7),
        *rows[3:],
    ]


def test_connected_components_of_chains_stars_and_self_loops(spark, rng):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1400)]
    random_edges = [
        (rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(160)
    ]
    edges = [
        edge for edge in chain + star + random_edges + chain[:5] if edge[0] != edge[1]
    ]
    components_df = graphs.connected_components(
        create_df(spark, "a bigint, b bigint", edges + [(-1, -1)])
    )
    grouped_df = components_df.groupBy("component").agg(
        array_sort(collect_list("node")).alias("nodes")
    )
    assert values(grouped_df, "nodes") == find_connected_components(edges)


def test_finds_chain_roots_at_any_depth(spark, rng):
    successors = {0: None} | {n: n - 1 for n in range(1, 300)}
    successors |= {n: rng.choice([None, *range(300, 360)]) for n in range(300, 360)}
    successors |= {400: 400, 401: 402, 402: 401, 403: 401}
    roots_df = graphs.find_chain_roots(
        create_df(spark, "node bigint, next bigint", successors.items())
    )
    paths = {node: traverse_chain(node, successors) for node in successors}
    expected = [(node, path[-1], len(path) - 1) for node, path in paths.items() if path]
    assert values(roots_df, "node", "root", "depth") == expected


def misspell(rng, name, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "a", "ñ", "🔧"])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.fixture
def names(rng):
    return [
        "".join(rng.choices("abñ🔧", k=size))
        for size in [*range(14), 19, 26, 27, 70] * 2
    ]


def test_single_edit_links_match_brute_force_components(spark, rng, names):
    distinct_names = sorted(
        {misspell(rng, name, edits) for name in names for edits in (0, 1, 1, 2, 3)}
    )
    links_df = spelling.find_single_edit_links(
        create_df(spark, "id bigint, name string", enumerate(distinct_names))
    )
    pairs = combinations(enumerate(distinct_names), 2)
    expected = [(i, j) for (i, a), (j, b) in pairs if edit_distance(a, b, limit=1) <= 1]
    assert find_connected_components(links_df.collect()) == find_connected_components(
        expected
    )


@pytest.mark.parametrize("split_every_pattern", [False, True])
def test_nearest_names_match_brute_force(
    spark, rng, names, monkeypatch, split_every_pattern
):
    if split_every_pattern:
        monkeypatch.setattr(spelling, "CROWDED_PATTERN", 0)
        monkeypatch.setattr(spelling, "KEYS_PER_PAIR", 10**9)
    queries = {
        misspell(rng, name, edits) for name in names for edits in (0, 1, 2, 2, 2, 3, 5)
    }
    nearest_df = spelling.find_nearest_names(
        create_df(spark, "name string", zip(queries)),
        create_df(spark, "id bigint, name string", enumerate(names)),
    )
    best_matches = {
        a: min((edit_distance(a, b, limit=2), n) for n, b in enumerate(names))
        for a in queries
    }
    expected = [(name, *match) for name, match in best_matches.items() if match[0] <= 2]
    assert values(nearest_df, "name", "distance", "id") == sorted(expected)


def test_names_with_shared_prefix_avoid_all_pairs_comparison(spark, rng, monkeypatch):
    suffixes = [f"{number:05}" for number in rng.sample(range(100_000), 800)]
    similar_names = [
        f"rodamiento rígido de bolas de acero inoxidable sellado {n}" for n in suffixes
    ]
    original_candidate_pairs = spelling._candidate_pairs
    candidate_dfs = []

    def spy_candidate_pairs(*args):
        candidate_dfs.append(materialize(original_candidate_pairs(*args)))
        return candidate_dfs[0]

    monkeypatch.setattr(spelling, "_candidate_pairs", spy_candidate_pairs)
    nearest_df = spelling.find_nearest_names(
        create_df(spark, "name string", zip(similar_names[400:])),
        create_df(spark, "id bigint, name string", enumerate(similar_names[:400])),
    )
    reference_suffixes = list(enumerate(suffixes[:400]))
    distances = [
        [(edit_distance(a, b, 2), n) for n, b in reference_suffixes]
        for a in suffixes[400:]
    ]
    expected = [
        (name, *min(row))
        for name, row in zip(similar_names[400:], distances)
        if min(row)[0] <= 2
    ]
    assert values(nearest_df, "name", "distance", "id") == sorted(expected)
    assert candidate_dfs[0].distinct().count() <= sum(
        d <= 2 for row in distances for d, _ in row
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_frequent_pairs_match_brute_force(spark, rng, min_baskets):
    item_lists = [rng.sample(range(30), rng.randint(1, 6)) for _ in range(150)]
    item_lists += [rng.sample(range(400), size) for size in (64, 65, 65, 100, 200, 300)]
    basket_items = [
        (basket, item) for basket, items in enumerate(item_lists) for item in items
    ]
    support = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    pairs_df = baskets.find_frequent_pairs(
        create_df(spark, "basket bigint, item bigint", basket_items), min_baskets
    )
    assert values(pairs_df, *pairs_df.columns) == sorted(expected)


def test_basket_with_all_items_is_counted_without_pair_explosion(spark):
    items_df = spark.range(200_000)
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, id div 2, id div 2 + 1000000)) AS basket", "id"
    )
    pairs_df = baskets.find_frequent_pairs(basket_items_df, 3)
    assert values(pairs_df.groupBy("together").count(), "together", "count") == [
        (3, 100_000)
    ]
