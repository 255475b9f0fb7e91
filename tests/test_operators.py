"""Tests for the operators against brute-force references, with low thresholds to exercise skewed-key handling."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstrata.analytics import network
from marketstrata.operators import (
    changes,
    graph,
    overlap,
    ranking,
    selection,
    sequences,
    skew,
)
from marketstrata.operators.joins import striped_join
from marketstrata.operators.regression import fit_two_predictor_ols
from marketstrata.operators.smoothing import with_exponential_averages
from marketstrata.session import create_local_df
from tests.support import assert_same_rows, exact_pagerank, least_squares


def test_deduplicate_by_precedence_ranks_nulls_lowest_and_keeps_null_key(spark):
    df = create_local_df(
        spark,
        [("a", 1, None), ("a", 1, -5), ("a", 0, 9), (None, None, 2)],
        "key STRING, x INT, y INT",
    )
    assert_same_rows(
        selection.deduplicate_by_precedence(df, ["key"], ["x", "y"]),
        [("a", 1, -5), (None, None, 2)],
    )


@pytest.mark.parametrize("keys, max_listed", [(0, 5), (3, 5), (3, 2)])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, keys, max_listed):
    assert_same_rows(
        selection.filter_by_keys(spark.range(10), spark.range(keys), max_listed),
        spark.range(keys),
    )


def test_number_rows_spans_partitions_and_survives_executor_loss(
    spark, settings, lose_executors
):
    names = random.Random(1).sample([f"T{i}" for i in range(3_000)], 3_000)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.number_rows(
        create_local_df(spark, [(name,) for name in names], "name STRING"), "name"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    lose_executors()
    assert_same_rows(
        numbered_df,
        [(name, row_number) for row_number, name in enumerate(sorted(names), start=1)],
    )


def test_rank_descending_with_ties_and_negative_values(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("ab"), rng.choice((0, 0, rng.randint(-40, 40)))) for _ in range(300)
    ]
    values = {group: [value for name, value in rows if name == group] for group in "ab"}
    expected = [
        (
            group,
            value,
            1 + sum(other > value for other in values[group]),
            len(values[group]),
            sum(values[group]),
        )
        for group, value in rows
    ]
    assert_same_rows(
        ranking.rank_descending(
            create_local_df(spark, rows, "g STRING, v INT"), ["g"], "v", 7
        ),
        expected,
    )


def test_consecutive_timestamps_are_paired_across_buckets(spark):
    timestamps = [-11, -1, 0, 3, 3, 9, 10, 55, 56]
    df = create_local_df(
        spark, [("a", ts) for ts in timestamps] + [("b", 4)], "key STRING, at BIGINT"
    )
    expected = [
        ("a", later, earlier) for earlier, later in pairwise(sorted(set(timestamps)))
    ]
    assert_same_rows(
        sequences.consecutive_timestamps(df, "key", "at", span=10), expected
    )


@pytest.mark.parametrize("crowded_above", [0, 100, 10_000])
def test_collapse_value_runs_is_independent_of_skew_threshold(spark, crowded_above):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaaaaabc"),
            rng.randint(-50, 300),
            rng.choice((1, 1, 1, 1, 2, None)),
        )
        for _ in range(400)
    ]
    expected = []
    for key in "abc":
        sorted_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1], row[2] or 0),
        )
        value_by_ts = {ts: value for _, ts, value in sorted_rows}
        runs = [
            (value, list(timestamps))
            for value, timestamps in groupby(value_by_ts, key=value_by_ts.get)
        ]
        run_ends = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for run_number, ((value, timestamps), end) in enumerate(
            zip(runs, run_ends), start=1
        ):
            expected.append(
                (key, run_number, value, len(timestamps), timestamps[0], end)
            )
    df = create_local_df(spark, rows, "key STRING, at BIGINT, value INT")
    assert_same_rows(
        sequences.collapse_value_runs(df, ["key"], "at", ["value"], 4, crowded_above),
        expected,
    )


@pytest.mark.parametrize("crowded_above", [0, 100, 10_000])
def test_distinct_counts_are_independent_of_skew_threshold(spark, crowded_above):
    rng = random.Random(8)
    rows = [
        (rng.choice((None, None, None, "a", "b")), rng.choice((None, *range(90))))
        for _ in range(300)
    ]
    values_by_key = {
        key: [value for name, value in rows if name == key] for key in (None, "a", "b")
    }
    df = create_local_df(spark, rows, "key STRING, value INT")
    counts_df = skew.distinct_counts(
        df, ["key"], {"values": F.col("value")}, crowded_above
    )
    assert_same_rows(
        counts_df,
        [
            (key, len(values), len(set(values) - {None}))
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("length, block", [(40, 3), (4_000, 256)])
def test_exponential_averages_follow_the_recurrence(spark, length, block):
    rng = random.Random(4)
    values = [rng.uniform(-5, 500) for _ in range(length)]
    series = [("a", *row) for row in enumerate(values)] + [("b", 0, 7.0)]
    df = create_local_df(spark, series, "key STRING, at INT, x DOUBLE")
    fast_ema, slow_ema = (
        accumulate(
            values, lambda acc, x, alpha=2 / (n + 1): alpha * x + (1 - alpha) * acc
        )
        for n in (7, 30)
    )
    expected = [
        ("a", *row) for row in zip(range(length), values, fast_ema, slow_ema)
    ] + [("b", 0, 7.0, 7.0, 7.0)]
    assert_same_rows(
        with_exponential_averages(df, "key", "at", "x", {"fast": 7, "slow": 30}, block),
        expected,
    )


def test_applying_changed_rows_reproduces_target_snapshot(spark):
    before_df = create_local_df(
        spark,
        [("same", None), ("gone", None), ("edit", 1), (None, 1)],
        "key STRING, value INT",
    )
    after_df = create_local_df(
        spark,
        [("same", None), ("new", None), ("edit", None), (None, 2)],
        "key STRING, value INT",
    )
    changes_df = changes.get_changed_rows(before_df, after_df, ["key"], ["value"])
    expected = [
        ("gone", "delete"),
        ("new", "insert"),
        ("edit", "update"),
        (None, "update"),
    ]
    assert_same_rows(changes_df.select("key", "change"), expected)
    assert_same_rows(changes.apply_changes(before_df, changes_df, ["key"]), after_df)


def test_striped_join_distributes_hot_key_across_partitions(spark):
    left_df = create_local_df(
        spark,
        [("hot", 200, n) for n in range(200)] + [("cold", 1, 0)],
        "key STRING, size INT, a INT",
    )
    right_df = create_local_df(
        spark,
        [("hot", 200, 1), ("hot", 200, 2), ("cold", 1, 3)],
        "key STRING, size INT, b INT",
    )
    joined_df = striped_join(left_df, right_df, "key", "size", stripe_rows=5)
    assert_same_rows(joined_df, left_df.join(right_df, ["key", "size"]))
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(rows_per_partition) >= min(3, spark.sparkContext.defaultParallelism)


@pytest.fixture(scope="module")
def groups():
    """Map members to groups, with three groups covering most members, many small groups and two isolated members."""
    rng = random.Random(5)
    groups_by_member = {
        f"m{member_id:02d}": {
            f"wide{group_id}" for group_id in range(3) if rng.random() < 0.7
        }
        | {f"small{rng.randrange(30)}" for _ in range(3)}
        for member_id in range(25)
    }
    return groups_by_member | {"alone": {"private"}, "nowhere": set()}


@pytest.fixture(scope="module")
def members(spark, groups):
    rows = [(member, group) for member in groups for group in (*groups[member], None)]
    return overlap.build_memberships(
        create_local_df(spark, rows * 2, "who STRING, what STRING"), "who", "what"
    )


@pytest.mark.parametrize("at_least, wide_above", [(1, 4), (2, 4), (3, 1), (3, 100)])
def test_overlaps_are_exact_for_any_group_size_threshold(
    members, groups, at_least, wide_above
):
    pairs = [
        (left, right, len(groups[left] & groups[right]))
        for left, right in combinations(sorted(groups), 2)
    ]
    assert_same_rows(
        overlap.find_overlaps(members, at_least, wide_above),
        [pair for pair in pairs if pair[2] >= at_least],
    )


def test_large_groups_are_not_expanded_into_all_pairs(spark):
    """All tickers share the same five URLs, except for one ticker that has only two of them."""
    tickers_df = spark.range(50_000).select(
        F.format_string("T%05d", "id").alias("ticker")
    )
    articles_df = tickers_df.withColumn("url", F.explode(F.lit(list("abcde")))).where(
        "ticker != 'T00007' OR url < 'c'"
    )
    pairing = overlap.build_pairing(
        overlap.build_memberships(articles_df, "ticker", "url")
    )
    assert pairing.direct.isEmpty() and pairing.kind_pairs.count() == 4
    assert overlap.get_connecting_edges(pairing, 3).count() == 49_999
    components_df = (
        network.coverage_components(articles_df)
        .groupBy("group_ticker", "group_size")
        .count()
    )
    assert_same_rows(components_df, [("T00000", 49_999, 49_999), ("T00007", 1, 1)])
    ranks_pdf = network.coverage_pagerank(articles_df).toPandas().set_index("ticker")
    assert len(ranks_pdf) == 50_000 and (ranks_pdf.neighbours == 49_999).all()
    assert 50_000 * ranks_pdf.score[["T00007", "T00008"]].to_numpy() == pytest.approx(
        [0.15 + 0.85 * 2 / 5, 1], rel=1e-3
    )


def test_pagerank(members, groups):
    assert dict(graph.pagerank(members).collect()) == pytest.approx(
        exact_pagerank(groups), rel=1e-3
    )


@pytest.mark.parametrize("wide_above", [4, 100])
def test_connecting_edges_yield_same_components_as_all_pairs(members, wide_above):
    connecting_df = overlap.get_connecting_edges(
        overlap.build_pairing(members, wide_above), 3
    )
    all_pairs_df = overlap.find_overlaps(members, 3)
    assert_same_rows(
        *(
            graph.find_component_roots(edges_df, "member", "partner")
            for edges_df in (connecting_df, all_pairs_df)
        )
    )


@pytest.mark.parametrize("wide_above", [4, 100])
def test_partner_counts(members, groups, wide_above):
    pairing = overlap.build_pairing(members, wide_above)
    expected = {
        member: sum(
            bool(groups[member] & groups[other]) for other in groups if other != member
        )
        for member in groups
    }
    assert dict(overlap.count_partners(pairing).collect()) == +Counter(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(100, 220), 120)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 99)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    roots_df = graph.find_component_roots(
        create_local_df(spark, edges, "a INT, b INT"), "a", "b"
    )
    expected = (
        [(node, 100) for node in range(101, 220)]
        + [(node, 50) for node in range(51, 100)]
        + [(2, 1), (3, 1)]
    )
    assert_same_rows(roots_df, expected)


def test_two_predictor_ols_matches_reference_least_squares(spark):
    data = np.random.default_rng(7).normal(size=(60, 3)) + [0, 100, -3]
    fit_df = fit_two_predictor_ols(
        create_local_df(spark, data.tolist(), "y DOUBLE, a DOUBLE, b DOUBLE"),
        "y",
        "a",
        "b",
    )
    assert_same_rows(fit_df, least_squares(data, ("intercept", "a", "b")))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 5.0, 4.0)],
        [(n * n, 0.1, n) for n in range(9)],
        [(n * n, n / 3, n / 7) for n in range(9)],
    ],
    ids=["empty", "too few", "constant", "collinear"],
)
def test_two_predictor_ols_returns_nulls_when_rank_deficient(spark, rows):
    fit_df = fit_two_predictor_ols(
        create_local_df(spark, rows, "y DOUBLE, a DOUBLE, b DOUBLE"), "y", "a", "b"
    )
    assert_same_rows(
        fit_df,
        [(term, None, None, len(rows), None) for term in ("intercept", "a", "b")],
    )
