"""Tests for the generic operators against brute-force results, on skewed data where one key has a third of the rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clinicmart.operators import joins, ordering, weighted
from clinicmart.operators.components import connected_components, build_edges_by_key
from clinicmart.operators.quantiles import (
    exact_quantiles,
    quantile_brackets,
    rank_bins,
    snap_to_brackets,
)
from clinicmart.operators.similarity import find_one_edit_pairs
from clinicmart.operators.skew import find_hot_keys
from clinicmart.operators.slicing import SLICE, slice_hot_groups
from clinicmart.runtime.literals import create_literal_table
from clinicmart.session import session_settings
from tests.support import (
    assert_same_rows,
    edit_distance,
    get_executed_plan,
    collect_tuples,
)

ROWS = 60_000

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share the key ``hot`` and one day, and a sixth have a null key."""
    row_id = col("id")
    return spark.range(ROWS).select(
        "id",
        when(row_id % 3 == 0, "hot")
        .when(row_id % 6 != 1, (row_id % 5003).cast("string"))
        .alias("key"),
        when(row_id % 3 == 0, 1).when(row_id % 7 != 0, row_id * 31 % 50).alias("day"),
        when(row_id % 1001 == 0, row_id % 13).alias("rare"),
        (row_id * 7919 % 1009).alias("value"),
    )


def largest_group_fraction(df, *columns):
    return max(size for *_, size in df.groupBy(*columns).count().collect()) / ROWS


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_measures_match_native_window_functions(skewed, keys):
    sliced = ordering.OrderedRows.of(skewed, keys, ["day", "id"]).add(
        number=ordering.row_number(),
        so_far=ordering.running_sum("rare"),
        total=ordering.group_sum("rare"),
        before=ordering.lag_columns("rare"),
        after=ordering.lead_columns("rare"),
        known=ordering.last_non_null(col("rare")),
    )
    window = Window.partitionBy(*keys).orderBy("day", "id")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum(coalesce("rare", lit(0))).over(window),
        F.sum("rare").over(Window.partitionBy(*keys)),
        lag(struct("rare")).over(window),
        lead(struct("rare")).over(window),
        last("rare", ignorenulls=True).over(window),
    )
    assert_same_rows(collect_tuples(sliced.rows()), collect_tuples(expected_df))


def test_lead_skips_slices_emptied_by_filter(skewed):
    predicate = col("place") % 4000 == 0
    sliced = (
        ordering.OrderedRows.of(skewed, ["key"], ["id"])
        .add(place=ordering.row_number())
        .where(predicate)
    )
    window = Window.partitionBy("key").orderBy("id")
    reference_df = skewed.withColumn("place", row_number().over(window)).where(
        predicate
    )
    assert_same_rows(
        collect_tuples(sliced.add(after=ordering.lead_columns("place")).rows()),
        collect_tuples(
            reference_df.withColumn("after", lead(struct("place")).over(window))
        ),
    )


def test_hot_groups_are_split_into_small_slices(skewed):
    assert (
        largest_group_fraction(
            slice_hot_groups(skewed, ["key"], ["day", "id"]).rows, "key", SLICE
        )
        < 0.07
    )


def test_identical_timestamps_are_split_across_slices(skewed):
    same_timestamp_df = skewed.withColumn(
        "time", lit("2023-03-12 02:30:00.000001").cast("timestamp_ntz")
    )
    assert (
        largest_group_fraction(
            slice_hot_groups(same_timestamp_df, [], ["time", "id"]).rows, SLICE
        )
        < 0.07
    )


def test_small_groups_are_not_sliced(skewed):
    assert slice_hot_groups(skewed, ["id"], ["day"]).is_cut is None


def test_global_row_number_avoids_window(skewed):
    numbered_df = ordering.add_global_row_number(
        skewed, [desc("value"), "id"], "number"
    )
    rows = numbered_df.collect()
    assert [row.number for row in rows] == list(range(1, ROWS + 1))
    assert rows == sorted(rows, key=lambda row: (-row.value, row.id))
    assert "Window" not in get_executed_plan(numbered_df)


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(skewed):
    key_counts = Counter(row.key for row in skewed.collect())
    joined_df = joins.join_lookup(
        skewed, skewed.groupBy("key").agg(count("*").alias("size")), ["key"], ["id"]
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == ROWS
    assert all(row.size == key_counts[row.key] for row in rows)
    assert max(Counter(row.task for row in rows).values()) < ROWS / 4


def test_lookup_join_matches_hot_keys_with_narrower_key_type(spark, skewed):
    days_df = spark.range(50).select(col("id").cast("int").alias("day"))
    assert (
        joins.join_lookup(skewed, days_df, ["day"], ["id"], "inner").count()
        == skewed.where("day IS NOT NULL").count()
    )


def test_only_small_tables_are_broadcast(spark):
    def get_join_plan(num_rows):
        return get_executed_plan(
            spark.range(10**9).join(
                joins.broadcast_if_small(spark.range(num_rows)), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(10**8)


def test_oversized_parameter_tables_raise_instead_of_truncating(spark):
    with pytest.raises(joins.TooManyRowsError, match="channels"):
        joins.cross_join_parameters(
            spark.range(1),
            spark.range(joins.MAX_PARAMETER_ROWS + 1).toDF("channel"),
            "channels",
        )
    with pytest.raises(joins.TooManyRowsError, match="at most 3"):
        joins.collect_parameters(spark.range(4), "things", limit=3)


def test_exact_quantiles_match_numpy(skewed):
    quantiles = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    groups = skewed.toPandas().fillna({"key": ""}).groupby("key")["id"]
    expected = [
        (key or None, len(ids), *np.quantile(ids, list(quantiles.values())).tolist())
        for key, ids in groups
    ]
    assert_same_rows(
        collect_tuples(exact_quantiles(skewed, ["key"], "id", quantiles)), expected
    )


def test_exact_quantiles_handle_negative_tiny_and_extreme_values(spark):
    values = [-1e300, -5.0, -1e-9, -0.0, 0.0, 1e-9, 1e-9, 7.0, 7.001, 1e18]
    quantiles = {f"p{step}": step / 20 for step in range(21)}
    df = create_literal_table(spark, ([value] for value in values), "value double")
    expected = (len(values), *np.quantile(values, list(quantiles.values())).tolist())
    assert_same_rows(
        collect_tuples(exact_quantiles(df, [], "value", quantiles)), [expected]
    )


def test_rank_bins_match_interpolated_rank_quartiles(spark):
    sizes = {f"of_{size}": size for size in (0, 1, 2, 3, 5, 6, 7, 10, 11, 19_999)}
    df = spark.range(20_000).withColumns(
        {name: when(col("id") < n, col("id") * 5 % 3) for name, n in sizes.items()}
    )
    scored_pdf = (
        df.withColumns(rank_bins(df, list(sizes), "id")).orderBy("id").toPandas()
    )
    for name, size in sizes.items():
        ranks = pd.Series(np.arange(size) * 5 % 3).rank(method="first")
        expected = (
            [3] * size
            if size < 2
            else (
                np.searchsorted(ranks.quantile([0.25, 0.5, 0.75]), ranks) + 1
            ).tolist()
        )
        assert scored_pdf[name].dropna().tolist() == expected


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = random.Random(1).sample(range(10_000), 5310)
    chain = nodes[:300]
    star = nodes[300:5300]
    cycle = nodes[5300:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots_df = connected_components(
        create_literal_table(spark, edges, "node int, neighbour int")
    )
    assert_same_rows(
        collect_tuples(roots_df),
        [
            (node, min(group))
            for group in (chain, star, cycle)
            for node in sorted(group)[1:]
        ],
    )


def test_shared_key_produces_star_edges_instead_of_all_pairs(spark):
    nodes_df = spark.range(5000).select(
        col("id").alias("node"), when(col("id") >= 1000, "shared").alias("key")
    )
    assert_same_rows(
        collect_tuples(build_edges_by_key(nodes_df)),
        [(node, 1000) for node in range(1001, 5000)],
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(2)
    rows = sorted(
        {
            (rng.randrange(2), "".join(rng.choices("aé\U0001f642", k=rng.randrange(7))))
            for _ in range(500)
        }
    )
    pairs_df = find_one_edit_pairs(
        create_literal_table(spark, rows, "desk int, name string"),
        ["desk"],
        "name",
        "other",
    )
    expected = [
        (desk, a, b)
        for (desk, a), (other_desk, b) in combinations(rows, 2)
        if desk == other_desk and edit_distance(a, b) == 1
    ]
    assert_same_rows(
        [(desk, *sorted(pair)) for desk, *pair in collect_tuples(pairs_df)], expected
    )


def test_uniform_keys_are_not_hot_at_high_partition_counts(spark):
    df = spark.range(4_000_000).withColumn(
        "key", when(col("id") % 101 == 0, -1).otherwise(col("id") % 20_000)
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        },
    ):
        hot_keys = find_hot_keys(df, ["key"], ["id"])
    splits = dict(
        collect_tuples(
            create_literal_table(spark, [(-1,), (7,)], "key bigint").select(
                "key", hot_keys.splits()
            )
        )
    )
    assert len(hot_keys.samples) == 1 and splits[7] == 1 and splits[-1] >= 128


def test_quartiles_of_sequential_ids_sort_few_candidates(spark):
    first_id = 5_600_000
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "top": 1.0}
    ids_df = spark.range(first_id, first_id + ROWS).select(
        lit("all").alias("key"), col("id").cast("double")
    )
    brackets = lit(
        ids_df.agg(quantile_brackets(col("id"), quantiles.values())).first()[0]
    )
    assert (
        ids_df.select(snap_to_brackets(col("id"), brackets, len(quantiles)))
        .distinct()
        .count()
        < 0.015 * ROWS
    )
    expected = np.quantile(
        np.arange(first_id, first_id + ROWS), list(quantiles.values())
    )
    assert collect_tuples(exact_quantiles(ids_df, ["key"], "id", quantiles)) == [
        ("all", ROWS, *expected)
    ]


def test_weighted_sampling_matches_between_join_and_literal_strategies(
    spark, monkeypatch
):
    weights = [
        ("a", "none", 0.0),
        ("a", "x", 0.1),
        ("b", "unweighted", 0.0),
        ("a", "y", 0.25),
        ("a", "z", 1e-4),
    ]
    weights += [("c", f"item {i}", 1 / i) for i in range(1, 200)]
    schema = "weight_id bigint, segment string, item string, weight double"
    weights_df = create_literal_table(
        spark, [(weight_id, *entry) for weight_id, entry in enumerate(weights)], schema
    )
    segment = get(lit(["a", "b", "c", "unknown"]), (col("id") % 5).cast("int"))

    def collect_samples():
        sampled_df = weighted.draw_weighted(
            spark.range(ROWS), weights_df, "drawn", "id", 1, segment
        )
        return sorted(
            collect_tuples(
                weighted.assign_by_hash(
                    sampled_df, weights_df, "hashed", col("id").cast("string")
                )
            )
        )

    samples_from_literals = collect_samples()
    monkeypatch.setattr(weighted, "MAX_CONSTANT_ITEMS", 0)
    assert collect_samples() == samples_from_literals
