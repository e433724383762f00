"""Test the skew-resistant operators against plain Python reference results."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import at, column, make_event, make_df, make_df_with_event_time
from tests.compare import assert_rows_equal, brute_force_components
from yieldlab.operators.bloom import BloomTable
from yieldlab.operators.components import connected_components
from yieldlab.operators.joins import join_null_safe, prefilter_by_keys, except_distinct
from yieldlab.operators.lookups import Lookup
from yieldlab.operators.ordered import exact_quantiles, running_totals, value_counts
from yieldlab.operators.sequences import find_failure_runs
from yieldlab.session import temporary_settings
from yieldlab.sources.files import Location

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_null_keys_match_each_other(spark):
    left = make_df(spark, [{"k": key} for key in (None, "", "a", "a")], "k string")
    right = make_df(spark, [{"k": None}, {"k": "b"}], "k string")
    assert column(join_null_safe(left, right, ["k"]), "k") == [None]
    assert column(prefilter_by_keys(left, right, ["k"]), "k") == [None]
    assert column(except_distinct(left, right), "k") == ["", "a"]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_distributes_hot_keys_and_matches_plain_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id div 4 END AS k"
    facts_df = spark.range(100_000, numPartitions=13).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 25_000, 2).selectExpr("int(id) AS k", "-id AS found")
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        joined_df = Lookup(lookup_df, is_small=False).join_to(facts_df, ["k"], how)
        actual = (
            joined_df.withColumn("task", spark_partition_id()).toArrow().sort_by("id")
        )
    expected = facts_df.join(lookup_df, "k", how).toArrow().sort_by("id")
    assert actual.drop_columns("task").to_pydict() == expected.to_pydict()
    assert np.bincount(actual["task"]).max() < len(actual) / 4


@pytest.mark.parametrize("hot_keys", [1, 600])
@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_distributed_from_single_partition_of_duplicate_rows(
    spark, hot_keys
):
    facts_df = spark.range(120_000, numPartitions=1).selectExpr(f"id % {hot_keys} AS k")
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        joined_df = Lookup(spark.range(600).toDF("k"), is_small=False).join_to(
            facts_df, ["k"]
        )
        assignments = (
            joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
    assert len(assignments) == 120_000
    assert assignments.value_counts().max() < len(assignments) / hot_keys * 0.6
    assert assignments.task.value_counts().max() < len(assignments) / 13 * 4


def test_running_totals_continue_across_partitions(spark):
    sizes = {"hot": 500, None: 3, "single": 1}
    rows = [{"k": key, "n": n} for key, size in sizes.items() for n in range(size)]
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        actual = running_totals(
            make_df(spark, rows, "k string, n long"), ["k"], "n", ["n"]
        ).collect()
    expected = [
        (key, n, running_total, sum(range(size)))
        for key, size in sizes.items()
        for n, running_total in enumerate(accumulate(range(size)))
    ]
    assert_rows_equal(actual, expected)


def test_quantiles_are_exact_across_partitions(spark):
    rng = random.Random(1)
    groups = {
        "hot": [round(rng.gauss(0, 50), 1) for _ in range(4000)],
        "wild": [*(1 + rng.random() * 1e-9 for _ in range(99)), 1e300],
        "ties": [1.0] * 50 + [2.0] * 50,
        None: [3.0],
    }
    rows = [
        {"k": key, "x": value} for key, values in groups.items() for value in values
    ]
    fractions = {f"q{index}": index / 8 for index in range(9)}
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        counts_df = value_counts(
            make_df(spark, rows, "k string, x double"), ["k"], col("x")
        )
        actual = exact_quantiles(counts_df, ["k"], fractions).collect()
    expected = [
        (key, len(values), *np.quantile(values, list(fractions.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("pass_share", [0.02, 0.5])
def test_failure_runs_continue_across_hours(spark, pass_share):
    rng = random.Random(2)
    rows = [
        make_event(
            chip_id=f"K1-{rng.choice((1, 1, 1, 2, 3))}",
            timestamp=at(minutes=5 * rng.randrange(400)),
            passed=rng.random() < pass_share,
        )
        for _ in range(900)
    ]
    attempts = defaultdict(dict)
    for row in rows:
        series, time = attempts[row["chip_id"]], datetime.fromisoformat(
            row["timestamp"]
        )
        series[time] = series.get(time, True) and row["passed"]
    expected = []
    for chip_id, series in attempts.items():
        for passed, run in groupby(sorted(series), series.get):
            if not passed:
                run = list(run)
                next_pass_at = min(
                    (time for time in series if time > run[-1]), default=None
                )
                expected.append((chip_id, run[0], run[-1], len(run), next_pass_at))
    assert_rows_equal(
        find_failure_runs(make_df_with_event_time(spark, rows), ["chip_id"]).collect(),
        expected,
    )


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    edges = [(node, node + 1) for node in range(600)]
    edges += [(1000, node) for node in range(1001, 1300)]
    edges += [(2000, 2000), (2001, 2002), (2002, 2001)]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    ).repartition(8)
    components = defaultdict(set)
    for node, component in connected_components(edges_df).rows.collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force_components(edges))
    )


def test_bloom_table_is_compact_and_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr(
        "string(id) AS key", "id % 2 = 0 AS stored"
    )
    bloom = BloomTable(spark, str(tmp_path / "bloom"))
    bloom.build(keys_df.where("stored"), "key")
    hits_df = bloom.screen(keys_df, "key", "hit").where("hit")
    hit_counts = dict(hits_df.groupBy("stored").count().collect())
    assert hit_counts[True] == 100_000
    assert hit_counts.get(False, 0) < 500
    assert Location(spark, bloom.path).size() < 4 * 100_000


def test_empty_bloom_table_matches_no_keys(spark, tmp_path):
    keys_df = spark.range(3).selectExpr("string(id) AS key")
    bloom = BloomTable(spark, str(tmp_path / "bloom"))
    bloom.build(keys_df.limit(0), "key")
    assert column(bloom.screen(keys_df, "key", "hit"), "hit") == [False] * 3
