"""Tests that skew-aware operators match reference implementations and spread hot keys across tasks."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    count_distinct,
    desc,
    expr,
    row_number,
    spark_partition_id,
    xxhash64,
)

from slidetally import Tables, build_backlog
from slidetally.operators import ordering
from slidetally.operators.backlog import counted_backlog
from slidetally.operators.skew import lookup_join, explode_numbered_copies
from slidetally.plans import planning
from slidetally.sources.files import create_local_df
from tests.support import row_multiset, get_final_plan, rows, count_scanned_rows


def skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.6 else rng.choice("abcdefgijklmnop")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["'1'", "'unknown'", "NULL"])
def test_lookup_join_matches_plain_join_and_distributes_hot_key(
    spark, configure, hot, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    num_rows = 900_000
    key_expr = f"if(id % 3 = 0, {hot}, string(id % 1000)) AS key"
    facts_df = spark.range(0, num_rows, 1, 32).selectExpr("id", key_expr)
    lookup_df = spark.range(600).selectExpr("string(id) AS key", "id AS value")
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    checksum = [F.count("*"), bit_xor(xxhash64(*joined_df.columns))]
    assert rows(joined_df.agg(*checksum)) == rows(
        facts_df.join(lookup_df, "key", how).agg(*checksum)
    )
    assert (
        max(n for _, n in rows(joined_df.groupBy(spark_partition_id()).count()))
        < num_rows / 10
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    facts_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 999) AS key"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), "key", how)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(expr("sum(id * count)"))
    )


def test_non_skewed_backlog_rows_shuffle_once_after_join(spark, small, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, small)
    plan = get_final_plan(build_backlog(tables.catalog, tables.records))
    assert re.findall(r"Exchange (\w+)", plan[: plan.index("Join")]) == [
        "rangepartitioning"
    ]
    input_count = sum(
        tables.read(name).count()
        for name in ("asset_records", "imaging_level2", "entities")
    )
    assert (
        count_scanned_rows(spark, build_backlog(tables.catalog, tables.records).collect)
        == input_count
    )


def test_explode_numbered_copies_balances_rows_across_partitions(spark):
    counts = [("hot", 500_000), ("chunk", 4096), ("over", 4097), ("one", 1)]
    copies_df = explode_numbered_copies(
        create_local_df(spark, counts, "id string, copies long")
    )
    summary_df = copies_df.groupBy("id").agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert sorted(rows(summary_df)) == sorted((name, n, n, n) for name, n in counts)
    partition_sizes = [
        count for _, count in rows(copies_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_add_row_numbers_matches_window_row_number(spark, many_blocks, groups):
    rng = random.Random(3)
    values = [
        (rng.choice([skewed_key(rng)] * 9 + [None]), n)
        for n in rng.sample(range(9999), 900)
    ]
    df = create_local_df(spark, values, "key string, n int")
    window_row_number = row_number().over(
        Window.partitionBy(*groups).orderBy(desc("n"))
    )
    numbered_df = ordering.add_row_numbers(df, [desc("n")], "place", groups)
    assert row_multiset(numbered_df) == row_multiset(
        df.withColumn("place", window_row_number)
    )


def test_hot_key_is_split_into_balanced_blocks(spark, many_blocks):
    df = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )
    sizes = rows(
        ordering.assign_range_blocks(df, ["key"], ["id"])
        .groupBy(ordering.BLOCK)
        .count()
    )
    assert max(size for _, size in sizes) < 1.5 * 24_000 / 8


def test_block_size_stays_bounded_for_large_input(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    df = spark.range(1_200_000).selectExpr("'hot' AS key", "id", "id div 2 AS value")
    runs_df = ordering.collapse_runs(df, ["key"], "id", "value")
    is_correct = expr(
        "run_no = value + 1 AND length = 2 AND coalesce(next, 1200000) = first + 2"
    )
    partition_stats = rows(
        runs_df.groupBy(spark_partition_id()).agg(F.count("*"), bool_and(is_correct))
    )
    _, sizes, correct_flags = zip(*partition_stats)
    assert sum(sizes) == 600_000 and all(correct_flags)
    assert max(sizes) < 300_000


def test_run_spanning_multiple_blocks_collapses_to_one_row(spark, many_blocks):
    df = spark.range(4000).selectExpr(
        "'hot' AS key", "id", "id BETWEEN 10 AND 2999 AS value"
    )
    assert sorted(rows(ordering.collapse_runs(df, ["key"], "id", "value"))) == [
        ("hot", 1, False, 0, 10, 10),
        ("hot", 2, True, 10, 3000, 2990),
        ("hot", 3, False, 3000, None, 1000),
    ]


@pytest.mark.parametrize("moments", [2, 300])
def test_asof_join_totals_matches_python_reference(spark, many_blocks, moments):
    rng = random.Random(4)
    probes = [(n, skewed_key(rng), rng.randrange(moments)) for n in range(400)]
    events = [
        (
            skewed_key(rng),
            rng.choice([None, *range(moments)]),
            *[rng.choice([None, n])] * 3,
        )
        for n in range(500)
    ]
    joined_df = ordering.asof_join_totals(
        create_local_df(spark, probes, "n int, key string, at int"),
        create_local_df(
            spark, events, "key string, at int, total int, least int, most int"
        ),
        ["key"],
        "at",
        {"total": F.sum, "least": F.min, "most": F.max},
    )

    def compute_expected(key: str, cutoff: int) -> tuple:
        prior_events = [
            event for event in events if event[0] == key and event[1] in range(cutoff)
        ]
        values = [event[2] for event in prior_events if event[2] is not None]
        return (sum(values), min(values), max(values)) if values else (None, None, None)

    assert row_multiset(joined_df) == Counter(
        (*probe, *compute_expected(*probe[1:])) for probe in probes
    )


@pytest.mark.parametrize("change_rate", [0.002, 0.5])
def test_collapse_runs_matches_itertools_groupby(spark, many_blocks, change_rate):
    rng = random.Random(5)
    values = [
        (skewed_key(rng), 7 * n, "ab"[rng.random() < change_rate]) for n in range(2000)
    ]
    expected = []
    for key, key_rows in groupby(sorted(values), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        for n, run in enumerate(runs):
            expected.append((key, n + 1, run[0][2], starts[n], starts[n + 1], len(run)))
    df = create_local_df(spark, values, "key string, position long, value string")
    assert row_multiset(
        ordering.collapse_runs(df, ["key"], "position", "value")
    ) == Counter(expected)


@pytest.mark.parametrize(
    "query, step",
    [
        (planning.oldest_backlog_per_center, "row_number(), 10, Partial"),
        (planning.stratified_trial_sample, "row_number(), 3, Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, query, step):
    assert step in get_final_plan(query(spark, small))
