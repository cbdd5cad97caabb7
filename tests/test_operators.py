"""Tests for the generic DataFrame operators against brute-force references and under data skew."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sha2, when

from studylake.functions.aggregates import count_rows
from studylake.operators import deltas, duplicates, joins, ordered, reshape, rules
from studylake.operators.asof import with_next_date
from tests.support import to_multiset, get_executed_plan, values


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where a third share one hot key and a tenth of the rest have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 10 != 1, (row_id % 5000).cast("string")
    )
    payload = sha2(row_id.cast("string"), 256)
    return spark.range(30_000, numPartitions=6).select(
        key.alias("key"), row_id, payload.alias("load")
    )


@pytest.fixture
def shuffled_joins(set_conf):
    """Disable auto-broadcast joins and lower the AQE thresholds so small inputs trigger skew handling."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def with_row_count_per_key(df):
    return joins.with_group_totals(df, ["key"], count_rows("rows"))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: duplicates.flag_duplicates(df, "key", "repeated"),
        lambda df: joins.flag_parent_exists(
            df, joins.distinct_keys(df, "key"), "key", "known"
        ).filter("known"),
        lambda df: with_row_count_per_key(df)
        .groupBy("key")
        .agg(F.max("load"), F.max("rows")),
        lambda df: with_row_count_per_key(
            duplicates.flag_duplicates(df, "key", "repeated")
        ),
    ],
    ids=[
        "grouped parent",
        "filter on the flag",
        "aggregate on the key",
        "second lookup on the key",
    ],
)
def test_hot_key_triggers_skew_join_optimization(skewed, shuffled_joins, operator):
    assert "skew=true" in get_executed_plan(operator(skewed))


def test_dedupe_drops_duplicates_before_shuffle(skewed):
    deduped_df = duplicates.dedupe_keep_first(skewed, ["key"], ["id"])
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(deduped_df),
    )
    assert to_multiset(deduped_df.select("key", "id")) == to_multiset(
        skewed.groupBy("key").agg(F.min("id"))
    )


def test_lookup_distinguishes_null_and_empty_keys(spark):
    child_df = spark.createDataFrame([("a",), ("",), (None,), ("b",)], "key string")
    parent_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert values(
        joins.lookup(child_df, parent_df, "key", "inner"), "key", "value"
    ) == [("a", 1)]
    assert values(
        joins.lookup(child_df, parent_df, "key", "inner", match_nulls=True), "value"
    ) == [1, 2]
    assert values(joins.lookup(child_df, parent_df, "key", "left_anti"), "key") == [
        "",
        "b",
        None,
    ]


def test_repeated_null_keys_count_as_duplicates(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("a",), ("b",), (None,), (None,)], "key string"
    )
    assert values(
        duplicates.flag_duplicates(df, "key", "repeated").filter("NOT repeated"), "key"
    ) == ["b"]
    assert tuple(duplicates.count_duplicate_keys(df, "key").first()) == (6, 3, 3)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_across_partitions_match_single_window(
    skewed, set_conf, group
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    order_by = [desc("load")]
    sparse_id = when(col("id") % 4001 == 0, col("id"))
    window = Window.partitionBy(*group).orderBy(*order_by)
    non_null_position = when(sparse_id.isNotNull(), col("place"))
    actual_df = ordered.with_running_aggregates(
        skewed,
        group,
        order_by,
        {
            "place": ordered.running_count(),
            "total": ordered.running_sum(sparse_id),
            "peak": ordered.running_max(sparse_id),
        },
        {"last_marked": ordered.running_max(non_null_position)},
    )
    expected_df = skewed.withColumns(
        {
            "place": row_number().over(window),
            "total": F.sum(sparse_id).over(window),
            "peak": F.max(sparse_id).over(window),
        }
    )
    assert to_multiset(actual_df) == to_multiset(
        expected_df.withColumn("last_marked", F.max(non_null_position).over(window))
    )


def test_first_n_rows_avoids_global_sort(skewed):
    top_df = ordered.first_n_rows(skewed, 3, [desc("id")], "place")
    assert values(top_df, "place", "id") == [(1, 29_999), (2, 29_998), (3, 29_997)]
    assert "Exchange" not in get_executed_plan(top_df)


def test_with_next_date_matches_brute_force_search(spark):
    rng = random.Random(3)

    def generate_rows(count):
        days = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(60))]
        return [
            (rng.choice(["a", "a", "b", "c", None]), rng.choice(days))
            for _ in range(count)
        ]

    def find_next_date(key, day):
        candidates = [
            event_day
            for event_key, event_day in events
            if key and event_key == key and day and event_day
        ]
        return min(
            (event_day for event_day in candidates if event_day >= day), default=None
        )

    records = generate_rows(300)
    events = generate_rows(40)
    input_dfs = spark.createDataFrame(records, ["key", "day"]), spark.createDataFrame(
        events, ["key", "at"]
    )
    actual_df = with_next_date(
        *input_dfs, key="key", day="day", event_day="at", name="next"
    )
    assert to_multiset(actual_df) == to_multiset(
        (key, day, find_next_date(key, day)) for key, day in records
    )


def test_subtotals_are_distinguishable_from_null_groups(spark):
    df = spark.createDataFrame([("x", None), ("x", "y")], "a string, b string")
    totals_df = reshape.subtotals(
        df,
        {"both": ["a", "b"], "first": ["a"], "all": []},
        "grain",
        [count_rows("rows")],
    )
    expected = [
        ("both", "x", None, 1),
        ("both", "x", "y", 1),
        ("first", "x", None, 2),
        ("all", None, None, 2),
    ]
    assert to_multiset(totals_df) == to_multiset(expected)


def test_no_rows_are_lost_when_rule_evaluates_to_null(spark):
    df = spark.createDataFrame(
        [(1, True), (-2, False), (-3, None), (None, True)], "value int, flag boolean"
    )
    checks = [
        rules.Rule("negative", col("value") < 0),
        rules.Rule("even", col("value") % 2 == 0),
    ]
    assert values(rules.keep_valid_rows(df, checks), "value") == [1, None]
    assert to_multiset(
        rules.stringify_record(rules.tag_quarantine(df, "numbers", checks))
    ) == to_multiset(
        [
            ("numbers", "negative", "-2", "False"),
            ("numbers", "even", "-2", "False"),
            ("numbers", "negative", "-3", None),
        ]
    )


def test_apply_change_skips_keys_with_zero_net_change(spark):
    stored_df = spark.createDataFrame(
        [("a", 5), ("b", 5), (None, 5)], "key string, total long"
    )
    delta_rows = [("a", 2, 1), ("a", 2, -1), ("b", 1, -1), ("c", 4, 1), (None, 1, 1)]
    change_df = deltas.compute_net_change(
        spark.createDataFrame(delta_rows, ["key", "total", deltas.SIGN_COLUMN]),
        ["key"],
        ["total"],
    )
    assert values(
        deltas.apply_change(stored_df, change_df, ["key"], True), "key", "total"
    ) == [("b", 4), ("c", 4), (None, 6)]
    assert values(
        deltas.apply_change(stored_df, change_df, ["key"], False), "key", "total"
    ) == [("b", 4)]


def test_find_orphan_keys_uses_single_shuffle(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    child_df, parent_df = (
        spark.range(1).select(explode(lit(keys)).alias("key"))
        for keys in (["a", "a", "b", "b", "A", "", None], ["a", "a", "c", None])
    )
    orphans_df = joins.find_orphan_keys(child_df, parent_df, "key")
    assert values(orphans_df, "key") == ["", "A", "b", None]
    assert get_executed_plan(orphans_df).count("Exchange") == 1
    assert values(
        joins.find_orphan_keys(child_df.dropna(), parent_df, "key"), "key"
    ) == ["", "A", "b"]
