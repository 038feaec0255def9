"""Check that skew handling redistributes hot keys without changing results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from offerlens.operators import joins, skew
from offerlens.operators.components import connected_components
from offerlens.plans import catalog
from tests.builders import make_df, collect_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 300,000 rows, a third of which have key 77."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 77, id DIV 500) AS id"
    )


def test_detects_hot_key(lopsided):
    assert list(skew.crowded_keys(lopsided, "id")) == [77]


def test_salt_bucket_count_scales_with_row_count(spark):
    counts_df = make_df(
        spark, [(1, 900_000), (2, 150_000), (3, 90_000), (4, 60_000)], "id long, n long"
    )
    assert skew.find_hot_keys_from_counts(counts_df, "id", "n") == {1: 16, 2: 2}


def test_salted_join_salts_hot_key_and_preserves_rows(spark, lopsided):
    lookup_df = spark.range(100).selectExpr("id", "1 AS hit")
    joined_df = skew.salted_join(lopsided, lookup_df, ["id"], "left")
    assert "salt" in joined_df._jdf.queryExecution().sparkPlan().toString()
    expected_matches = lopsided.filter("id < 100").count()
    assert collect_tuples(joined_df.selectExpr("count(*)", "sum(hit)")) == [
        (300_000, expected_matches)
    ]


@pytest.mark.parametrize("crowded_side", ["left", "right"])
def test_grid_join_splits_hot_key_on_either_side(spark, crowded_side):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sizes = {"left": 2, "right": 2, crowded_side: 200_000}
    input_dfs = (
        session.range(n).selectExpr(f"id AS {side}", "id < 0 AS k")
        for side, n in sizes.items()
    )
    joined_df = skew.grid_join(*input_dfs, ["k"], "left", "right")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 150_000


def test_grid_join_emits_each_pair_once_when_both_sides_are_skewed(spark, monkeypatch):
    monkeypatch.setattr(skew, "crowded_keys", every_other_key)
    left_df = spark.range(60).selectExpr("id AS a", "nullif(id % 6, 5) AS k")
    right_df = spark.range(50).selectExpr("id AS b", "nullif(id % 6, 5) AS k")
    joined_df = skew.grid_join(left_df, right_df, ["k"], "a", "b")
    assert sorted(joined_df.collect()) == sorted(left_df.join(right_df, "k").collect())


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, lopsided, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.lookup_join(lopsided, spark.range(100), ["id"], "left_anti")
    assert join in joined_df._jdf.queryExecution().sparkPlan().toString()
    assert joined_df.count() == lopsided.filter("id >= 100").count()


def test_connected_components_salts_edges_of_hub_with_highest_id(spark, monkeypatch):
    max_partition_sizes = []
    salted_join = skew.salted_join

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(
            max(row["count"] for row in partition_sizes_df.collect())
        )
        return joined_df

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    roots_df = connected_components(
        session.range(90_000).selectExpr("id", "1000000L AS hub")
    )
    assert collect_tuples(roots_df.groupBy("root").count()) == [(0, 90_000)]
    assert max(max_partition_sizes) < 45_000


def every_other_key(rows, key, *_):
    return dict.fromkeys(
        sorted({row[0] for row in rows.selectExpr(key).collect()})[::2], 4
    )
