from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import get_final_plan, make_df, collect_sorted_rows
from wardflow.operators.keyed import earliest_per_key, latest_per_key, lookup_join


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key int, version int, value string",
        [(1, 1, "old"), (1, 2, None), (None, 3, "keyless")],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["version"])) == [
        (None, 3, "keyless"),
        (1, 2, None),
    ]
    earliest_df = earliest_per_key(df, ["key"], ["version"], expr("count(*) as n"))
    assert collect_sorted_rows(earliest_df) == [
        (None, 3, "keyless", 1),
        (1, 1, "old", 2),
    ]


def test_lookup_join_does_not_match_null_keys(spark):
    df = make_df(spark, "key int", [(1,), (None,)])
    lookup_df = make_df(spark, "key int, value int", [(1, 5), (None, 6)])
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        (1, 5),
    ]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), "key"
        )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) % 1000000000 as value"
    )
    summary_df = skewed_df.groupBy("key").agg(F.max("value").alias("top"))

    def uses_skew_join(joined_df) -> bool:
        return "skew=true" in get_final_plan(
            joined_df.groupBy("key")
            .agg(expr("sum(top - value) as gap"))
            .filter("gap > 0")
        )

    assert uses_skew_join(lookup_join(skewed_df, summary_df, "key"))
    assert not uses_skew_join(skewed_df.join(summary_df, "key", "left"))


def test_lookup_join_distributes_null_keys_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = spark.range(16_000).selectExpr("id", "if(id % 4 = 0, null, id) as key")
    joined_df = lookup_join(
        df, spark.range(16_000).selectExpr("id as key", "-id as value"), "key"
    )
    actual = collect_sorted_rows(
        joined_df.withColumn("task", spark_partition_id()), "id", "value", "task"
    )
    assert [row[:2] for row in actual] == [
        (row_id, -row_id if row_id % 4 else None) for row_id in range(16_000)
    ]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 1200
