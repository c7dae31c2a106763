"""Test assigning components to the rows of a table skewed by one large group of duplicates."""

from pyspark.sql.functions import col, spark_partition_id, when

from featureloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    node_aggregates,
    hash_to_node_id,
)
from featureloom.runtime import create_local_df


def test_large_duplicate_group_does_not_skew_partitions(spark):
    session = spark.newSession()
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    content = when(col("id") % 2 == 1, col("id").cast("string")).otherwise("copy")
    members_df = session.range(8000).withColumn("node", hash_to_node_id(content))
    nodes_df = members_df.groupBy("node").agg(*node_aggregates())
    components_df = assign_components(
        members_df, nodes_df, create_local_df(session, [], LINK_SUMMARY_SCHEMA)
    )
    actual = (
        components_df.withColumn("task", spark_partition_id())
        .toPandas()
        .sort_values("id")
    )

    assert actual["component_id"].tolist() == [
        row_id * (row_id % 2) for row_id in range(8000)
    ]
    assert actual["n_links"].tolist() == [3999, 0] * 4000
    assert actual["task"].value_counts().max() < 1.5 * 8000 / 16
