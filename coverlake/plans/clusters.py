"""Clusters of client groups connected by shared clients, and the cover allocated to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.money import (
    sum_exact_values,
    to_double,
    to_exact,
    subtract_exact,
)
from coverlake.operators.allocation import CAP_EUR
from coverlake.operators.components import connected_components
from coverlake.operators.conform import CLIENT, GROUP_KEY
from coverlake.operators.joins import join_lookup
from coverlake.plans.book import Book
from coverlake.plans.cover import compute_client_cover
from coverlake.sources.scratch import materialize


def _count_clients_by_min_group(memberships: DataFrame) -> DataFrame:
    """Count each client only under its minimum group code, to avoid double counting in a cluster.

    Clients in several groups keep their client number and get a separate row. Rows with a null
    client are aggregated per group, so their group still appears but they add no ``clients``.
    """
    group = F.col("client_group")
    return (
        memberships.groupBy(CLIENT, F.when(F.col(CLIENT).isNull(), group))
        .agg(
            F.min(group).alias("home"), (F.min(group) < F.max(group)).alias("is_shared")
        )
        .groupBy(
            F.col("home").alias("client_group"),
            F.when(F.col("is_shared"), F.col(CLIENT)).alias("shared_client"),
        )
        .agg(F.count(CLIENT).alias("clients"))
        .withColumnRenamed("shared_client", CLIENT)
    )


def cluster_groups(positions: DataFrame) -> DataFrame:
    """Return one row per client group with its cluster: the groups connected by shared clients.

    Each client adds an edge from each of its groups to its minimum group, which connects them
    without generating all pairs. The placeholder client 0 and groups without a code add no edges.
    """
    group = F.col("client_group")
    client = F.col(CLIENT)
    memberships = positions.filter(group != "").select(
        group, F.when(client > 0, client).alias(CLIENT)
    )
    client_counts = materialize(_count_clients_by_min_group(memberships))
    shared_clients = materialize(
        client_counts.dropna(subset=[CLIENT]).select(CLIENT, group.alias("home"))
    )
    edges = join_lookup(memberships, shared_clients, [CLIENT]).select(
        group.alias("a"), F.col("home").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "client_group")

    labeled_groups = materialize(
        client_counts.unionByName(components, allowMissingColumns=True)
        .groupBy(group)
        .agg(F.max("component").alias("component"), F.sum("clients").alias("clients"))
    )
    clusters = materialize(
        labeled_groups.dropna(subset=["component"])
        .groupBy("component")
        .agg(
            F.min(group).alias("lowest_group"),
            F.count("*").alias("all_groups"),
            F.sum("clients").alias("all_clients"),
        )
    )
    # A group with no edges has a null component and forms a singleton cluster.
    return join_lookup(labeled_groups, clusters, ["component"]).select(
        group,
        F.coalesce("lowest_group", group).alias("cluster_id"),
        F.coalesce("all_groups", F.lit(1)).alias("group_count"),
        F.coalesce("all_clients", "clients").alias("client_count"),
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the groups that share clients. Such clients can be covered under several caps."""
    return cluster_groups(Book.from_folder(spark, data_dir).positions)


def linked_cluster_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-group clusters whose total secured amount exceeds a single cap."""
    linked_groups = linked_client_groups(spark, data_dir).filter(
        F.col("group_count") > 1
    )
    cover_by_group = compute_client_cover(Book.from_folder(spark, data_dir)).groupBy(
        *GROUP_KEY
    )
    secured_total = sum_exact_values("cover")
    return (
        linked_groups.join(
            cover_by_group.agg(secured_total.alias("cover")), list(GROUP_KEY)
        )
        .groupBy("cluster_id", "group_count", "client_count")
        .agg(
            to_double(secured_total).alias("secured_total"),
            to_double(subtract_exact(secured_total, to_exact(CAP_EUR))).alias(
                "beyond_one_cap"
            ),
        )
        .filter(F.col("beyond_one_cap") > 0)
    )
