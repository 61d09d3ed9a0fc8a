"""Find near-duplicate vectors with cross-polytope LSH and exact cosine verification.

Two optimizations avoid quadratic cost on large groups. Identical vectors are deduplicated into one
weighted node. The centroids of the largest buckets define *cores*, balls with a radius of half the
threshold angle: by the triangle inequality all members of a core are linked, so they only need to
be counted. Each core is a zone with its own buckets, probed only by non-members close enough to
have a neighbour in it. Any buckets that remain oversized are verified in tiles.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.arrays import Batches, expand_runs
from coverlake.llm.buckets import (
    ENTRY_SCHEMA,
    TILE_SIDE,
    Pairs,
    verify_in_buckets,
    with_component_min,
)
from coverlake.llm.cross_polytope import HashFamily, unit
from coverlake.operators.components import find_component_roots
from coverlake.operators.joins import join_null_safe, join_salted, materialize_lookup
from coverlake.sources.scratch import materialize

MIN_COSINE = 0.93

_MAX_CORES = 1024
_MIN_CORE_NODES = 32
_VECTORS_PER_BATCH = 1024
# Tolerance in radians; guards the core membership and proximity checks against rounding errors.
_MARGIN = 1e-6
_ZONE_SHIFT = 48


def find_near_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.995,
    probes: int = 6,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and ``embedding`` length and their cosine
    similarity is at least ``min_cosine`` in double precision. Pairs at the threshold are found with
    probability ``recall``; pairs below it are never linked. Each connected component is identified
    by its smallest ``vec_id`` (null only if all are null), and that row is kept. Duplicate rows are
    linked to each other. A row has no links if its label is null or its vector is null, empty, zero
    or contains a null or non-finite element. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and probes > 0):
        raise ValueError(
            "Give a cosine in (0, 1], a recall in (0, 1) and at least one probe."
        )
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    digest_parts = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    rows = embeddings.select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("group"),
        F.when(is_valid, F.struct(*digest_parts)).alias("digest"),
    )
    nodes = materialize(
        rows.dropna(subset="digest")
        .groupBy("digest", "group")
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    group_sizes = nodes.groupBy(
        "group", F.size("embedding").alias("dimensions")
    ).count()
    dimensions, max_group_size = group_sizes.agg(
        F.max("dimensions"), F.max("count")
    ).first()
    family = HashFamily.design(
        dimensions or 1, max_group_size or 1, min_cosine, recall, probes, seed
    )

    search = _Search(family, dimensions or 1, min_cosine).with_cores(nodes)
    entries = materialize(
        nodes.mapInArrow(search.entries, f"{ENTRY_SCHEMA}, table bigint, core bigint")
    )
    verified_links = verify_in_buckets(
        entries.drop("core"),
        search.verify,
        "a bigint, b bigint, n_links bigint",
        tile_side,
        details=nodes.drop("digest"),
    )
    links = materialize(verified_links.unionByName(_links_within_cores(entries, nodes)))

    link_counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("found")
    )
    n_links = F.col("weight") - 1 + F.nvl("found", F.lit(0))
    degrees = nodes.join(link_counts, "node", "left").select(
        "digest", "node", n_links.alias("n_links")
    )
    linked_nodes = materialize(degrees.filter(F.col("n_links") > 0))
    row_keys = rows.select("vec_id", "digest")
    row_degrees = materialize(
        join_salted(row_keys, linked_nodes, "digest", spread_by="vec_id")
    )
    singletons = row_degrees.filter(F.isnull("node")).withColumn(
        "smallest", F.col("vec_id")
    )
    clustered = with_component_min(row_degrees.dropna(subset="node"), links, "vec_id")
    return clustered.unionByName(singletons).select(
        "vec_id",
        F.nvl("n_links", F.lit(0)).alias("n_links"),
        F.col("smallest").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("smallest")).alias("kept"),
    )


def _links_within_cores(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    core_entries = entries.filter(
        F.col("is_stored") & (F.col("table") == 0) & (F.col("core") > 0)
    )
    members = core_entries.join(nodes, "node").select("core", "node", "weight")
    cores = members.groupBy("core").agg(
        F.min("node").alias("b"), F.sum("weight").alias("rows")
    )
    return join_null_safe(members, materialize_lookup(cores), ["core"]).select(
        F.col("node").alias("a"),
        "b",
        (F.col("rows") - F.col("weight")).alias("n_links"),
    )


@dataclass(frozen=True)
class _Search:
    """Search state sent to executors. Cores are numbered from 1; zone 0 holds all other nodes."""

    family: HashFamily
    dimensions: int
    min_cosine: float
    cores: tuple[tuple[int, np.ndarray], ...] = ()

    def with_cores(self, nodes: DataFrame) -> "_Search":
        """Add cores at the first table's largest buckets, skipping centroids in an earlier core."""
        first_table = replace(self.family, signs=self.family.signs[:1], probes=1)

        @F.arrow_udf("bigint")
        def compute_bucket(embeddings: pa.Array) -> pa.Array:
            return pa.array(first_table.buckets(self._vectors(embeddings)).ravel())

        bucketed = nodes.withColumn(
            "bucket", F.xxhash64("group", compute_bucket("embedding"))
        )
        sizes = bucketed.groupBy("bucket", "group").agg(F.count("*").alias("nodes"))
        large_buckets = sizes.filter(F.col("nodes") >= _MIN_CORE_NODES).orderBy(
            F.desc("nodes"), "bucket"
        )
        if not (top_buckets := large_buckets.take(_MAX_CORES)):
            return self

        max_abs = F.array_max(F.transform("embedding", lambda x: F.abs(x))).alias(
            "longest"
        )
        means = (
            bucketed.filter(F.col("bucket").isin([row.bucket for row in top_buckets]))
            .select("bucket", "embedding", max_abs)
            .select("bucket", "longest", F.posexplode("embedding"))
            .groupBy("bucket", "pos")
            .agg(F.avg(F.col("col") / F.col("longest")).alias("mean"))
            .groupBy("bucket")
            .agg(
                F.sort_array(F.collect_list(F.struct("pos", "mean"))).mean.alias(
                    "centre"
                )
            )
            .toArrow()
        )
        unit_means = self._vectors(means["centre"].combine_chunks())
        centroids = dict(zip(means["bucket"].to_pylist(), unit_means))
        cores = []
        for row in top_buckets:
            group_centroids = (
                centroid for group, centroid in cores if group == row.group
            )
            if all(
                centroids[row.bucket] @ other < self._cosine_at(0.5)
                for other in group_centroids
            ):
                cores.append((row.group, centroids[row.bucket]))
        return replace(self, cores=tuple(cores))

    def entries(self, batches: Batches) -> Batches:
        """Yield an entry for each bucket a node is stored in or probes, with the table and core."""
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                yield self._entries(batch[start : start + _VECTORS_PER_BATCH])

    def verify(self, rows: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        """Return each linked node ``a``, a node ``b`` in its component and its linked row count.

        A pair can collide in several hash tables, and is counted only in the first.
        """
        nodes, first_indices, inverse, _ = np.unique_all(rows["node"].to_numpy())
        distinct = rows.take(first_indices)
        tables = rows["table"].to_numpy()
        vectors = self._vectors(distinct["embedding"])
        groups = distinct["group"].to_numpy()
        weights = distinct["weight"].to_numpy()
        buckets = np.zeros(
            (len(nodes), *self.family.buckets(vectors[:1]).shape[1:]), np.int64
        )
        root = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for probe, stored in pairs:
            a, b = inverse[probe], inverse[stored]
            is_match = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= self.min_cosine
            is_match &= groups[a] == groups[b]
            a = a[is_match]
            b = b[is_match]
            table = tables[probe[is_match]]
            endpoints = np.union1d(a, b)
            if len(unhashed := endpoints[buckets[endpoints, 0, 0] == 0]):
                buckets[unhashed] = self.family.buckets(vectors[unhashed])
            is_first_collision = (buckets[a] == buckets[b, :, :1]).any(axis=2).argmax(
                axis=1
            ) == table
            a = a[is_first_collision]
            b = b[is_first_collision]
            np.add.at(n_links, np.concatenate([a, b]), weights[np.concatenate([b, a])])
            root = find_component_roots(root[a], root[b], len(root))[root]
        links = pa.record_batch({"a": nodes, "b": nodes[root], "n_links": n_links})
        return links.filter(n_links > 0)

    def _entries(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        vectors = self._vectors(rows["embedding"])
        groups = rows["group"].to_numpy()
        core, is_near = self._zones(vectors, groups)
        node, zone = np.nonzero(is_near)
        buckets = self.family.buckets(vectors)[node]
        buckets += (groups[node] + (zone << _ZONE_SHIFT))[:, None, None]

        node_zone_index, table, rank = np.indices(buckets.shape).reshape(3, -1)
        node = node[node_zone_index]
        zone = zone[node_zone_index]
        is_stored = (zone == core[node]) & (rank == 0)
        is_probe = (zone != core[node]) | (zone == 0)
        entries = {
            "bucket": buckets.ravel(),
            "node": rows["node"].take(node),
            "is_stored": is_stored,
            "is_probe": is_probe,
            "table": table,
            "core": core[node],
        }
        return pa.record_batch(entries).filter(is_stored | is_probe)

    def _zones(
        self, vectors: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's zone and a mask of the zones that may contain a neighbour."""
        centroids = np.reshape(
            [centroid for _, centroid in self.cores], (-1, self.dimensions)
        )
        is_same_group = groups[:, None] == np.array(
            [group for group, _ in self.cores], np.int64
        )
        cosines = np.where(is_same_group, vectors @ centroids.T, -np.inf)
        is_inside = np.insert(
            cosines > self._cosine_at(0.5, -_MARGIN), 0, False, axis=1
        )
        is_near = np.insert(cosines >= self._cosine_at(1.5, _MARGIN), 0, True, axis=1)
        return is_inside.argmax(axis=1), is_near

    def _cosine_at(self, angle_multiplier: float, margin: float = 0.0) -> float:
        return math.cos(max(angle_multiplier * math.acos(self.min_cosine) + margin, 0))

    def _vectors(self, embeddings: pa.ListArray) -> np.ndarray:
        vectors = np.zeros((len(embeddings), self.dimensions))
        vectors[expand_runs(embeddings.value_lengths().to_numpy())] = (
            embeddings.flatten()
        )
        return unit(vectors)
