"""Verify candidate pairs that share a hash bucket, handling skewed bucket sizes.

Buckets are counted first to filter out the many that contain no pair. Large buckets are split into
tiles of bounded size and distributed across tasks. Each task verifies candidates in batches and
aggregates the results, so pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.arrays import Batches, slice_by_size, expand_runs
from coverlake.operators.components import connected_components
from coverlake.operators.joins import broadcast_if_small, join_null_safe, join_salted
from coverlake.sources.scratch import materialize

ENTRY_SCHEMA = "bucket bigint, node bigint, is_stored boolean, is_probe boolean"
"""Schema of a bucket entry. A node is stored in the bucket, probes its stored nodes, or both."""

TILE_SIDE = 1024

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
Verifier = Callable[[pa.RecordBatch, Pairs], pa.RecordBatch]

_PAIRS_PER_BATCH = 1 << 15


def verify_in_buckets(
    entries_df: DataFrame,
    verify: Verifier,
    schema: str,
    tile_side: int = TILE_SIDE,
    details: DataFrame | None = None,
) -> DataFrame:
    """Verify each probe against every stored node in its bucket that has a higher node id.

    ``verify`` receives a batch of entries, joined with ``details`` on ``node``, and the candidate
    pairs as (probe, stored) row indices. It returns rows matching ``schema``. Each tile contains
    at most roughly ``tile_side`` entries per side.
    """
    slice_counts = {
        f"{side}_slices": F.ceil(F.count_if(f"is_{side}") / tile_side)
        for side in ("stored", "probe")
    }
    candidate_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(
            F.count("*").alias("entries"),
            *(n.alias(name) for name, n in slice_counts.items()),
        )
        .filter((F.col("entries") > 1) & (F.least(*slice_counts) > 0))
        .drop("entries")
    )
    candidates_df = join_salted(
        entries_df, materialize(candidate_buckets_df), "bucket", "node", "inner"
    )
    if details is not None:
        candidates_df = join_null_safe(
            candidates_df, broadcast_if_small(details), ["node"]
        )

    def assign_tiles(
        own_slices_col: str, other_slices_col: str, as_probe: bool
    ) -> Column:
        """Hash an entry to one slice of its side and replicate it for each slice of the other."""

        def build_tile(other_slice: Column) -> Column:
            coords = [F.pmod(F.xxhash64("node"), own_slices_col), other_slice][
                :: 1 if as_probe else -1
            ]
            tile_id = F.xxhash64("bucket", *coords)
            return F.struct(tile_id.alias("tile"), F.lit(as_probe).alias("as_probe"))

        return F.transform(
            F.sequence(F.lit(0), F.col(other_slices_col) - 1), build_tile
        )

    stored_tiles = F.when(
        F.col("is_stored"), assign_tiles("stored_slices", "probe_slices", False)
    )
    probe_tiles = F.when(
        F.col("is_probe"), assign_tiles("probe_slices", "stored_slices", True)
    )
    return (
        candidates_df.select(
            "*",
            F.inline(F.flatten(F.array_compact(F.array(stored_tiles, probe_tiles)))),
        )
        .drop("bucket", "is_stored", "is_probe", *slice_counts)
        .repartition("tile")
        .sortWithinPartitions("tile", "as_probe")
        .mapInArrow(partial(_verify_tiles, verify), schema)
    )


def with_component_min(df: DataFrame, edges_df: DataFrame, id_col: str) -> DataFrame:
    """Add ``smallest``, the minimum ``id_col`` in the connected component of each row's ``node``.

    ``df`` may be read twice, so materialize it first.
    """
    joined_df = join_salted(df, connected_components(edges_df), "node", id_col)
    members_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", "node"))
    )
    component_min_df = (
        members_df.groupBy("component")
        .agg(F.min(id_col).alias("smallest"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    labeled_df = join_salted(
        members_df, materialize(component_min_df.drop("members")), "component", id_col
    )
    return labeled_df.select(
        *df.columns, F.coalesce("smallest", id_col).alias("smallest")
    )


def _verify_tiles(verify: Verifier, batches: Batches) -> Batches:
    """Verify complete tiles, buffering each batch's last tile as it may continue in the next."""
    buffer = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield verify(
                rows[:last_tile_start],
                _generate_candidate_pairs(rows[:last_tile_start]),
            )
        buffer = [rows[last_tile_start:]]
    for rows in buffer:
        yield verify(rows, _generate_candidate_pairs(rows))


def _generate_candidate_pairs(batch: pa.RecordBatch) -> Pairs:
    tiles = batch["tile"].to_numpy()
    nodes = batch["node"].to_numpy()
    probe_rows = np.flatnonzero(batch["as_probe"])
    stored_starts = np.searchsorted(tiles, tiles[probe_rows])
    stored_counts = (
        probe_rows[np.searchsorted(probe_rows, stored_starts)] - stored_starts
    )
    for chunk in slice_by_size(stored_counts, _PAIRS_PER_BATCH):
        run_idx, positions = expand_runs(stored_counts[chunk])
        probe_idx = probe_rows[chunk][run_idx]
        stored_idx = stored_starts[chunk][run_idx] + positions
        is_higher = nodes[stored_idx] > nodes[probe_idx]
        yield probe_idx[is_higher], stored_idx[is_higher]
