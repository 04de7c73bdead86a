"""Hamming-distance similarity join on 64-bit fingerprints, using per-segment bit counts.

A fingerprint is embedded as a point: the popcount of each of its 32 two-bit segments.
Flipping a bit moves the point by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance. Wider segments would concentrate all points around the mean count.

The range join has two levels. Close points differ in few coordinates, so they share a cell in
at least one of several grids that each omit some coordinates; Spark shuffles on those cells.
Each task then subdivides its cells one coordinate at a time, pruning subcell pairs that are
out of range. The remaining candidate pairs are verified against the fingerprints.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallyworks.llm.batches import distribute_package
from tallyworks.llm.documents import array_literal
from tallyworks.operators.joins import lookup
from tallyworks.sources.workspace import stage

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555

# Number of coordinate blocks in each grid. At distance 3 this gives 20 grids, in each of
# which about one in six million unrelated pairs shares a cell.
BLOCKS_PER_GRID = 3

# Larger cells are split into slices of this size, and each pair of slices is joined separately.
MAX_CELL_POINTS = 50_000

_POINTS_PER_BATCH = 1 << 17
_PAIRS_AT_ONCE = 1 << 16


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    blocks_per_grid: int = BLOCKS_PER_GRID,
    cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all distinct `fingerprint`s within `max_distance` bits.

    Each task returns a spanning forest of the matching pairs it finds. This preserves the
    connected components and stays linear in size however dense they are.
    """
    masks = array_literal(_build_grid_masks(max_distance, blocks_per_grid), "bigint")
    cells = fingerprints.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint",
        xxhash64(
            "mask", _embed_fingerprint(col("fingerprint")).bitwiseAND(col("mask"))
        ).alias("cell"),
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, tile_fingerprints in _rebatch_by_tile(batches):
            a, b = _build_spanning_forest(
                tiles, tile_fingerprints.view(np.uint64), max_distance
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    distribute_package(fingerprints.sparkSession)
    tiled_df = (
        _assign_tiles(cells, cell_points)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(find_partition_edges, "a bigint, b bigint").distinct()


def _embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its popcount, computed with a half adder."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _build_grid_masks(max_distance: int, blocks_per_grid: int) -> list[int]:
    """Build each grid's coordinate mask. Close points differ in at most `max_distance` blocks."""
    num_blocks = max_distance + blocks_per_grid
    blocks = [
        sum(3 << 2 * segment for segment in range(i, _NUM_SEGMENTS, num_blocks))
        for i in range(num_blocks)
    ]
    masks = [sum(grid_blocks) for grid_blocks in combinations(blocks, blocks_per_grid)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(cells: DataFrame, cell_points: int) -> DataFrame:
    """Slice skewed cells and replicate each point to every `tile` (slice pair) with its slice."""
    num_slices = ceil(count("*") / cell_points).alias("slices")
    skewed_cells_df = stage(
        cells.groupBy("cell").agg(num_slices).filter("slices > 1"), "crowded-cells"
    )
    sliced_df = lookup(cells, skewed_cells_df, "cell", "left").fillna({"slices": 1})
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    other_slice_id = explode(sequence(lit(0), col("slices") - 1))
    tile = xxhash64("cell", least(slice_id, "other"), greatest(slice_id, "other"))
    return sliced_df.withColumn("other", other_slice_id).select(
        tile.alias("tile"), "fingerprint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into (tile, fingerprint) arrays without splitting any tile."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, batch.columns])
        if buffer.shape[1] >= _POINTS_PER_BATCH:
            complete_tiles, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_tiles
    yield buffer


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component within these tiles."""
    _, tile_indices, sizes = np.unique(tiles, return_inverse=True, return_counts=True)
    shares_tile = sizes[tile_indices] > 1
    tiles = tiles[shares_tile]
    fingerprints = fingerprints[shares_tile]
    sizes = sizes[sizes > 1]
    points = fingerprints - (fingerprints >> 1 & _LOW_BITS_MASK)
    order = np.lexsort((points, tiles))
    unique_fingerprints, node_ids = np.unique(fingerprints[order], return_inverse=True)

    root = np.arange(len(unique_fingerprints))
    for candidates in find_pairs_within_radius(points[order], sizes, max_distance):
        edges = node_ids[candidates]
        hamming_distances = np.bitwise_count(
            unique_fingerprints[edges[0]] ^ unique_fingerprints[edges[1]]
        )
        edges = root[edges[:, hamming_distances <= max_distance]]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
    has_parent = root != np.arange(len(root))
    return unique_fingerprints[root[has_parent]], unique_fingerprints[has_parent]


def find_pairs_within_radius(
    points: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of points in the same cell with a Manhattan distance of at most `radius`.

    `points` are sorted within consecutive cells of the given `sizes`, so a subcell is an index
    range. Each subcell pair is an array column holding both ranges and the accumulated distance.
    """
    shifts = np.arange(2 * _NUM_SEGMENTS, dtype=np.uint64)[-2::-2]
    coordinates = np.array([(points >> shift & 3).astype(np.int8) for shift in shifts])
    # Prefix counts of the points with a coordinate of 0, and of those with a coordinate below 2.
    below = np.zeros((_NUM_SEGMENTS, 2, len(points) + 1), np.int32)
    np.cumsum(
        coordinates[:, None] <= [[0], [1]], axis=2, dtype=np.int32, out=below[:, :, 1:]
    )

    ends = np.cumsum(sizes)
    stack = [
        (0, np.array([ends - sizes, ends, ends - sizes, ends, 0 * ends], np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        pairs = _refine_cell_pairs(
            pairs, below[depth] if depth < _NUM_SEGMENTS else None, radius
        )
        is_point_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_point_pair]
        right = pairs[2, is_point_pair]
        in_range = (
            np.abs(coordinates[:, left] - coordinates[:, right]).sum(axis=0) <= radius
        )
        yield np.array([left[in_range], right[in_range]])
        if not is_point_pair.all():
            stack.append((depth + 1, pairs[:, ~is_point_pair]))


def _refine_cell_pairs(
    pairs: np.ndarray, below: np.ndarray | None, radius: int
) -> np.ndarray:
    """Split both subcells of each pair on the next coordinate, or into thirds if none remain."""

    def get_split_bounds(low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        offsets = (
            (high - low) * [[1], [2]] // 3
            if below is None
            else below[:, high] - below[:, low]
        )
        return [low, *(low + offsets), high]

    left = get_split_bounds(*pairs[:2])
    right = get_split_bounds(*pairs[2:4])
    refined = []
    for i, j in np.ndindex(3, 3):
        distance = pairs[4] + (0 if below is None else abs(i - j))
        both_non_empty = (left[i] < left[i + 1]) & (right[j] < right[j + 1])
        # Exclude symmetric duplicates and single points paired with themselves.
        has_pair = left[i] + 1 < right[j + 1]
        valid_indices = np.flatnonzero(both_non_empty & has_pair & (distance <= radius))
        refined.append(
            [
                field[valid_indices]
                for field in (*left[i : i + 2], *right[j : j + 2], distance)
            ]
        )
    return np.hstack(refined, dtype=np.int32)
