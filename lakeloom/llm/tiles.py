"""Run pairwise comparisons within groups of any size, using bounded-size tiles distributed across the cluster."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.batches import rebatch_by_group

# A tile's row slice within its batch, then its probe indices and member indices relative to that slice.
TileSpec = tuple[slice, np.ndarray, np.ndarray]


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, list[TileSpec]], pa.RecordBatch],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Compare every probe with every member of its group, including itself. Each pair occurs in exactly one tile.

    Args:
        df: one row per member, with ``group``, ``node``, ``is_probe``, the group's ``members`` and
            ``probes`` counts (at least one probe), and any columns that ``compare`` reads.
        compare: returns the comparison results for the tiles in a batch, as rows matching ``schema``.
        tile_size: approximate maximum number of probes, and of members, per tile.
    """
    grid_width = F.col("across")
    grid_height = F.col("down")
    tile = F.col("tile")
    node_hash = F.xxhash64("group", "node")
    grid_column = F.pmod(node_hash, grid_width)
    row_start = F.pmod(node_hash, grid_height) * grid_width
    member_tiles = F.sequence(grid_column, grid_height * grid_width - 1, grid_width)
    member_and_probe_tiles = F.array_union(
        member_tiles, F.sequence(row_start, row_start + grid_width - 1)
    )
    role_flags = {
        "is_member": tile % grid_width == grid_column,
        "is_probe": F.col("is_probe")
        & tile.between(row_start, row_start + grid_width - 1),
    }
    tiled_df = (
        df.withColumns(
            {
                "across": F.ceil(F.col("members") / tile_size),
                "down": F.ceil(F.col("probes") / tile_size),
            }
        )
        .withColumn(
            "tile",
            F.explode(
                F.when(
                    F.col("is_probe") & (grid_width > 1), member_and_probe_tiles
                ).otherwise(member_tiles)
            ),
        )
        .withColumns(role_flags)
        .drop("across", "down", "members", "probes")
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_slices in rebatch_by_group(batches, ["group", "tile"]):
            is_probe, is_member = (
                batch[role].to_numpy(zero_copy_only=False)
                for role in ("is_probe", "is_member")
            )
            yield compare(
                batch,
                [
                    (rows, is_probe[rows].nonzero()[0], is_member[rows].nonzero()[0])
                    for rows in tile_slices
                ],
            )

    sorted_df = tiled_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return sorted_df.mapInArrow(compare_tiles, schema)
