"""Patches: connected components of shapes that touch or overlap.

Labelling a patch requires only enough links to connect it, not every intersecting pair, so shapes in dense
areas are compared in small blocks. Components that remain disconnected are re-tiled on progressively finer
grids and compared only in the cells that they still share.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, first, struct, xxhash64

from terracelake.operators.components import label_components
from terracelake.operators.joins import join_lookup, with_group_aggregates
from terracelake.scratch import materialize, materialize_with_metrics
from terracelake.spatial.predicates import intersects_sql
from terracelake.spatial.shapes import Shapes, parse_shapes
from terracelake.spatial.tiles import (
    CELL_COLUMNS,
    INTERSECT_FIELDS,
    choose_cell_size,
    tile_rows,
    select_tile_fields,
)

# Cells and buckets with up to this many shapes are compared pairwise; larger buckets are hashed into small blocks.
BLOCK_SIZE = 48
LARGEST_GROUP_BLOCK_SIZE = 8
# Building a tile costs about as much as this many comparisons. Grid refinement stops at about one centimetre.
TILE_COST = 2
MIN_CELL_SIZE = 2.0**-23

_BBOXES_INTERSECT = "l.west <= r.east AND r.west <= l.east AND l.south <= r.north AND r.south <= l.north"


def label_patches(features: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Label each feature (``id``, ``geometry_wkt``) with the smallest id in its patch as ``patch_id``."""
    hashed_df = materialize(
        features.selectExpr("id", "geometry_wkt", "sha2(geometry_wkt, 256) AS drawing"),
        "features",
    )
    deduped_df = hashed_df.groupBy("drawing").agg(
        F.min("id").alias("id"), first("geometry_wkt").alias("geometry_wkt")
    )
    duplicate_links_df = with_group_aggregates(
        hashed_df, ["drawing"], F.min("id").alias("original")
    ).select("id", "original")

    shapes = parse_shapes(deduped_df, ["id"])
    size = choose_cell_size(shapes)
    tiles_df = _build_tiles_with_bbox(shapes, size)
    rms_extent = expr("sqrt(avg(pow(greatest(east - west, north - south), 2)))").alias(
        "extent"
    )
    cell_stats_df = tiles_df.groupBy(*CELL_COLUMNS).agg(
        count("*").alias("tiles"), rms_extent
    )
    dense_cells_df, metrics = materialize_with_metrics(
        cell_stats_df.filter(col("tiles") > block_size), "crowded", cells=count("*")
    )
    sparse_tiles_df = (
        tiles_df.join(dense_cells_df, CELL_COLUMNS, "left_anti")
        if metrics["cells"]
        else tiles_df
    )
    links_df = duplicate_links_df.union(
        _links(sparse_tiles_df, sparse_tiles_df, CELL_COLUMNS, "l.id < r.id")
    )
    if metrics["cells"]:
        links_df = links_df.union(
            _link_dense_buckets(
                _assign_buckets(
                    tiles_df.join(dense_cells_df, CELL_COLUMNS), block_size
                ),
                deduped_df,
                size,
            )
        )
    return label_components(hashed_df.select("id"), "id", links_df, "patch_id")


def _build_tiles_with_bbox(shapes: Shapes, size: float) -> DataFrame:
    """Build tiles with their shape's bounding box clipped to the cell, in grid units."""
    bounds = (
        expr(
            f"{agg_func}(array_{agg_func}(ring.{axis})) / {size}D AS {agg_func}_{axis}"
        )
        for agg_func in ("min", "max")
        for axis in "xy"
    )
    tiles_df = select_tile_fields(tile_rows(shapes, size), "tile", INTERSECT_FIELDS)
    with_bbox_df = join_lookup(
        tiles_df, shapes.rings.groupBy("id").agg(*bounds), ["id"]
    )
    clipped_df = with_bbox_df.selectExpr(
        "id",
        *CELL_COLUMNS,
        "tile",
        "greatest(min_x, cell_x) AS west",
        "least(max_x, cell_x + 1) AS east",
        "greatest(min_y, cell_y) AS south",
        "least(max_y, cell_y + 1) AS north",
    )
    return materialize(clipped_df.filter("west <= east AND south <= north"), "tiles")


def _assign_buckets(tiles_df: DataFrame, block_size: int) -> DataFrame:
    """Split dense cells into buckets about the size of their shapes, adding each bucket's number of ``blocks``."""
    buckets_df = (
        tiles_df.selectExpr("*", "floor(1 / greatest(extent, 1e-6)) AS parts")
        .selectExpr(
            "*", "explode(sequence(floor(west * parts), floor(east * parts))) AS part_x"
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(south * parts), floor(north * parts))) AS part_y",
        )
        .filter("part_x < (cell_x + 1) * parts AND part_y < (cell_y + 1) * parts")
        .select(
            "id",
            "tile",
            "west",
            "east",
            "south",
            "north",
            xxhash64(*CELL_COLUMNS, "part_x", "part_y").alias("bucket"),
        )
    )
    num_blocks = f"IF(count(*) <= {block_size}, 1, ceil(count(*) / {min(block_size, LARGEST_GROUP_BLOCK_SIZE)})) AS blocks"
    return materialize(
        with_group_aggregates(buckets_df, ["bucket"], expr(num_blocks)), "buckets"
    )


def _link_dense_buckets(
    buckets_df: DataFrame, features: DataFrame, size: float
) -> DataFrame:
    """Return enough links to connect all shapes that intersect within a bucket."""
    # Hash the shapes into blocks with two different salts so that links span the blocks of a dense bucket.
    salted_df = buckets_df.selectExpr(
        "*", "explode(sequence(0, int(blocks > 1))) AS deal"
    )
    blocks_df = salted_df.selectExpr(
        "*", "pmod(xxhash64(id, bucket, deal), blocks) AS block"
    )
    block_links_df = _links(
        blocks_df, blocks_df, ["bucket", "deal", "block"], "l.id < r.id"
    )
    groups_df = materialize(
        label_components(
            buckets_df.select("id").distinct(), "id", block_links_df, "group"
        ),
        "groups",
    )
    members_df = buckets_df.filter("blocks > 1").drop("blocks").join(groups_df, "id")
    link_dfs = [groups_df]
    while True:
        mixed_df, cost = _find_mixed_buckets(members_df)
        is_expensive = col("outsiders") > LARGEST_GROUP_BLOCK_SIZE
        if cost:
            shapes_to_refine = parse_shapes(
                features.join(mixed_df.filter(is_expensive), "id", "left_semi"), ["id"]
            )
            size = min(size, choose_cell_size(shapes_to_refine)) / 4
        if (
            not cost
            or TILE_COST * shapes_to_refine.cells_covered(size) >= cost
            or size < MIN_CELL_SIZE
        ):
            return reduce(DataFrame.union, link_dfs, _link_outsiders(mixed_df))
        link_dfs.append(_link_outsiders(mixed_df.filter(~is_expensive)))
        members_df = (
            _build_tiles_with_bbox(shapes_to_refine, size)
            .withColumn("bucket", xxhash64(*CELL_COLUMNS))
            .join(groups_df, "id")
        )


def _find_mixed_buckets(members_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets containing multiple groups, and an estimated comparison cost.

    ``pile`` is the bucket's largest group and ``outsiders`` counts the members of its other groups.
    The cost covers only buckets with more than ``LARGEST_GROUP_BLOCK_SIZE`` such members.
    """
    bucket_stats_df = (
        members_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("pile"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            ceil(F.sum("count") / LARGEST_GROUP_BLOCK_SIZE).alias("blocks"),
        )
    )
    cost = expr(f"sum(IF(outsiders > {LARGEST_GROUP_BLOCK_SIZE}, outsiders, 0))")
    mixed_df, metrics = materialize_with_metrics(
        join_lookup(members_df, bucket_stats_df.filter("outsiders > 0"), ["bucket"]),
        "mixed",
        cost=cost,
    )
    return mixed_df, metrics.get("cost") or 0


def _link_outsiders(mixed_df: DataFrame) -> DataFrame:
    """Find cross-group links by comparing each shape outside the largest group with every block of its bucket."""
    replicated_df = mixed_df.filter("group != pile").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    blocks_df = mixed_df.withColumn("block", expr("pmod(xxhash64(id), blocks)"))
    return _links(replicated_df, blocks_df, ["bucket", "block"], "l.group != r.group")


def _links(
    left: DataFrame, right: DataFrame, on: list[str], condition: str
) -> DataFrame:
    candidates_df = (
        left.alias("l")
        .join(right.alias("r"), on)
        .filter(f"{condition} AND {_BBOXES_INTERSECT}")
    )
    return candidates_df.filter(intersects_sql("l.tile", "r.tile")).selectExpr(
        "l.id AS a", "r.id AS b"
    )
