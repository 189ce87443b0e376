"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

1. Sort points along five shifted Z-order curves. Two close points can be far apart on one curve but rarely on all
   of them, so a point's neighbours along the curves give a tight upper bound on its search radius.
2. Join each point only to the grid cells within its search radius, using a cell size close to that radius.
3. Reduce each cell to the bounding box of its points. Repeatedly bisect oversized boxes within the radius along every
   axis, using their farthest corners to tighten it. Even an outlier is compared only with the near edge of a cluster.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    least,
    lit,
    spark_partition_id,
    struct,
)

from spoolwatch.scaling.lookup import (
    lookup_join,
    salted_join,
    broadcast_or_salted_join,
    estimate_total_bytes,
)
from spoolwatch.scaling.ranking import top_n_per_group
from spoolwatch.sources.storage import materialize, materialize_and_measure

# The Z-order key fits four coordinates of 15 bits each.
_CURVE_DIMENSIONS = 4
_CURVE_STEPS = 2**15
_NUM_CURVES = _CURVE_DIMENSIONS + 1

# Cells are 2 ** level wide. The top level has a single cell, for points without a finite radius.
_FINEST_LEVEL = -30
_TOP_LEVEL = 1000


def find_nearest_neighbours(
    points: DataFrame,
    group_col: str,
    id_col: str,
    coord_cols: Sequence[str],
    count: int,
    resolution: float,
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours in its group as ``rank_no``, ``peer`` and ``distance``.

    ``id_col`` identifies a point within its group. ``resolution`` is roughly the smallest meaningful difference
    between coordinates; it only affects performance.
    """
    within_radius = (
        generate_candidate_pairs(
            points, group_col, id_col, coord_cols, count, resolution
        )
        .withColumn("distance", expr(_distance_sql(coord_cols, "spot")))
        .filter(f"peer != {id_col} AND distance <= radius")
        .select(group_col, id_col, "peer", "distance")
    )
    return top_n_per_group(
        within_radius, [group_col, id_col], ["distance", "peer"], count
    )


def generate_candidate_pairs(
    points: DataFrame,
    group_col: str,
    id_col: str,
    coord_cols: Sequence[str],
    count: int,
    resolution: float,
) -> DataFrame:
    """Pair each point with every ``peer`` (located at ``spot``) in the bounding boxes within its ``radius``."""
    points = materialize(points.select(group_col, id_col, *coord_cols))
    points = materialize(
        _with_search_radius(points, group_col, id_col, coord_cols, count, resolution)
    )
    cell_cols = [f"cell_{c}" for c in coord_cols]

    probes = points
    for c, cell in zip(coord_cols, cell_cols):
        cell_range = f"sequence({_cell_index_sql(f'{c} - radius')}, {_cell_index_sql(f'{c} + radius')})"
        probes = probes.withColumn(cell, explode(expr(cell_range)))
    # Prune cells outside the radius (most of them, in 4D). Skip the check for cell indices too large for a double.
    gaps = (
        f"IF(abs(double({cell})) < 1e15, greatest(abs({c} / pow(2, level) - {cell} - 0.5D) - 0.500001D, 0D), 0D)"
        for c, cell in zip(coord_cols, cell_cols)
    )
    probes = probes.filter(
        f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)}) <= radius / pow(2, level)"
    )
    probes = probes.selectExpr(
        group_col,
        id_col,
        *coord_cols,
        "radius",
        f"{_cell_key_sql(cell_cols)} AS parent",
    )

    # Ties are broken by lowest ID, so any further points with identical coordinates can never be selected.
    eligible = top_n_per_group(
        points.drop("radius", "level"), [group_col, *coord_cols], [id_col], count + 1
    )
    peers = lookup_join(
        eligible, points.select(group_col, "level").distinct(), [group_col]
    ).selectExpr(
        group_col,
        f"{id_col} AS peer",
        f"struct({', '.join(coord_cols)}) AS spot",
        f"{_cell_key_sql(map(_cell_index_sql, coord_cols))} AS parent",
        "'' AS corner",
    )
    return _join_by_bounding_box(probes, peers, group_col, id_col, coord_cols, count)


def _join_by_bounding_box(
    probes: DataFrame,
    peers: DataFrame,
    group_col: str,
    id_col: str,
    coord_cols: Sequence[str],
    count: int,
) -> DataFrame:
    """Join probes to the peers in their ``parent`` cell, using bounding boxes of at most ``count + 1`` peers.

    ``corner`` identifies a box within its parent. At most ``count + 1`` peers share a location, so bisection terminates.
    """
    point_key = [group_col, id_col]
    box_key = [group_col, "parent", "corner"]
    is_oversized = col("size") > count + 1
    low, high = (
        struct(*(agg_fn(f"spot.{c}").alias(c) for c in coord_cols))
        for agg_fn in (F.min, F.max)
    )
    split_bits = (
        f"IF(spot.{c} = high.{c} OR spot.{c} > low.{c} / 2 + high.{c} / 2, '1', '0')"
        for c in coord_cols
    )
    next_parent = concat_ws("/", "parent", "corner")
    next_corner = concat(*map(expr, split_bits))

    leaf_matches = []
    leaf_peers = []
    needs_split = True
    while needs_split:
        boxes = peers.groupBy(*box_key).agg(
            F.count("*").alias("size"), low.alias("low"), high.alias("high")
        )
        boxes, box_bytes = materialize_and_measure(boxes, estimate_total_bytes(boxes))
        matches = broadcast_or_salted_join(
            probes, boxes, box_bytes, [group_col, "parent"], "inner"
        )
        matches, needs_split = materialize_and_measure(
            _filter_boxes_in_radius(matches, point_key, coord_cols, count),
            count_if(is_oversized),
        )
        box_peers = materialize(
            broadcast_or_salted_join(
                peers,
                matches.select(*boxes.columns).distinct(),
                box_bytes,
                box_key,
                "inner",
            )
        )
        leaf_matches.append(matches.filter(~is_oversized))
        leaf_peers.append(
            box_peers.filter(~is_oversized).select(*box_key, "peer", "spot")
        )
        probes = (
            matches.filter(is_oversized)
            .withColumn("parent", next_parent)
            .select(*probes.columns)
        )
        peers = (
            box_peers.filter(is_oversized)
            .withColumns({"parent": next_parent, "corner": next_corner})
            .select(*peers.columns)
        )
    matches = _filter_boxes_in_radius(
        reduce(DataFrame.unionByName, leaf_matches), point_key, coord_cols, count
    ).drop("size", "low", "high")
    return salted_join(
        materialize(matches), reduce(DataFrame.unionByName, leaf_peers), box_key
    ).drop("parent", "corner")


def _filter_boxes_in_radius(
    matches: DataFrame, point_key: Sequence[str], coord_cols: Sequence[str], count: int
) -> DataFrame:
    """Tighten each radius to just enclose whole boxes totalling over ``count`` peers, and drop boxes beyond it."""
    min_distance = _norm_sql(
        f"greatest(low.{c} - {c}, {c} - high.{c}, 0D)" for c in coord_cols
    )
    max_distance = _norm_sql(
        f"greatest({c} - low.{c}, high.{c} - {c})" for c in coord_cols
    )
    point_window = Window.partitionBy(*point_key)
    return (
        matches.filter(f"{min_distance} <= radius")
        .withColumn("far", expr(max_distance))
        .withColumn("enclosed", F.sum("size").over(point_window.orderBy("far")))
        .withColumn(
            "radius",
            least(
                "radius",
                expr(f"min(IF(enclosed > {count}, far, NULL))").over(point_window),
            ),
        )
        .filter(f"{min_distance} <= radius")
        .drop("far", "enclosed")
    )


def _norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def _distance_sql(coord_cols: Sequence[str], struct_col: str) -> str:
    return _norm_sql(f"{c} - {struct_col}.{c}" for c in coord_cols)


def _cell_key_sql(cell_indices: Iterable[str]) -> str:
    return f"concat_ws(',', level, {', '.join(cell_indices)})"


def _cell_index_sql(coordinate: str) -> str:
    return f"IF(level = {_TOP_LEVEL}, 0L, floor(({coordinate}) / pow(2, level)))"


def _with_search_radius(
    points: DataFrame,
    group_col: str,
    id_col: str,
    coord_cols: Sequence[str],
    count: int,
    resolution: float,
) -> DataFrame:
    # Parsing binary digits as hexadecimal spaces them four bits apart, ready for interleaving.
    steps = (
        f"(pmod(floor({c} / {resolution}D), {_CURVE_STEPS}) + shift) % {_CURVE_STEPS}"
        for c in coord_cols
    )
    z_order_key = " | ".join(
        f"shiftleft(bigint(conv(bin({step}), 16, 10)), {bit})"
        for bit, step in zip(range(_CURVE_DIMENSIONS), steps)
    )
    shifts = lit([i * _CURVE_STEPS // _NUM_CURVES for i in range(_NUM_CURVES)])
    curve_window = Window.partitionBy(group_col, "shift", "stretch").orderBy(
        "curve", id_col
    )
    nearby = collect_list(struct(id_col, *coord_cols)).over(
        curve_window.rowsBetween(-2 * count, 2 * count)
    )
    candidates = f"transform(nearby, spot -> struct({_distance_sql(coord_cols, 'spot')} AS distance, spot.{id_col}))"
    # The nearest candidate is the point itself. The margin prevents rounding errors from excluding a cell.
    radius = f"coalesce(get(nearest.distance, {count}) * (1 + 1e-9), double('inf'))"
    level = f"int(least(greatest(ceil(log2(radius)), {_FINEST_LEVEL}), {_TOP_LEVEL}))"
    return (
        points.withColumn("shift", explode(shifts))
        .withColumn("curve", expr(z_order_key))
        .repartitionByRange(group_col, "shift", "curve", id_col)
        .withColumn("stretch", spark_partition_id())
        .withColumn("nearby", nearby)
        .withColumn("nearest", expr(f"slice(sort_array({candidates}), 1, {count + 1})"))
        .groupBy(group_col, id_col, *coord_cols)
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(nearest)))) AS nearest"
            )
        )
        .selectExpr(group_col, id_col, *coord_cols, f"{radius} AS radius")
        .withColumn("level", expr(level))
    )
