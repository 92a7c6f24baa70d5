"""Imputation of missing rain from nearby sites, using an exact k-nearest-neighbour search on a grid.

Positions are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the date line.
Each query probes the eight grid cells within its radius. Dense cells are refined through finer grids, pruning
cells that provably contain no nearest neighbour, so a dense cluster is never cross-joined with itself.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.functions.numbers import decimal_sum
from lidowatch.operators.merge import top_n_per_key
from lidowatch.operators.salting import with_salted_aggregates

EARTH_RADIUS_M = 6_371_000

_AXES = ("x", "y", "z")
_SEARCH_KEYS = ["day", "origin"]

# Each grid level divides the cell size by this factor; a power of two makes the cells nest exactly.
_REFINEMENT_FACTOR = 4
_MAX_GRID_DEPTH = 12


def _cartesian_position() -> Column:
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return F.struct(
        *[
            (component * EARTH_RADIUS_M).alias(axis)
            for axis, component in unit_vector.items()
        ]
    )


def _grid_cell(position: Column, cell_size: Column | float) -> Column:
    return F.struct(
        *[F.floor(position[axis] / cell_size).alias(axis) for axis in _AXES]
    )


def _great_circle_metres(offsets: list[Column]) -> Column:
    """Convert a chord, given as per-axis offsets, to a great-circle distance in whole metres."""
    chord = F.sqrt(reduce(add, [offset * offset for offset in offsets]))
    return F.round(
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    ).cast("int")


def _distance_from_origin(position_col: str) -> Column:
    return _great_circle_metres(
        [F.col(f"{position_col}.{axis}") - F.col(f"origin.{axis}") for axis in _AXES]
    )


def _required_grid_depth(positions: DataFrame, cell_size: float, crowd: int) -> int:
    """Return the refinements needed until no cell exceeds ``crowd``; at least one even if due to co-located sites."""
    level = F.col("grid")
    cells = (
        positions.groupBy("position")
        .agg(F.count("*").alias("sites"))
        .withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(_MAX_GRID_DEPTH - 1))))
        .groupBy(
            level,
            _grid_cell(F.col("position"), cell_size / F.pow(_REFINEMENT_FACTOR, level)),
        )
        .agg(
            F.when(level == 0, F.sum("sites")).otherwise(F.count("*")).alias("members")
        )
    )
    return (
        cells.filter(F.col("members") > crowd)
        .agg(F.zeroifnull(F.max(level) + 1))
        .first()[0]
    )


def _candidate_cells(queries: DataFrame, cell_size: float) -> DataFrame:
    origin = F.col("origin")
    for axis in _AXES:
        cell_indices = F.sequence(
            F.floor(origin[axis] / cell_size - 0.5),
            F.floor(origin[axis] / cell_size + 0.5),
        )
        queries = queries.withColumn(axis, F.explode(cell_indices))
    return queries.select(*_SEARCH_KEYS, F.struct(*_AXES).alias("cell"))


def _refine_probes(
    probes: DataFrame, donors: DataFrame, cell_size: float, k: int, radius_m: int
) -> DataFrame:
    """Replace each probed cell with the subcells that may contain one of the ``k`` nearest donors.

    Each subcell is represented by the donor with its lowest site id. The k-th best representative gives an upper
    bound, so a subcell is pruned if its bounding-box distance and lowest id rank after that bound.
    """
    position = F.col("position")
    subcells = donors.groupBy(
        "day",
        _grid_cell(position, cell_size).alias("cell"),
        _grid_cell(position, cell_size / _REFINEMENT_FACTOR).alias("finer"),
    ).agg(
        F.min("donor_id").alias("donor_id"),
        F.min_by(position, "donor_id").alias("representative"),
        F.struct(*[F.min(position[axis]).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(position[axis]).alias(axis) for axis in _AXES]).alias("high"),
    )
    origin = F.col("origin")
    low = F.col("low")
    high = F.col("high")
    bbox_distance = _great_circle_metres(
        [F.greatest(low[a] - origin[a], origin[a] - high[a], F.lit(0.0)) for a in _AXES]
    )
    representative_key = F.struct(
        _distance_from_origin("representative").alias("metres"), "donor_id"
    )
    lower_bound = F.struct(bbox_distance.alias("metres"), "donor_id")
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    query_window = (
        Window.partitionBy(_SEARCH_KEYS).orderBy("actual").rowsBetween(*unbounded_frame)
    )
    return (
        probes.join(subcells, ["day", "cell"])
        .filter(bbox_distance <= radius_m)
        .withColumn("actual", representative_key)
        .withColumn("bound", F.nth_value("actual", k).over(query_window))
        .filter(F.isnull("bound") | (lower_bound <= F.col("bound")))
        .select(*_SEARCH_KEYS, F.col("finer").alias("cell"))
    )


def _search_dense_cells(
    probes: DataFrame,
    donors: DataFrame,
    cell_size: float,
    depth: int,
    k: int,
    radius_m: int,
) -> DataFrame:
    """Join the probes to the donors in dense cells that remain after ``depth`` rounds of refinement and pruning."""
    # Among co-located sites, only the k lowest ids can be nearest neighbours.
    donors = top_n_per_key(donors, ["day", "position"], ["donor_id"], k, "place").drop(
        "place", "cell"
    )
    for _ in range(depth):
        probes = _refine_probes(probes, donors, cell_size, k, radius_m)
        cell_size /= _REFINEMENT_FACTOR
    return probes.join(
        donors.withColumn("cell", _grid_cell(F.col("position"), cell_size)),
        ["day", "cell"],
    )


def estimate_missing_rain(
    sites: DataFrame,
    history: DataFrame,
    k: int = 3,
    radius_m: int = 10_000,
    crowd: int = 64,
) -> DataFrame:
    """Estimate each null ``precip_mm`` in the history as the mean of the ``k`` nearest sites with a value that day.

    Distances are whole metres up to ``radius_m``, with ties broken by the lower site id. ``crowd`` is the
    number of sites above which a cell is refined; it affects performance only, never the result.
    """
    cell_size = 2.0 * (radius_m + 1)
    positions = sites.select(
        "site_id",
        _cartesian_position().alias("position"),
        _grid_cell(_cartesian_position(), cell_size).alias("cell"),
    )
    missing = history.filter(F.isnull("precip_mm")).join(positions, "site_id", "left")
    missing = missing.select(*SITE_DAY_KEYS, F.col("position").alias("origin"))
    probes = _candidate_cells(
        missing.select(_SEARCH_KEYS).dropna().distinct(), cell_size
    )

    def get_donors(site_positions: DataFrame) -> DataFrame:
        amounts = history.filter(F.isnotnull("precip_mm")).join(
            site_positions, "site_id"
        )
        return amounts.select(
            "day", "cell", "position", "precip_mm", F.col("site_id").alias("donor_id")
        )

    if depth := _required_grid_depth(positions, cell_size, crowd):
        with_cell_counts = with_salted_aggregates(
            positions, "cell", "site_id", members=(F.sum, F.lit(1))
        )
        is_dense = F.col("members") > crowd
        dense_matches = _search_dense_cells(
            probes,
            get_donors(with_cell_counts.filter(is_dense)),
            cell_size,
            depth,
            k,
            radius_m,
        )
        matches = probes.join(
            get_donors(with_cell_counts.filter(~is_dense)), ["day", "cell"]
        ).unionByName(dense_matches)
    else:
        matches = probes.join(get_donors(positions), ["day", "cell"])

    candidates = matches.withColumn("metres", _distance_from_origin("position")).filter(
        F.col("metres") <= radius_m
    )
    estimates = (
        top_n_per_key(candidates, _SEARCH_KEYS, ["metres", "donor_id"], k, "place")
        .groupBy(_SEARCH_KEYS)
        .agg(
            F.count("*").cast("int").alias("neighbours"),
            (decimal_sum("precip_mm") / F.count("*")).alias("estimate_mm"),
            F.min_by("donor_id", "place").alias("nearest_site_id"),
            F.min("metres").alias("nearest_m"),
        )
    )
    return missing.join(estimates, _SEARCH_KEYS, "left").select(
        *SITE_DAY_KEYS,
        F.zeroifnull("neighbours").alias("neighbours"),
        "estimate_mm",
        "nearest_site_id",
        "nearest_m",
    )
