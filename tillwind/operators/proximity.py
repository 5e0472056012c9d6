"""Exact nearest-neighbour and within-distance searches on the globe.

Targets are indexed in a hierarchical grid of cubic cells. A search checks the few cells near its
origin, and compares points directly only in cells with at most `LEAF_POINTS` points. Denser cells
are subdivided, and child cells that cannot contain a closer point than the current best are pruned.
A dense city therefore costs a few more levels rather than a quadratic number of comparisons.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.functions.geo import EARTH_RADIUS_KM, chord_km, great_circle_km
from tillwind.operators.components import star_edges
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.skew import many_to_many_join, salted_join
from tillwind.operators.stack import union_by_name
from tillwind.workspace import checkpoint

LEAF_POINTS = 64

_AXES = ("x", "y", "z")
_BITS_PER_LEVEL = 2
_MAX_DEPTH = 13
_TOLERANCE_KM = 1e-9


def nearest_within(
    origins: DataFrame, targets: DataFrame, join_keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Find the nearest `target` point with the same `join_keys` for each distinct `origin` point.

    `targets` must have one row per point and join key, with an `id`; ties go to the lowest id.
    Returns `join_keys`, `origin`, the target's columns and `distance_km`. Origins with no target
    within the radius are omitted.
    """
    max_chord_km = chord_km(radius_km) + _TOLERANCE_KM
    grid = _Grid(2 * max_chord_km)
    searches = origins
    for axis in _AXES:
        low, high = (
            grid.index(f"origin.{axis} {sign} {max_chord_km}D", 0) for sign in "-+"
        )
        searches = searches.withColumn(
            axis, F.expr(f"explode(sequence({low}, {high}))")
        )
    searches = searches.select(
        *join_keys, "origin", F.struct(*_AXES).alias("cell")
    ).filter(grid.meets_surface("cell"))
    matches = _search_grid(
        searches,
        targets,
        grid,
        join_keys,
        [*join_keys, "origin"],
        radius_km,
        any_will_do=False,
    )
    return deduplicate_by_key(matches, [*join_keys, "origin"], ["-distance_km", "-id"])


def proximity_edges(locations: DataFrame, radius_km: float) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as linking all locations at most `radius_km` apart.

    `locations` has an `id` and a `point`. Cells are small enough that all locations in a cell are linked,
    and two neighbouring cells need only one edge, so the edge count is linear in the number of locations.
    """
    grid = _Grid(chord_km(radius_km) / 1.75)
    locations = checkpoint(
        locations.distinct().withColumn("home", grid.cell("point", 0))
    )
    points = locations.groupBy("home", "point").agg(F.expr("min(id) AS id"))
    cells = locations.select("home").distinct()

    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    offsets_sql = ", ".join(
        "named_struct('dx', {}, 'dy', {}, 'dz', {})".format(*offset)
        for offset in forward_offsets
    )
    neighbours = (
        cells.selectExpr("home", f"inline(array({offsets_sql}))")
        .selectExpr(
            "home",
            "struct(home.x + dx AS x, home.y + dy AS y, home.z + dz AS z) AS cell",
        )
        .filter(grid.meets_surface("cell"))
        .join(cells.selectExpr("home AS cell"), "cell", "semi")
    )
    searches = checkpoint(
        salted_join(points, neighbours, ["home"]).selectExpr(
            "home", "cell AS neighbour", "id AS origin_id", "point AS origin", "cell"
        )
    )
    targets = points.selectExpr("point AS target", "id")
    matches = _search_grid(
        searches, targets, grid, [], ["home", "neighbour"], radius_km, any_will_do=True
    )
    cross_cell_edges = matches.groupBy("home", "neighbour").agg(
        F.expr("min(origin_id) AS a"), F.expr("min(id) AS b")
    )
    return union_by_name(
        [star_edges(locations, "id", ["home"]), cross_cell_edges.select("a", "b")]
    )


class _Grid:
    """Hierarchical grid of cubic cells. The side length is `side_km` at depth 0 and is divided by four per level."""

    def __init__(self, side_km: float):
        self.side_km = side_km

    def index(self, coordinate: str, depth: int) -> str:
        min_side_km = self.side_km / 2 ** (_BITS_PER_LEVEL * _MAX_DEPTH)
        return f"shiftright(floor(({coordinate}) / {min_side_km}D), {_BITS_PER_LEVEL * (_MAX_DEPTH - depth)})"

    def cell(self, point: str, depth: int) -> Column:
        return F.expr(
            "struct({})".format(
                ", ".join(f"{self.index(f'{point}.{a}', depth)} AS {a}" for a in _AXES)
            )
        )

    def meets_surface(self, cell: str) -> str:
        """Return a SQL predicate that prunes depth-0 cells entirely below or above the Earth's surface."""
        centre_norm = _vector_norm_sql(f"({cell}.{{0}} + 0.5D) * {self.side_km}D")
        return f"abs({centre_norm} - {EARTH_RADIUS_KM}D) <= {0.87 * self.side_km}D"


def _vector_norm_sql(component_template: str) -> str:
    """Return SQL for a vector's Euclidean norm, formatting `component_template` with each axis."""
    return "sqrt({})".format(
        " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
    )


def _search_grid(
    searches: DataFrame,
    targets: DataFrame,
    grid: _Grid,
    join_keys: Sequence[str],
    search_keys: Sequence[str],
    radius_km: float,
    any_will_do: bool,
) -> DataFrame:
    """Return origin-target pairs within the radius, including the closest pair per `search_keys` group.

    Each row of `searches` has an `origin` and a depth-0 `cell` to search. With `any_will_do`,
    a search stops early at the first pair guaranteed to be within the radius.
    """
    max_chord_km = chord_km(radius_km)
    search_cols = [column for column in searches.columns if column != "cell"]
    target_cols = [column for column in targets.columns if column not in join_keys]
    min_distance_sql = _vector_norm_sql(
        "greatest(low.{0} - origin.{0}, origin.{0} - high.{0}, 0D)"
    )
    sample_distance_sql = _vector_norm_sql("sample.target.{0} - origin.{0}")
    pairs = []
    for depth in range(_MAX_DEPTH + 1):
        indexed_targets = targets.withColumn("cell", grid.cell("target", depth))
        cell_stats = indexed_targets.groupBy(*join_keys, "cell").agg(
            F.expr(f"count(*) > {LEAF_POINTS} AS crowded"),
            F.expr(
                "struct({}) AS low".format(
                    ", ".join(f"min(target.{a}) AS {a}" for a in _AXES)
                )
            ),
            F.expr(
                "struct({}) AS high".format(
                    ", ".join(f"max(target.{a}) AS {a}" for a in _AXES)
                )
            ),
            F.expr(
                f"min_by(struct({', '.join(target_cols)}), xxhash64(target)) AS sample"
            ),
            F.collect_set(grid.cell("target", min(depth + 1, _MAX_DEPTH))).alias(
                "children"
            ),
        )
        candidates = checkpoint(
            salted_join(searches, cell_stats, [*join_keys, "cell"])
            .selectExpr(
                *search_cols,
                "cell",
                "crowded",
                "sample",
                "IF(crowded, children, NULL) AS children",
                f"{min_distance_sql} - {_TOLERANCE_KM}D AS at_least",
                f"{sample_distance_sql} AS to_sample",
            )
            .filter(f"at_least <= {max_chord_km}D")
        )
        if candidates.filter("crowded").isEmpty():
            pairs.append(
                salted_join(
                    candidates.select(*search_cols, "cell"),
                    indexed_targets,
                    [*join_keys, "cell"],
                )
            )
            break
        if depth == _MAX_DEPTH:
            pairs.append(
                many_to_many_join(
                    candidates.select(*search_cols, "cell"),
                    indexed_targets,
                    [*join_keys, "cell"],
                )
            )
            break

        best_distances = candidates.groupBy(*search_keys).agg(
            F.expr("min(to_sample) AS best")
        )
        is_resolved = (
            f"best < {max_chord_km - _TOLERANCE_KM}D" if any_will_do else "false"
        )
        candidates = checkpoint(
            salted_join(candidates, best_distances, search_keys).filter(
                f"IF({is_resolved}, to_sample = best, at_least <= best)"
            )
        )
        leaves = candidates.filter(f"NOT ({is_resolved}) AND NOT crowded").select(
            *search_cols, "cell"
        )
        pairs += [
            candidates.filter(is_resolved).select(*search_cols, "sample.*"),
            salted_join(leaves, indexed_targets, [*join_keys, "cell"]),
        ]
        dense_candidates = candidates.filter(f"NOT ({is_resolved}) AND crowded")
        if dense_candidates.isEmpty():
            break
        searches = dense_candidates.select(
            *search_cols, F.explode("children").alias("cell")
        )
        dense_cells = dense_candidates.select(*join_keys, "cell").distinct()
        targets = checkpoint(
            salted_join(
                indexed_targets, dense_cells, [*join_keys, "cell"], "semi"
            ).drop("cell")
        )
    return (
        union_by_name(pairs)
        .select(
            *search_cols,
            *target_cols,
            great_circle_km("origin", "target").alias("distance_km"),
        )
        .filter(f"distance_km <= {radius_km}D")
    )
