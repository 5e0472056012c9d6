"""Geospatial jobs for weather locations."""

from pyspark.sql import DataFrame

from tillwind.functions.geo import VALID_COORDINATES, point
from tillwind.operators.components import connected_components
from tillwind.operators.proximity import nearest_within, proximity_edges
from tillwind.operators.ranking import deduplicate_by_key
from tillwind.operators.skew import salted_join
from tillwind.plans.weather.readings import CURRENT, parse_responses
from tillwind.workspace import checkpoint


def nearest_fallback(
    current_responses: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Match each failed current-weather response to its poll's nearest valid reading within `radius_km`, if any."""
    parsed = checkpoint(
        parse_responses(current_responses.filter(VALID_COORDINATES), CURRENT).select(
            "response_id",
            "queried_at",
            "postal_code",
            point().alias("point"),
            "temperature",
            "reason",
        )
    )
    failed = parsed.filter("reason IS NOT NULL").selectExpr(
        "response_id", "queried_at", "postal_code", "point AS origin"
    )
    valid_readings = parsed.filter("reason IS NULL").selectExpr(
        "queried_at", "point AS target", "response_id AS id", "temperature"
    )
    candidates = deduplicate_by_key(valid_readings, ["queried_at", "target"], ["-id"])
    nearest = nearest_within(
        failed.select("queried_at", "origin").distinct(),
        candidates,
        ["queried_at"],
        radius_km,
    )
    return salted_join(failed, nearest, ["queried_at", "origin"], "left").selectExpr(
        "response_id",
        "postal_code",
        "id AS donor_response_id",
        "distance_km",
        "temperature",
    )


def cluster_regions(locations: DataFrame, max_edge_km: float = 2.0) -> DataFrame:
    """Cluster postal codes into connected components with edges up to `max_edge_km`, labeled by their minimum code."""
    valid_locations = locations.filter(
        f"postal_code IS NOT NULL AND {VALID_COORDINATES}"
    ).withColumn("point", point())
    edges = proximity_edges(
        valid_locations.selectExpr("postal_code AS id", "point"), max_edge_km
    )
    return connected_components(
        valid_locations.selectExpr("postal_code AS node").distinct(), edges
    ).selectExpr("node AS postal_code", "component AS region", "size AS region_size")
