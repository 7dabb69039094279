"""Spatial analysis jobs beyond basic exposure: tagging, intersections, lengths, areas and distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, least, when

from galewire.functions.geometry import describe, register_sql_functions
from galewire.functions.pieces import Grid
from galewire.operators import overlay
from galewire.operators.contacts import self_intersection_pairs
from galewire.operators.coverage import coverage_fractions
from galewire.operators.nearest import nearest_site_outside_group
from galewire.operators.sizing import checkpoint
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import (
    index_shapes,
    deduplicate_by_key,
    spatial_join,
)
from galewire.plans import scope
from galewire.sources.tables import Sources

# Computing a clipped length costs more than an intersection test, so smaller grid cells perform better.
LENGTH_GRID = Grid(level=4)
NEAR_MISS_DEGREES = 0.05
# Lengths and area fractions below this tolerance are treated as boundary contact and reported as 0.
EPSILON = 0.000001


def _zero_if_negligible(value: Column) -> Column:
    return when(value < EPSILON, 0.0).otherwise(value)


def features_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each map feature with every administrative area it intersects."""
    sources = Sources(spark, data_dir)
    features = sources["infrastructure"].selectExpr(
        "id AS asset_id", "class AS asset_class", "geometry"
    )
    areas = sources["division_areas"].selectExpr(
        "id AS division_id", "subtype AS division_subtype", "geometry"
    )
    return spatial_join(features, areas)


def asset_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of intersecting power assets, such as towers on lines, lines at substations and crossings.

    Also registers the same predicate in the session as ``ST_Intersects`` for ad hoc SQL queries.
    """
    register_sql_functions(spark)
    power_assets = Sources(spark, data_dir)["infrastructure"].filter(
        "subtype = 'power'"
    )
    return self_intersection_pairs(power_assets.select("id", "class", "geometry"), "id")


def asset_shape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edited geometry with the current one to distinguish refinements from relocations."""
    register_sql_functions(spark)
    sources = Sources(spark, data_dir)
    changes_df = sources["infrastructure_changes"].selectExpr(
        "change_id", "id", "geometry AS edited"
    )
    current_df = deduplicate_by_key(
        sources["infrastructure"].select("id", "geometry"), "id"
    )
    joined_df = broadcast_or_salted_join(
        current_df,
        changes_df.dropDuplicates(["change_id"]),
        "id",
        where=expr("edited != geometry"),
    )
    return joined_df.selectExpr(
        "change_id",
        "id AS asset_id",
        "ST_GeometryType(geometry) AS old_type",
        "ST_GeometryType(edited) AS new_type",
        "ST_Intersects(geometry, edited) AS stays_in_touch",
        "ST_AsGeoJSON(edited) AS geojson",
    )


def line_exposed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each power line's length in km inside each warning, since a long line may barely overlap it."""
    sources = Sources(spark, data_dir)
    lines = scope.assets(sources, ["power_line"]).select("asset_id", "geometry")
    flagged_lines = lines.withColumn(
        "is_line", describe("geometry")["type"].endswith("LineString")
    )
    # Checkpoint before filtering and clipping so each task needs one Python worker instead of several chained ones.
    lines = (
        checkpoint(overlay.with_length(flagged_lines, "line_km"))
        .filter("is_line")
        .drop("is_line")
    )
    warning_index = index_shapes(
        scope.warnings(sources).select("warning_id", "geometry"), LENGTH_GRID
    )
    exposed_km = _zero_if_negligible(least("inside_km", "line_km")).alias("exposed_km")
    return overlay.lengths_inside(lines, warning_index, "asset_id").select(
        "asset_id", "warning_id", "line_km", exposed_km
    )


def tornado_near_misses(
    spark: SparkSession, data_dir: str, max_distance: float = NEAR_MISS_DEGREES
) -> DataFrame:
    """Find lines and substations just outside an observed tornado's warning polygon, for inspection."""
    sources = Sources(spark, data_dir)
    grid_assets = scope.assets(sources, scope.GRID_CLASSES).select(
        "asset_id", "asset_class", "geometry"
    )
    tornadoes = scope.observed_tornadoes(sources).select("warning_id", "geometry")
    near_misses = overlay.disjoint_pairs_within_distance(
        grid_assets, tornadoes, "asset_id", max_distance
    )
    return near_misses.selectExpr(
        "warning_id", "asset_id", "asset_class", "distance AS distance_deg"
    )


def warning_state_area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each warning to states by area to avoid double counting warnings that cross a border."""
    sources = Sources(spark, data_dir)
    warnings_df = checkpoint(scope.warnings(sources).select("warning_id", "geometry"))
    states = scope.states(sources).drop("state_name")
    pairs = checkpoint(scope.join_warnings_to_areas(warnings_df, states))
    return overlay.area_overlap_fractions(
        pairs, warnings_df, states.drop("state_code")
    ).select(
        *pairs.columns,
        count("*")
        .over(Window.partitionBy("warning_id"))
        .cast("int")
        .alias("states_touched"),
        _zero_if_negligible(col("share")).alias("area_share"),
    )


def county_warned_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each county's area covered by each warning type, counting overlaps once."""
    sources = Sources(spark, data_dir)
    counties = scope.select_counties(sources)
    warnings_df = scope.warnings(sources).selectExpr(
        "warning_id", "warning_type", "geometry AS cover", "geometry"
    )
    boundaries = counties.drop("state_code")
    county_warnings = scope.join_warnings_to_areas(warnings_df, boundaries).selectExpr(
        "county_id", "warning_type", "cover AS geometry"
    )
    coverage_df = coverage_fractions(
        boundaries, checkpoint(county_warnings), ["warning_type"]
    )
    return coverage_df.join(counties.drop("geometry"), "county_id").selectExpr(
        "county_id",
        "state_code",
        "warning_type",
        "covers AS warning_count",
        "share AS warned_share",
    )


def nearest_unexposed_substation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each substation in an observed tornado's warning, find the nearest fallback substation outside it."""
    sources = Sources(spark, data_dir)
    substations = scope.assets(sources, ["substation"]).select("asset_id", "geometry")
    pairs = scope.exposure_pairs(
        substations, scope.observed_tornadoes(sources), "warning_id"
    )
    sites = scope.with_first_vertex(
        deduplicate_by_key(substations, "asset_id")
    ).selectExpr("asset_id AS site", "x", "y")
    fallbacks = nearest_site_outside_group(
        pairs.selectExpr("warning_id AS group", "asset_id AS site"), sites
    )
    return fallbacks.toDF("warning_id", "asset_id", "fallback_id", "distance_deg")
