"""Shared filters and helpers that define the assets, warnings, states and counties used by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, expr

from galewire.functions.geometry import describe
from galewire.functions.times import time_slots_between
from galewire.operators.sizing import checkpoint, repartition_if_small
from galewire.operators.spatial_join import (
    BOUNDARY_GRID,
    Key,
    ShapeIndex,
    index_shapes,
    intersecting_pairs,
    intersecting_pairs_with_duplicates,
    aggregate_matches,
)
from galewire.operators.versions import max_row_per_key
from galewire.session import run_concurrently
from galewire.sources.placed import CellBucketedTable
from galewire.sources.tables import COLUMNS, Sources, to_ddl_schema

# Default run parameters.
YEAR = 2026
WARNING_TYPES = ("SV", "TO")
ASSET_CLASSES = ("power_tower", "power_line", "substation", "generator")
# Asset classes shown in maps and alerts.
GRID_CLASSES = ("power_line", "substation")

# The standard region sets.
HOME_STATE = "US-IL"
MIDWEST = (
    "US-IL",
    "US-IN",
    "US-IA",
    "US-MO",
    "US-WI",
    "US-MI",
    "US-OH",
    "US-KY",
    "US-MN",
    "US-TN",
)
EAST_COAST = tuple(
    "US-ME US-NH US-MA US-RI US-CT US-NY US-NJ US-DE US-MD US-DC US-VA US-NC US-SC US-GA US-FL".split()
)

# SQL predicates for filtering warnings.
IS_TORNADO = "warning_type = 'TO'"
IS_THUNDERSTORM = "warning_type = 'SV'"
IS_OBSERVED_TORNADO = "warning_type = 'TO' AND tornado_tag = 'OBSERVED'"
HAS_VALID_PERIOD = "issued < expired"

# Maps warning archive column names to output column names.
WARNING_COLUMN_MAPPING = {
    "product_id": "warning_id",
    "phenom": "warning_type",
    "windtag": "wind_tag",
    "hailtag": "hail_tag",
    "tornadotag": "tornado_tag",
    "damagetag": "damage_tag",
}
WARNING_SCHEMA = to_ddl_schema(COLUMNS["weather_warnings"], WARNING_COLUMN_MAPPING)


def in_force_at(timestamp_expr: str) -> Column:
    """Return a predicate for warnings active at a timestamp (``issued`` inclusive, ``expired`` exclusive)."""
    return expr(f"issued <= {timestamp_expr} AND {timestamp_expr} < expired")


def count_where(condition: str, name: str) -> Column:
    return expr(f"count_if({condition})").alias(name)


def as_assets(features: DataFrame) -> DataFrame:
    """Project map features to the asset schema. Spatial joins drop ``geometry`` but keep ``asset_geometry``."""
    return features.selectExpr(
        "id AS asset_id",
        "class AS asset_class",
        "names.primary AS asset_name",
        "operator_id",
        "geometry AS asset_geometry",
        "geometry",
    )


def select_assets(
    features: DataFrame, classes: Sequence[str] | None = ASSET_CLASSES
) -> DataFrame:
    """Select power assets of the given classes, or of all classes if ``None``. Does not deduplicate."""
    power_features = features.filter("subtype = 'power'")
    return as_assets(
        power_features
        if classes is None
        else power_features.filter(col("class").isin(*classes))
    )


def assets(
    sources: Sources, classes: Sequence[str] | None = ASSET_CLASSES
) -> DataFrame:
    return select_assets(sources["infrastructure"], classes)


def with_first_vertex(rows: DataFrame) -> DataFrame:
    """Add the ``x`` and ``y`` of each geometry's first vertex, dropping rows with no vertices."""
    # The explode blocks predicate pushdown, which would otherwise decode the geometry twice.
    described_df = rows.withColumn("_shape", explode(array(describe("geometry"))))
    return described_df.filter("_shape.vertex_count > 0").select(
        *rows.columns, "_shape.x", "_shape.y"
    )


def as_warnings(archive: DataFrame) -> DataFrame:
    """Rename warning archive columns to their output names."""
    return archive.withColumnsRenamed(WARNING_COLUMN_MAPPING)


def with_archive_names(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {
            output_col: source_col
            for source_col, output_col in WARNING_COLUMN_MAPPING.items()
        }
    )


def select_warnings(
    archive: DataFrame,
    year: int | None = YEAR,
    types: Sequence[str] = WARNING_TYPES,
    significance: str = "W",
) -> DataFrame:
    """Select all versions of warnings of the given types for one product year, or for all years if ``None``."""
    filtered_df = archive.filter(
        (col("sig") == significance) & col("phenom").isin(*types)
    )
    return as_warnings(
        filtered_df if year is None else filtered_df.filter(col("vtec_year") == year)
    )


def warning_rows(
    sources: Sources, year: int | None = YEAR, types: Sequence[str] = WARNING_TYPES
) -> DataFrame:
    return select_warnings(sources["weather_warnings"], year, types)


def get_latest_versions(
    rows: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return each product's latest version by ``updated_at``, breaking ties by geometry, then by the other columns."""
    return max_row_per_key(
        repartition_if_small(rows, "warning_id"),
        [*within, "warning_id"],
        ["updated_at", "geometry"],
        *extra_aggs,
    )


def warnings(
    sources: Sources, year: int | None = YEAR, types: Sequence[str] = WARNING_TYPES
) -> DataFrame:
    return get_latest_versions(warning_rows(sources, year, types))


def observed_tornadoes(sources: Sources, year: int = YEAR) -> DataFrame:
    return get_latest_versions(warning_rows(sources, year).filter(IS_OBSERVED_TORNADO))


def explode_time_slots(warned: DataFrame, *columns: str) -> DataFrame:
    """Return one row per warning and active time ``slot``, with its timestamps, geometry and the given columns."""
    slots = explode(time_slots_between("issued", "expired")).alias("slot")
    return warned.filter(HAS_VALID_PERIOD).select(
        *columns, "issued", "expired", slots, "geometry"
    )


def _select_land_areas(sources: Sources, subtype: str, level: int) -> DataFrame:
    return sources["division_areas"].filter(
        f"country = 'US' AND subtype = '{subtype}' AND admin_level = {level} AND class = 'land'"
    )


def select_states(sources: Sources) -> DataFrame:
    return _select_land_areas(sources, "region", 1)


def states(sources: Sources, codes: Sequence[str] | None = None) -> DataFrame:
    states_df = (
        select_states(sources)
        if codes is None
        else select_states(sources).filter(col("region").isin(*codes))
    )
    return states_df.selectExpr(
        "id AS state_id",
        "names.primary AS state_name",
        "region AS state_code",
        "geometry",
    )


def find_unmatched_codes(sources: Sources, codes: Sequence[str]) -> dict[str, int]:
    """Return the match count for each code that does not match exactly one state."""
    match_counts = dict(states(sources, codes).groupBy("state_code").count().collect())
    return {
        code: match_counts.get(code, 0) for code in codes if match_counts.get(code) != 1
    }


class UnknownState(ValueError):
    """Raised when a job is given a code that matches no state."""


def require_state(sources: Sources, code: str) -> None:
    """Fail fast on an unknown state code so a typo cannot overwrite valid output with an empty result."""
    if states(sources, [code]).isEmpty():
        raise UnknownState(f"No state has the code {code!r}.")


def select_counties(sources: Sources) -> DataFrame:
    return _select_land_areas(sources, "county", 2).selectExpr(
        "id AS county_id", "region AS state_code", "geometry"
    )


def build_state_index(
    sources: Sources, codes: Sequence[str] | None = None
) -> ShapeIndex:
    """Build a spatial index of state boundaries, excluding states with a null code."""
    boundaries = (
        states(sources, codes)
        .filter("state_code IS NOT NULL")
        .select("state_code", "geometry")
    )
    return index_shapes(
        repartition_if_small(boundaries) if codes is None else boundaries, BOUNDARY_GRID
    )


def join_warnings_to_areas(warned: DataFrame, areas: DataFrame) -> DataFrame:
    """Join warnings to intersecting administrative areas, keeping attributes of both. Expects one row per product."""
    return intersecting_pairs(
        warned,
        index_shapes(repartition_if_small(areas), BOUNDARY_GRID),
        "warning_id",
        many_points=False,
    )


def with_state_codes(warned: DataFrame, state_index: ShapeIndex) -> DataFrame:
    """Return one row per distinct warning row and intersecting ``state_code``."""
    warnings_df = warned.withColumn("outline", col("geometry"))
    warnings_by_state = intersecting_pairs(
        warnings_df,
        state_index,
        warnings_df.drop("geometry").columns,
        many_points=False,
    )
    return warnings_by_state.withColumnRenamed("outline", "geometry")


def materialize_assets_by_state(rows: DataFrame, state_index: ShapeIndex) -> DataFrame:
    """Checkpoint each asset with every intersecting ``state_code``. Deduplication is left to the next join."""
    return checkpoint(
        intersecting_pairs_with_duplicates(rows, state_index, "asset_id")
    ).withColumn("geometry", col("asset_geometry"))


def load_run_inputs(
    sources: Sources,
    codes: Sequence[str],
    year: int = YEAR,
    types: Sequence[str] = WARNING_TYPES,
    classes: Sequence[str] = ASSET_CLASSES,
) -> tuple[ShapeIndex, DataFrame, DataFrame]:
    """Load the boundary index for the given states, plus the warning and asset rows near their extent."""
    state_index, _ = run_concurrently(
        sources.spark,
        lambda: build_state_index(sources, codes),
        lambda: (sources["weather_warnings"], sources["infrastructure"]),
    )
    archive, features = (
        sources.around(table, state_index.extent)
        for table in ("weather_warnings", "infrastructure")
    )
    return (
        state_index,
        select_warnings(archive, year, types),
        select_assets(features, classes),
    )


def select_with_geometry(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, ignoring any that are missing, plus ``geometry``."""
    return rows.select(*(name for name in rows.columns if name in columns), "geometry")


def exposure_pairs(
    exposed: DataFrame | CellBucketedTable,
    warned: DataFrame,
    *columns: str,
    key: Key = "asset_id",
    where: Column | None = None,
) -> DataFrame:
    """Return one row per intersecting asset ID and warning row, with ``asset_id`` and ``columns`` from either side.

    ``key`` and ``where`` are passed to the spatial join. Rows sharing a key must be exact duplicates.
    A ``CellBucketedTable`` uses its own key and is only scanned near the given warnings.
    """
    warning_index = index_shapes(select_with_geometry(warned, columns))
    if missing_cols := set(columns) - {*exposed.columns, *warned.columns}:
        raise ValueError(
            f"Neither the assets nor the warnings have the columns {sorted(missing_cols)}."
        )
    if isinstance(exposed, CellBucketedTable):
        return exposed.pairs(warning_index, columns, where)
    return intersecting_pairs(
        select_with_geometry(exposed, ["asset_id", *columns]),
        warning_index,
        key,
        where,
        exact_copies=True,
    )


def build_national_pairs(sources: Sources, *columns: str) -> DataFrame:
    """Build nationwide exposure pairs from the default assets and the latest versions of the default warnings."""
    return exposure_pairs(assets(sources), warnings(sources), *columns)


def count_exposures_per_asset(
    exposed: DataFrame, warned: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return one row per asset with the given columns and its ``exposures`` and ``tornado_exposures`` counts."""
    return aggregate_matches(
        exposed.select("asset_id", *columns, "geometry"),
        index_shapes(warned.selectExpr(f"{IS_TORNADO} AS is_tornado", "geometry")),
        "asset_id",
        count("is_tornado").alias("exposures"),
        count_where("is_tornado", "tornado_exposures"),
        exact_copies=True,
    )


def aggregate_pair_counts(pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``exposures``, distinct ``exposed_assets`` and ``distinct_warnings`` per group."""
    grouping_sets = pairs.groupingSets(
        [[*group_cols, "asset_id"], [*group_cols, "warning_id"]],
        *group_cols,
        "asset_id",
        "warning_id",
    )
    return (
        grouping_sets.agg(count("*").alias("pairs"))
        .groupBy(*group_cols)
        .agg(
            expr("sum(pairs) FILTER (WHERE asset_id IS NOT NULL) AS exposures"),
            count("asset_id").alias("exposed_assets"),
            count("warning_id").alias("distinct_warnings"),
        )
    )
