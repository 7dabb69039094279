"""Counties and towns that intersect each warning, written in SQL as an example spatial join for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galewire.functions.geometry import register_sql_functions
from galewire.plans import scope
from galewire.sources.tables import Sources

IMPACT_AREAS_SQL = """
WITH assets AS (
    SELECT id AS asset_id, max(geometry) AS geometry FROM {infrastructure}
    WHERE subtype = 'power' AND class IN ('power_tower', 'power_line', 'substation', 'generator')
    GROUP BY id
), warnings AS (
    SELECT product_id AS warning_id, max((updated_at, geometry, wfo, phenom)) AS latest FROM {weather_warnings}
    WHERE vtec_year = {year} AND sig = 'W' AND phenom IN ('SV', 'TO')
    GROUP BY product_id
), areas AS (
    SELECT id AS area_id, subtype AS area_subtype, names.primary AS area_name, region AS state_code, geometry
    FROM {division_areas}
    WHERE country = 'US' AND class = 'land' AND (subtype = 'locality' OR subtype = 'county' AND admin_level = 2)
),
a AS (SELECT asset_id, explode_outer(ST_Pieces(geometry)) AS piece FROM assets),
w AS (SELECT warning_id, latest.phenom, explode_outer(ST_Pieces(latest.geometry)) AS piece FROM warnings),
d AS (SELECT area_id, explode_outer(ST_Pieces(geometry)) AS piece FROM areas),
warned_areas AS (
    SELECT DISTINCT warning_id, phenom AS warning_type, area_id
    FROM w JOIN d ON w.piece.cell = d.piece.cell AND ST_PiecesMeet(w.piece, d.piece)
), assets_in_areas AS (
    SELECT asset_id, sort_array(collect_set(area_id)) AS area_ids
    FROM a JOIN d ON a.piece.cell = d.piece.cell AND ST_PiecesMeet(a.piece, d.piece)
    GROUP BY asset_id
), placed AS (
    -- Only an asset with several pieces can meet a warning twice. The others are counted without their ids.
    SELECT area_ids, if(size(pieces) > 1, asset_id, NULL) AS spanning_id, explode_outer(pieces) AS piece
    FROM (SELECT asset_id, area_ids, ST_Pieces(geometry) AS pieces FROM assets JOIN assets_in_areas USING (asset_id))
), warned_assets AS (
    SELECT warning_id, area_ids, if(spanning_id IS NULL, count(*), 1) AS assets
    FROM placed JOIN w ON placed.piece.cell = w.piece.cell AND ST_PiecesMeet(placed.piece, w.piece)
    GROUP BY warning_id, area_ids, spanning_id
), totals AS (
    SELECT area_id, count(*) AS assets FROM assets_in_areas LATERAL VIEW OUTER explode(area_ids) AS area_id
    GROUP BY area_id
), exposed AS (
    SELECT warning_id, area_id, sum(assets) AS assets FROM warned_assets LATERAL VIEW OUTER explode(area_ids) AS area_id
    GROUP BY warning_id, area_id
)
SELECT warning_id, warning_type, area_id, area_subtype, area_name, state_code,
    coalesce(totals.assets, 0) AS area_assets, coalesce(exposed.assets, 0) AS exposed_assets
FROM warned_areas
JOIN areas USING (area_id)
LEFT JOIN totals USING (area_id)
LEFT JOIN exposed USING (warning_id, area_id)
"""


def sql_warning_impact_areas(
    spark: SparkSession, data_dir: str, year: int = scope.YEAR
) -> DataFrame:
    """Return the counties and towns that intersect each warning, with total and exposed asset counts."""
    register_sql_functions(spark)
    sources = Sources(spark, data_dir)
    tables = {
        name: sources[name]
        for name in ("infrastructure", "weather_warnings", "division_areas")
    }
    return spark.sql(IMPACT_AREAS_SQL, year=year, **tables)
