"""Column functions for WKB geometries and their Spark SQL registration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from galewire.functions.pieces import (
    BOUNDS,
    PIECE_SCHEMA,
    STORM_GRID,
    SINGLE_CELL_GRID,
    make_tessellate_udf,
    double_fields,
)
from galewire.functions.predicates import pieces_intersect
from galewire.functions.wkb import (
    LINE,
    POINT,
    POLYGON,
    TYPE_NAMES,
    GeometryBatch,
    to_list_array,
    offsets,
    decode_wkb,
    to_struct_array,
)

# All geometry types use GeoJSON MultiPolygon nesting: members, paths, vertices, [x, y].
COORDINATES_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))
SUMMARY_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("vertex_count", IntegerType()),
        *double_fields(*BOUNDS, "x", "y"),
    ]
)


def _summary_fields(batch: GeometryBatch) -> dict[str, pa.Array]:
    counts = batch.vertex_counts()
    first_vertex = offsets(counts)[:-1]
    coord_columns = [
        *batch.bounds(),
        np.append(batch.x, 0)[first_vertex],
        np.append(batch.y, 0)[first_vertex],
    ]
    return {
        "type": pa.array([None, *TYPE_NAMES]).take(batch.code),
        "vertex_count": pa.array(counts, pa.int32()),
        **{
            name: pa.array(column, mask=counts == 0)
            for name, column in zip((*BOUNDS, "x", "y"), coord_columns)
        },
    }


@arrow_udf(SUMMARY_SCHEMA)
def describe(values):
    """Return the GeoJSON type, vertex count, bounding box and first vertex (``x``, ``y``) of a WKB value.

    The type is null for null or malformed input. Coordinates are null if there are no vertices.
    """
    return to_struct_array(**_summary_fields(decode_wkb(values)))


@arrow_udf(StructType([*SUMMARY_SCHEMA, StructField("coordinates", COORDINATES_TYPE)]))
def decode(values):
    """Decode WKB into the :func:`describe` fields plus the coordinates in their stored order."""
    batch = decode_wkb(values)
    vertices = to_list_array(
        np.full(len(batch.x), 2), pa.array(np.column_stack([batch.x, batch.y]).ravel())
    )
    member_starts = np.flatnonzero(
        batch.opens_member | (np.diff(batch.row, prepend=-1) != 0)
    )
    members = to_list_array(
        np.diff(member_starts, append=len(batch.row)),
        to_list_array(batch.size, vertices),
    )
    coordinates = to_list_array(
        np.bincount(batch.row[member_starts], minlength=len(values)), members
    )
    return to_struct_array(**_summary_fields(batch), coordinates=coordinates)


def _as_bytes(numbers: np.ndarray, dtype: str) -> pa.Array:
    numbers = np.ascontiguousarray(numbers, dtype)
    fixed_width = pa.Array.from_buffers(
        pa.binary(numbers.itemsize), len(numbers), [None, pa.py_buffer(numbers)]
    )
    return fixed_width.cast(pa.binary())


def _concat_binary_lists(
    lists: pa.Array, items: pa.Array, include_count: np.ndarray
) -> pa.Array:
    """Concatenate the items of each list, prefixed with the item count where ``include_count`` is true."""
    sizes = _list_lengths(lists)
    prefix = pc.if_else(include_count, _as_bytes(sizes, "<u4"), b"")
    return pc.binary_join_element_wise(
        prefix, pc.binary_join(to_list_array(sizes, items), b""), b""
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _add_wkb_header(type_code: np.ndarray, payloads: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        b"\x01", _as_bytes(type_code, "<u4"), payloads, b""
    )


@arrow_udf(BinaryType())
def encode(types, coordinates):
    """Encode a type and coordinates from :func:`decode` as little-endian WKB; null if either is unknown."""
    type_code = pc.index_in(types, pa.array(TYPE_NAMES)).fill_null(-1).to_numpy() + 1
    members = coordinates.flatten()
    paths = members.flatten()
    vertices = paths.flatten()
    member_type = np.repeat((type_code - 1) % 3 + 1, _list_lengths(coordinates))
    coord_bytes = _as_bytes(vertices.flatten().to_numpy(zero_copy_only=False), "<f8")
    encoded = _concat_binary_lists(vertices, coord_bytes, np.zeros(len(vertices), bool))
    encoded = _concat_binary_lists(
        paths, encoded, np.repeat(member_type, _list_lengths(members)) != POINT
    )
    encoded = _add_wkb_header(
        member_type, _concat_binary_lists(members, encoded, member_type > LINE)
    )
    encoded = _concat_binary_lists(coordinates, encoded, type_code > POLYGON)
    empty_wkb = _add_wkb_header(
        type_code,
        pc.if_else(type_code == POINT, np.full(2, np.nan, "<f8").tobytes(), bytes(4)),
    )
    encoded = pc.if_else(
        _list_lengths(coordinates) == 0,
        empty_wkb,
        pc.if_else(type_code > POLYGON, _add_wkb_header(type_code, encoded), encoded),
    )
    return pc.if_else(pc.and_(type_code > 0, coordinates.is_valid()), encoded, None)


def geojson_sql(geometry: str) -> str:
    """Build SQL that serializes a decoded geometry as GeoJSON, yielding null for null or malformed input."""
    coords = f"{geometry}.coordinates"
    return f"""concat('{{"type":"', {geometry}.type, '","coordinates":', CASE
        WHEN {geometry}.vertex_count = 0 THEN '[]'
        WHEN {geometry}.type = 'Point' THEN to_json({coords}[0][0][0])
        WHEN {geometry}.type IN ('LineString', 'MultiPoint') THEN to_json(flatten(flatten({coords})))
        WHEN {geometry}.type IN ('Polygon', 'MultiLineString') THEN to_json(flatten({coords}))
        ELSE to_json({coords})
    END, '}}')"""


def sql_type_name(geometry: Column) -> Column:
    """Return the SQL type name (``ST_Point``, ``ST_MultiPolygon``, etc.) of a described or decoded geometry."""
    return concat(lit("ST_"), geometry["type"])


def is_null_or_empty(geometry: Column | str) -> Column:
    """Check whether a geometry is null, empty or malformed."""
    return describe(geometry)["vertex_count"] == 0


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``ST_Intersects``, ``ST_GeometryType``, ``ST_AsGeoJSON`` and WKB join helpers in this session.

    ``ST_Intersects`` returns null for a null geometry and false for an empty or malformed one. It tests
    geometries already paired in a row. For a spatial join, tessellate both sides with ``ST_Pieces``
    and use the cell as the join key. This equi-join is as exact as ``ST_Intersects``::

        WITH a AS (SELECT id, explode_outer(ST_Pieces(geometry)) AS piece FROM roads),
             b AS (SELECT id, explode_outer(ST_Pieces(geometry)) AS piece FROM floods)
        SELECT DISTINCT a.id, b.id
        FROM a JOIN b ON a.piece.cell = b.piece.cell AND ST_PiecesMeet(a.piece, b.piece)
    """
    spark.udf.register("galewire_describe", describe)
    spark.udf.register("galewire_decode", decode)
    spark.udf.register("galewire_pieces", make_tessellate_udf(SINGLE_CELL_GRID))
    spark.udf.register("ST_Pieces", make_tessellate_udf(STORM_GRID))
    piece_type = PIECE_SCHEMA.simpleString()
    definitions = [
        f"ST_PiecesMeet(p {piece_type}, q {piece_type}) RETURNS BOOLEAN RETURN {pieces_intersect('p.', 'q.')}",
        f"""ST_Intersects(a BINARY, b BINARY) RETURNS BOOLEAN RETURN CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN
            array_max(zip_with(galewire_pieces(a), galewire_pieces(b), (p, q) -> {pieces_intersect("p.", "q.")})) <=> true
        END""",
        "ST_GeometryType(geometry BINARY) RETURNS STRING RETURN concat('ST_', galewire_describe(geometry).type)",
        f"""ST_AsGeoJSON(geometry BINARY) RETURNS STRING
            RETURN transform(array(galewire_decode(geometry)), shape -> {geojson_sql("shape")})[0]""",
    ]
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
