"""Parse and serialize GeoJSON Features and FeatureCollections with Spark's JSON functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    repeat,
    stack,
    struct,
    to_json,
    transform,
    when,
)

from galewire.functions.geometry import COORDINATES_TYPE, decode, encode, geojson_sql
from galewire.operators.sizing import checkpoint, quoted
from galewire.operators.skew import broadcast_or_salted_join
from galewire.sources.files import Location

_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "]}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "end of document"
_PART_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the ``.geojson`` files in ``paths`` as ``file_path`` and ``content_text`` columns."""
    files_df = spark.read.text(
        list(paths),
        wholetext=True,
        pathGlobFilter="*.geojson",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "_metadata.file_path AS file_path", "value AS content_text"
    )


def parse_collections(files_df: DataFrame) -> DataFrame:
    """Replace ``content_text`` with a ``features`` array of JSON strings, or a rejection reason in ``fault``."""
    # Spark's parser ignores trailing content and returns partial results for malformed JSON. Wrap the document
    # in an array with a sentinel, which parses as the second element only if the text is exactly one JSON value.
    wrapped_json = concat(
        lit("["), "content_text", lit(f',{{"type":"{_END_MARKER}"}}]')
    )
    values = from_json(
        wrapped_json,
        "array<struct<type:string, features:array<string>>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = files_df.select("*", explode(array(values)).alias("_values"))
    error_sql = f"""CASE
        WHEN content_text IS NULL THEN 'no_content'
        WHEN NOT (array_size(_values) = 2 AND get(_values, 1).type = '{_END_MARKER}') <=> true THEN 'malformed'
        WHEN NOT _values[0].type <=> 'FeatureCollection' THEN 'not_a_feature_collection'
        WHEN _values[0].features IS NULL THEN 'no_features_array'
    END"""
    passthrough_columns = files_df.drop("content_text").columns
    return parsed_df.selectExpr(
        *passthrough_columns,
        f"{error_sql} AS fault",
        "if(fault IS NULL, _values[0].features, NULL) AS features",
    )


def explode_features(collections_df: DataFrame) -> DataFrame:
    """Explode valid collections into one row per Feature, with its ``feature_index`` and ``feature`` JSON."""
    features = posexplode(coalesce("features", array())).alias(
        "feature_index", "feature"
    )
    return collections_df.select(
        *collections_df.drop("fault", "features").columns, features
    )


def parse_features(df: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    """Parse the ``feature`` JSON, adding the declared ``properties``, ``geometry_type`` and WKB ``geometry``."""
    fields = ", ".join(f"{quoted(name)}: {dtype}" for name, dtype in properties.items())
    schema = f"geometry struct<type: string, coordinates: string>, properties struct<{fields}>"
    parsed_df = df.select(
        "*",
        explode(array(from_json("feature", schema, _STRICT_JSON_OPTIONS))).alias(
            "_feature"
        ),
    )
    geometry_type = col("_feature.geometry.type")
    coordinates_json = col("_feature.geometry.coordinates")
    geometry = encode(
        geometry_type, _parse_coordinates(geometry_type, coordinates_json)
    )
    return parsed_df.select(
        *df.columns,
        "_feature.properties.*",
        geometry_type.alias("geometry_type"),
        geometry.alias("geometry"),
    )


def _parse_coordinates(geometry_type: Column, coordinates_json: Column) -> Column:
    """Normalize coordinates of any depth to nested arrays of members, paths and [x, y] vertices, dropping altitude."""
    missing_levels = (
        when(geometry_type == "Point", 3)
        .when(geometry_type.isin("LineString", "MultiPoint"), 2)
        .when(geometry_type.isin("Polygon", "MultiLineString"), 1)
        .otherwise(0)
    )
    wrapped_json = concat(
        repeat(lit("["), missing_levels),
        coordinates_json,
        repeat(lit("]"), missing_levels),
    )
    coordinates = from_json(wrapped_json, COORDINATES_TYPE, _STRICT_JSON_OPTIONS)
    members = (
        when(
            geometry_type == "MultiPoint",
            transform(coordinates[0][0], lambda vertex: array(array(vertex))),
        )
        .when(
            geometry_type == "MultiLineString",
            transform(coordinates[0], lambda path: array(path)),
        )
        .otherwise(coordinates)
    )

    def to_2d(vertex: Column) -> Column:
        return array(get(vertex, 0), get(vertex, 1))

    return transform(
        members, lambda member: transform(member, lambda path: transform(path, to_2d))
    )


def to_features(
    df: DataFrame, properties: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row to GeoJSON, returning ``passthrough_columns``, ``feature`` and ``vertex_count``.

    Null properties and geometries with no vertices become JSON null.
    """
    properties_json = to_json(struct(*properties), {"ignoreNullFields": "false"})
    decoded_df = df.select(
        *passthrough_columns,
        properties_json.alias("_properties"),
        decode("geometry").alias("_shape"),
    )
    geometry_sql = f"if(_shape.vertex_count = 0, 'null', {geojson_sql('_shape')})"
    feature_sql = f"""concat('{{"type":"Feature","geometry":', {geometry_sql}, ',"properties":', _properties, '}}')"""
    return decoded_df.selectExpr(
        *passthrough_columns, f"{feature_sql} AS feature", "_shape.vertex_count"
    )


def write_keyed_collections(
    features_df: DataFrame, keys_df: DataFrame, folder: str
) -> None:
    """Overwrite a Parquet folder with one FeatureCollection per row of ``keys_df``, including empty collections.

    Collections are split into parts of bounded size so that large ones are written by multiple tasks.
    Files are sorted by key to enable data skipping on lookups.
    """
    (key,) = keys_df.columns
    checkpointed_df = checkpoint(features_df)
    part_counts_df = checkpointed_df.groupBy(key).agg(
        ceil(F.sum(octet_length("feature")) / _PART_BYTES).alias("parts")
    )
    joined_df = broadcast_or_salted_join(
        checkpointed_df.unionByName(keys_df, allowMissingColumns=True),
        part_counts_df.filter("parts > 1"),
        key,
        "left",
    )
    parts_df = joined_df.groupBy(
        key, expr("pmod(xxhash64(feature), coalesce(parts, 1)) AS part")
    ).agg(
        count("feature").alias("feature_count"),
        expr("coalesce(sum(vertex_count), 0) AS vertex_count"),
        array_join(collect_list("feature"), ",").alias("features"),
    )
    parts_df.sortWithinPartitions(key, "part").write.parquet(folder, "overwrite")


def read_keyed_collections(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Return the counts and reassembled ``document`` for each key. Key filters are pushed down to the scan."""
    features = array_join(collect_list(nullif("features", lit(""))), ",")
    return (
        spark.read.parquet(folder)
        .groupBy(key)
        .agg(
            F.sum("feature_count").alias("feature_count"),
            F.sum("vertex_count").alias("vertex_count"),
            concat(lit(_OPENING), features, lit(_CLOSING)).alias("document"),
        )
    )


def write_feature_lines(features_df: DataFrame, folder: str) -> None:
    """Overwrite a folder with newline-delimited GeoJSON Features. This format scales to exports of any size."""
    features_df.select("feature").write.mode("overwrite").text(folder, lineSep="\n")


def read_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n").toDF("feature")


def write_collection_file(features_df: DataFrame, folder: str, file_name: str) -> int:
    """Write or replace a single FeatureCollection file and return its size in bytes.

    Features are serialized in parallel; one task then streams them to the file without holding them all in memory.
    """
    spark = features_df.sparkSession
    header_footer_df = spark.range(1, numPartitions=1).select(
        stack(*map(lit, (2, 0, _OPENING, 2, _CLOSING)))
    )
    lines_df = features_df.select(lit(1).alias("place"), "feature").union(
        header_footer_df
    )
    sorted_df = lines_df.repartition(1).sortWithinPartitions("place")
    numbered_df = sorted_df.withColumn("line", monotonically_increasing_id())
    text_df = numbered_df.selectExpr(
        "concat(if(place = 1 AND line > 1, ',', ''), feature)"
    )
    target = Location(spark, folder)
    with target.staging() as staging:
        text_df.write.option("maxRecordsPerFile", 0).text(f"{staging.path}/text")
        (part_file,) = staging.matches("text/part-*")
        (staging / part_file).publish_as(target / file_name)
    return (target / file_name).size()
