"""Tests for source, table, GeoParquet and GeoJSON I/O: round trips, overwrites and interrupted writes."""

from __future__ import annotations

import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, rpad

from galewire.operators.spatial_join import index_shapes
from galewire.plans.quality import ingest_source
from galewire.plans.state_analysis import StateAnalysis
from galewire.sources import geojson, geoparquet
from galewire.sources.catalog import read_table, replace_table
from galewire.sources.partitioned import PartitionedTable
from galewire.sources.tables import COLUMNS, Sources
from galewire.sources.tiled import TiledTable
from galewire.sources.versioned import VersionedTable
from tests.compare import (
    assert_rows_equal,
    assert_geo_metadata_matches,
    read_folder_contents,
    get_executed_plan,
    collect_rows,
)
from tests.made_up import utc
from tests.shapes import box, line, parse, point, wkb


def test_source_read_by_name_or_path_conforms_to_declared_schema(
    spark, sources, tmp_path
):
    archive = sources["weather_warnings"].drop("wfo", "updated_at").limit(1)
    nonconforming_df = archive.withColumns(
        {
            "issued": expr("TIMESTAMP_NTZ '2026-03-08 02:30:00'"),
            "windtag": lit(60),
            "x": lit(1),
        }
    )
    nonconforming_df = nonconforming_df.toDF(*map(str.upper, nonconforming_df.columns))
    replace_table(nonconforming_df, "spark_catalog.open_data.archive")
    nonconforming_df.write.parquet(str(tmp_path / "archive"))
    for location in ("spark_catalog.open_data.archive", str(tmp_path / "archive")):
        actual = Sources(spark, locations={"weather_warnings": location})[
            "weather_warnings"
        ]
        assert actual.dtypes == list(COLUMNS["weather_warnings"].items())
        assert collect_rows(actual.select("issued", "windtag", "wfo")) == [
            (utc(2026, 3, 8, 2, 30), 60.0, None)
        ]


def test_missing_columns_and_locations_raise_descriptive_errors(spark, made_up_dir):
    with pytest.raises(
        ValueError, match="lacks the required columns: country, region, admin_level"
    ):
        Sources(
            spark,
            made_up_dir,
            {"division_areas": f"{made_up_dir}/infrastructure.parquet"},
        )["division_areas"]
    with pytest.raises(ValueError, match="infrastructure"):
        Sources(spark)["infrastructure"]


def test_bbox_filter_is_pushed_down_without_changing_results(
    spark, sources, made_up_dir, expected, tmp_path
):
    usable_df = ingest_source(sources, "infrastructure", str(tmp_path)).filter(
        "outcome = 'usable'"
    )
    geoparquet.write_layer(
        usable_df.select(*COLUMNS["infrastructure"]), f"{tmp_path}/layer"
    )
    for location, pushed_filter in (
        ("infrastructure", "GreaterThanOrEqual(xmax,"),
        ("layer", "GreaterThanOrEqual(bbox.xmax,"),
    ):
        bbox_sources = Sources(
            spark, made_up_dir, {"infrastructure": f"{tmp_path}/{location}"}
        )
        nearby_df = bbox_sources.around("infrastructure", (-90.0, 40.0, -89.0, 41.0))
        assert pushed_filter in get_executed_plan(nearby_df, "formatted")
        assert 0 < nearby_df.count() < usable_df.count()
        assert_rows_equal(StateAnalysis(bbox_sources).assets(), expected.state_assets())


def test_replace_table_overwrites_existing_and_recreates_dropped_table(spark):
    name = "spark_catalog.forgetful.numbers"
    replace_table(spark.range(5), name)
    replace_table(spark.range(3).toDF("renamed"), name)
    assert read_table(spark, name).columns == ["renamed"]
    spark.sql(f"DROP TABLE {name}")
    replace_table(spark.range(2), name)
    assert_rows_equal(read_table(spark, name), [(0,), (1,)])


def test_replace_table_preserves_data_on_failure_and_overwrites_on_success(spark):
    name = "spark_catalog.careful.numbers"
    replace_table(spark.range(2), name)
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            ),
            name,
        )
    assert_rows_equal(read_table(spark, name), [(0,), (1,)])
    replace_table(spark.range(5, 7), name)
    assert_rows_equal(read_table(spark, name), [(5,), (6,)])


def test_large_versioned_table_compacts_and_pushes_down_lookups(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], compact_after=3
    )
    table.replace(0, spark.range(100_000).selectExpr("id AS key", "0L AS value"))
    for version in range(1, 5):
        table.merge(version, spark.createDataFrame([(version, 7)], table.schema))
    actual = table.look_up(
        spark.createDataFrame([(2,), (99_999,)], "key bigint"), "key"
    )
    assert_rows_equal(actual, [(2, 7), (99_999, 0)])
    assert len({path.rsplit("/", 1)[0] for path in actual.inputFiles()}) <= 3
    assert "In(key, [" in get_executed_plan(actual)
    assert table.look_up(spark.range(0, 9000, 3).toDF("key"), "key").count() == 3000


def test_replace_overwrites_only_listed_partitions_even_with_no_rows(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "value int, part string", "part")
    assert table.read().isEmpty()
    table.replace(
        ["a/b", "", "kept"],
        spark.createDataFrame([(1, "a/b"), (2, ""), (3, "kept")], table.schema),
    )
    assert_rows_equal(table.read(), [(1, "a/b"), (2, ""), (3, "kept")])
    contents_before = read_folder_contents(tmp_path / "part=kept")
    table.replace(["a/b", "", "new"], spark.createDataFrame([(4, "new")], table.schema))
    assert_rows_equal(table.read(), [(3, "kept"), (4, "new")])
    assert read_folder_contents(tmp_path / "part=kept") == contents_before
    assert table.unfinished(["a/b", "", "new", "never"]) == ["never"]


def test_failed_write_leaves_partition_unfinished(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "value int, part int", "part")
    table.replace([1], spark.createDataFrame([(1, 1)], table.schema))
    with pytest.raises(PySparkException):
        table.replace(
            [1],
            spark.range(1).selectExpr(
                "int(raise_error('made-up failure')) AS value", "1 AS part"
            ),
        )
    assert table.unfinished([1]) == [1]


@pytest.mark.parametrize("compact_after", [2, 32])
def test_versioned_table_supports_time_travel_and_idempotent_commits(
    spark, tmp_path, compact_after
):
    table = VersionedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_after
    )

    def make_df(*rows: tuple):
        return spark.createDataFrame(rows, table.schema)

    assert table.read().isEmpty()
    table.replace(0, make_df(("a", 1)).coalesce(1))
    table.append(1, make_df(("a", 2), ("b", 3), ("c", 4)))
    table.merge(3, make_df(("a", 5)), cleared=make_df(("b", None), ("unknown", None)))
    table.merge(3, make_df(("c", 99)))
    table.append(4, make_df(("b", 6)))
    # Simulate an interrupted commit: data files without a success marker.
    (tmp_path / f"{5:020d}-full").mkdir()
    (tmp_path / f"{5:020d}-full" / "part-0.parquet").write_bytes(b"cut off")

    assert table.versions() == [0, 1, 3, 4]
    assert_rows_equal(table.read(2), [("a", 1), ("a", 2), ("b", 3), ("c", 4)])
    assert (tmp_path / f"{3:020d}-full").exists() == (compact_after == 2)
    assert_rows_equal(
        table.look_up(make_df(("a", 0), ("b", 0)), "key", as_of=3), [("a", 5)]
    )
    assert_rows_equal(table.read(3), [("a", 5), ("c", 4)])
    assert_rows_equal(
        table.read(2).exceptAll(table.superseded(3)).union(table.written(3)),
        [("a", 5), ("c", 4)],
    )
    assert_rows_equal(table.read(), [("a", 5), ("b", 6), ("c", 4)])
    table.replace(5, make_df(("z", 0)))
    assert_rows_equal(table.read(), [("z", 0)])
    with pytest.raises(ValueError, match="would come before"):
        table.append(2, make_df(("late", 0)))


@pytest.mark.parametrize("compact_after", [2, 32])
def test_merge_with_clears_all_keys_keeps_latest_rows_per_key(
    spark, tmp_path, compact_after
):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "key string, value int",
        ["key"],
        compact_after,
        clears_all_keys=True,
    )
    merges = [
        ([("a", 1), ("b", 2), ("c", 3)], "abc"),
        ([("a", 4), ("a", 5)], "ab"),
        ([("a", 6), ("d", 7)], "ad"),
    ]
    for version, (rows, keys) in enumerate(merges):
        table.merge(
            version,
            spark.createDataFrame(rows, table.schema),
            spark.createDataFrame(zip(keys), "key string"),
        )
    assert_rows_equal(table.read(1), [("a", 4), ("a", 5), ("c", 3)])
    assert_rows_equal(table.superseded(1), [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(), [("a", 6), ("c", 3), ("d", 7)])


def test_tiled_table_returns_only_nearby_rows(spark, tmp_path):
    rows = [
        ("near", point(-89, 41)),
        ("far", point(10, 10)),
        ("passing", line((-120, 41), (-60, 41))),
        ("lost", None),
    ]
    table = TiledTable(
        spark.createDataFrame(rows, "name string, geometry binary"),
        str(tmp_path / "tiles"),
    )
    query_df = spark.createDataFrame(
        [(box(-89.5, 40.5, -88.5, 41.5),)], "geometry binary"
    )
    assert {row.name for row in table.near(index_shapes(query_df)).collect()} == {
        "near",
        "passing",
    }
    assert table.near(index_shapes(query_df.limit(0))).isEmpty()


def test_geoparquet_layers_round_trip_and_overwrite(spark, tmp_path):
    output_dir = tmp_path / "my layers"
    rows = [
        ("lines", utc(2026, 1, 10, 16), line((0.1, 0.2), (-3, 1e-9))),
        ("lines", None, wkb("MultiLineString", [[(5, 5), (6, 7)]], ">")),
        ("areas", None, box(1, 2, 3, 4)),
        ("areas", None, wkb("Polygon", [])),
        ("areas", None, None),
    ]
    df = spark.createDataFrame(
        rows, "kind string, seen timestamp, geometry binary"
    ).repartition(4)
    layers = ["lines", "areas", "nothing"]
    assert geoparquet.write_layers(df, str(output_dir), "kind", layers) == {
        "lines": 2,
        "areas": 3,
        "nothing": 0,
    }
    assert_rows_equal(
        geoparquet.read_layers(
            spark, *(str(output_dir / layer) for layer in layers)
        ).drop("bbox"),
        rows,
    )
    assert geoparquet.read_layers(spark, str(output_dir / "nothing")).columns == [
        *df.columns,
        "bbox",
    ]

    assert (
        geoparquet.write_layer(df.filter("seen IS NOT NULL"), str(output_dir / "areas"))
        == 1
    )
    assert_rows_equal(
        geoparquet.read_layers(spark, str(output_dir / "areas")).select("bbox.*"),
        [(-3.0, 1e-9, 0.1, 0.2)],
    )
    for layer in layers:
        assert_geo_metadata_matches(output_dir / layer)


def test_task_retry_leaves_no_duplicate_rows_or_partial_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 150 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of an executor")
            yield batch

    df = spark.range(40_000, numPartitions=2).withColumn("geometry", lit(point(1, 2)))
    assert (
        geoparquet.write_layer(
            df.mapInArrow(fail_first_attempt, df.schema), str(tmp_path)
        )
        == 40_000
    )
    assert geoparquet.read_layers(spark, str(tmp_path)).count() == 40_000
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "layer-00000.parquet",
        "layer-00001.parquet",
    ]


def test_failed_layer_write_preserves_existing_layer_and_unrelated_files(
    spark, tmp_path
):
    geoparquet.write_layer(
        spark.createDataFrame([(point(1, 2),)], "geometry binary"), str(tmp_path)
    )
    (tmp_path / "notes.txt").write_text("someone else's")
    contents_before = read_folder_contents(tmp_path, "*")
    with pytest.raises(PySparkException, match="unreadable"):
        # Deliberately truncated WKB.
        geoparquet.write_layer(
            spark.createDataFrame([(point(1, 2)[:9],)], "geometry binary"),
            str(tmp_path),
        )
    assert read_folder_contents(tmp_path, "*") == contents_before


def test_collection_file_is_single_valid_geojson_and_overwritten_on_rerun(
    spark, tmp_path
):
    rows = [(f'"Zoë"\n{i}' if i else None, point(i / 3, -1e-7)) for i in range(9)]
    features = geojson.to_features(
        spark.createDataFrame(rows, "name string, geometry binary").repartition(3),
        ["name"],
    )
    size = geojson.write_collection_file(features, str(tmp_path), "event.geojson")
    written_features = json.loads((tmp_path / "event.geojson").read_text("utf-8"))[
        "features"
    ]
    assert size == (tmp_path / "event.geojson").stat().st_size
    assert_rows_equal(
        [
            (feature["properties"]["name"], point(*feature["geometry"]["coordinates"]))
            for feature in written_features
        ],
        rows,
    )

    geojson.write_collection_file(features.limit(0), str(tmp_path), "event.geojson")
    assert json.loads((tmp_path / "event.geojson").read_text()) == {
        "type": "FeatureCollection",
        "features": [],
    }
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["event.geojson"]


def test_large_collection_is_chunked_on_write_and_reassembled_on_read(spark, tmp_path):
    df = spark.range(60).select(
        lit("big").alias("key"), rpad("id", 150_000, "x").alias("name")
    )
    features = geojson.to_features(
        df.withColumn("geometry", lit(box(0, 0, 1, 1))), ["name"], ["key"]
    )
    geojson.write_keyed_collections(
        features,
        spark.createDataFrame([("big",), ("none",)], "key string"),
        str(tmp_path),
    )
    assert spark.read.parquet(str(tmp_path)).filter("key = 'big'").count() > 1
    actual = geojson.read_keyed_collections(spark, str(tmp_path), "key").collect()
    assert_rows_equal(
        [(*row[:3], len(json.loads(row.document)["features"])) for row in actual],
        [("big", 60, 300, 60), ("none", 0, 0, 0)],
    )


def test_malformed_features_do_not_invalidate_collection(spark):
    # A deliberate mix of malformed and valid Features.
    geometries = [
        {"type": "Point", "coordinates": [1, 2, 300]},
        {"type": "GeometryCollection", "geometries": []},
        {"type": "LineString", "coordinates": "none"},
        {"type": "LineString", "coordinates": [[1], None]},
        {"type": "MultiPolygon", "coordinates": []},
    ]
    features = [
        {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"flag": "no", "name": "x"},
        }
        for geometry in geometries
    ]
    text = json.dumps({"type": "FeatureCollection", "features": [*features, None, 5]})
    collections = geojson.parse_collections(
        spark.createDataFrame([(text,)], "content_text string")
    )
    actual = geojson.parse_features(
        geojson.explode_features(collections), {"flag": "boolean", "name": "string"}
    ).collect()
    shapes = [
        (parse(row.geometry).kind, parse(row.geometry).coordinates) for row in actual
    ]
    assert [row.name for row in actual] == ["x"] * 5 + [None] * 2
    assert [row.geometry_type for row in actual[:5]] == [
        geometry["type"] for geometry in geometries
    ]
    assert (shapes[0], shapes[1], shapes[2], shapes[4]) == (
        ("Point", [1, 2]),
        (None, []),
        (None, []),
        ("MultiPolygon", []),
    )
