"""Read and write GeoParquet layers.

Spark's Parquet writer can't add the ``geo`` footer metadata, so tasks write their files with Arrow. Spark's
standard Parquet reader reads them back, with predicate pushdown on ``bbox``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from galewire.functions.pieces import BOUNDS
from galewire.functions.wkb import TYPE_NAMES, decode_wkb
from galewire.sources.files import Location

FORMAT_VERSION = "1.1.0"


def _build_geo_metadata(geometry: str, type_codes: set[int], bounds: np.ndarray) -> str:
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [TYPE_NAMES[code - 1] for code in sorted(type_codes - {0})],
        "covering": {"bbox": {bound: ["bbox", bound] for bound in BOUNDS}},
    }
    if not np.isnan(bounds).any():
        column_metadata["bbox"] = bounds.tolist()
    return json.dumps(
        {
            "version": FORMAT_VERSION,
            "primary_column": geometry,
            "columns": {geometry: column_metadata},
        }
    )


class _LayerFile:
    """Writer for one task's part file of a layer. The file name is unique per task attempt."""

    def __init__(self, folder: str, schema: pa.Schema, geometry: str):
        self.name = f"{uuid.uuid4().hex}.parquet"
        self.geometry = geometry
        self.rows = 0
        self.codes = set()
        self.bounds = np.full(4, np.nan)
        self.schema = schema.append(
            pa.field("bbox", pa.struct([(bound, pa.float64()) for bound in BOUNDS]))
        )
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            f"{folder}/{self.name}".replace("s3a://", "s3://", 1)
        )
        self.writer = pq.ParquetWriter(
            path, self.schema, filesystem, compression="zstd", store_schema=False
        )

    def write(self, batch: pa.RecordBatch) -> None:
        geometries = decode_wkb(batch[self.geometry])
        if np.count_nonzero(geometries.code == 0) > batch[self.geometry].null_count:
            raise ValueError("A GeoParquet layer can't hold unreadable geometries.")
        row_bounds = geometries.bounds()
        all_bounds = np.column_stack([self.bounds, row_bounds])
        self.bounds = np.concatenate(
            [
                np.fmin.reduce(all_bounds[:2], axis=1),
                np.fmax.reduce(all_bounds[2:], axis=1),
            ]
        )
        self.codes.update(np.unique(geometries.code).tolist())
        self.rows += len(batch)
        bbox = pa.StructArray.from_arrays(
            list(row_bounds), BOUNDS, mask=pa.array(np.isnan(row_bounds[0]))
        )
        self.writer.write_batch(batch.append_column("bbox", bbox).cast(self.schema))

    def finish(self) -> str:
        self.writer.add_key_value_metadata(
            {"geo": _build_geo_metadata(self.geometry, self.codes, self.bounds)}
        )
        self.writer.close()
        return self.name


def write_layers(
    df: DataFrame,
    folder: str,
    layer_column: str,
    layers: Sequence[str],
    geometry: str = "geometry",
) -> dict[str, int]:
    """Overwrite ``folder/LAYER`` for each of ``layers`` in a single pass and return the row count per layer."""
    return _write(df.withColumn("_layer", col(layer_column)), folder, layers, geometry)


def write_layer(df: DataFrame, folder: str, geometry: str = "geometry") -> int:
    """Overwrite a single layer and return its row count."""
    return _write(df.withColumn("_layer", lit("")), folder, [""], geometry)[""]


def _write(
    df: DataFrame, folder: str, layers: Sequence[str], geometry: str
) -> dict[str, int]:
    schema = to_arrow_schema(df.drop("_layer").schema)
    target = Location(df.sparkSession, folder)
    with target.staging() as staging:
        staging_uri = staging.uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            writers = {}
            for batch in batches:
                for layer in batch["_layer"].unique().to_pylist():
                    if layer not in writers:
                        writers[layer] = _LayerFile(staging_uri, schema, geometry)
                    writers[layer].write(
                        batch.filter(pc.equal(batch["_layer"], layer)).drop_columns(
                            "_layer"
                        )
                    )
            for layer, writer in writers.items():
                yield pa.record_batch(
                    {"layer": [layer], "name": [writer.finish()], "rows": [writer.rows]}
                )

        # One row per file. Files from failed or duplicate attempts are omitted and deleted with the staging folder.
        staged_files = df.mapInArrow(
            write_partition, "layer string, name string, rows bigint"
        ).collect()
        if unexpected_layers := {file.layer for file in staged_files} - set(layers):
            raise ValueError(
                f"Some rows belong to layers that were not asked for: {unexpected_layers}"
            )
        for layer in layers:
            file_names = [file.name for file in staged_files if file.layer == layer]
            # Pad with empty part files to keep an empty layer readable and overwrite stale parts from a previous run.
            min_parts = max(1, len((target / layer).matches("layer-*.parquet")))
            file_names += [
                _LayerFile(staging_uri, schema, geometry).finish()
                for _ in range(min_parts - len(file_names))
            ]
            for part_index, file_name in enumerate(file_names):
                (staging / file_name).publish_as(
                    target / layer / f"layer-{part_index:05d}.parquet"
                )
    return {
        layer: sum(file.rows for file in staged_files if file.layer == layer)
        for layer in layers
    }


def read_layers(spark: SparkSession, *folders: str) -> DataFrame:
    """Read layers that share a schema, returning their attributes, WKB geometry and ``bbox`` struct."""
    return spark.read.parquet(*folders)
