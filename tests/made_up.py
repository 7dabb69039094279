"""Generate a small synthetic test dataset with frequent edge cases.

Coordinates are snapped to a coarse lattice and timestamps to half-hour steps, so geometries often
only touch, share edges or follow grid lines, and time intervals are often adjacent. Every table
includes nulls, duplicates and incorrectly cased codes.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from galewire.plans.scope import EAST_COAST, MIDWEST
from galewire.sources.tables import COLUMNS
from tests.shapes import box, line, parse, point, ring, wkb

LATTICE_STEP = 1 / 16
# Town centres: at a four-state corner, inside the home state, on the coast, and just outside the country.
TOWNS = [(-89.0, 41.0), (-89.5, 40.5), (-88.0, 43.0), (-90.25, 40.25)]
STORM_DAYS = [(1, 1), (3, 31), (6, 30), (9, 12)]
# Intentionally malformed and empty geometries.
EMPTY_OR_INVALID_GEOMETRIES = [
    None,
    b"",
    point(1, 2)[:-3],
    line((0, 0), (1, 1))[:30],
    wkb("Point", ()),
    wkb("Polygon", []),
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct<primary:string>": pa.struct([("primary", pa.string())]),
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write every source table as Parquet. Missing tables are written empty and missing columns as null."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def random_shape(
    rng: random.Random,
    geometry_type: str,
    centre: tuple[float, float],
    spread: int = 6,
    size: int = 4,
) -> bytes:
    """Return a valid WKB geometry on the lattice. Polygons may be concave, rectangular or have a hole, in either winding order."""

    def generate_part(base_type: str, part_index: int) -> list:
        x, y = (coord + rng.randint(-spread, spread) * LATTICE_STEP for coord in centre)
        x += part_index * (2 * spread + 2 * size + 1) * LATTICE_STEP
        if base_type == "Point":
            return [x, y]
        if base_type == "LineString":
            return [
                (
                    x + rng.randint(-size, size) * LATTICE_STEP,
                    y + rng.randint(-size, size) * LATTICE_STEP,
                )
                for _ in range(3)
            ]
        if rng.random() < 0.4:
            holes = [
                ring(
                    x - LATTICE_STEP,
                    y - LATTICE_STEP,
                    x + LATTICE_STEP,
                    y + LATTICE_STEP,
                )
            ] * (rng.random() < 0.5)
            return [
                ring(
                    x - 2 * LATTICE_STEP,
                    y - 2 * LATTICE_STEP,
                    x + max(size, 2) * LATTICE_STEP,
                    y + 2 * LATTICE_STEP,
                ),
                *holes,
            ]
        directions = [
            (1, 0),
            (1, 1),
            (0, 1),
            (-1, 1),
            (-1, 0),
            (-1, -1),
            (0, -1),
            (1, -1),
        ]
        vertices = [
            (x + dx * radius * LATTICE_STEP, y + dy * radius * LATTICE_STEP)
            for dx, dy in directions
            for radius in [rng.randint(1, size)]
        ]
        return [[*vertices, vertices[0]][:: rng.choice((1, -1))]]

    base_type = geometry_type.removeprefix("Multi")
    return wkb(
        geometry_type,
        (
            generate_part(base_type, 0)
            if base_type == geometry_type
            else [generate_part(base_type, 0), generate_part(base_type, 1)]
        ),
        rng.choice("<<>"),
    )


def state(code: str | None, geometry: bytes, **overrides) -> dict:
    row = {
        "id": f"state {code}",
        "names": {"primary": f"Land of {code}"},
        "country": "US",
        "region": code,
    }
    return {
        **row,
        "subtype": "region",
        "admin_level": 1,
        "class": "land",
        "geometry": geometry,
        **overrides,
    }


def _make_divisions() -> list[dict]:
    rows = []
    for i, code in enumerate((*MIDWEST, *EAST_COAST)):
        x, y = -90 + i % 5, 40 + i // 5
        south = [(x, y), (x + 1, y), (x + 1.125, y + 0.5), (x + 0.125, y + 0.5)]
        north = [south[3], south[2], (x + 1, y + 1), (x, y + 1)]
        rows.append(
            state(code, wkb("Polygon", [[*south[:3], *north[2:], south[3], south[0]]]))
        )
        for half, corners, region in (
            ("south", south, code),
            ("north", north, code if i != 1 else None),
        ):
            county_geometry = wkb("Polygon", [[*corners, corners[0]]])
            rows.append(
                state(
                    region,
                    county_geometry,
                    id=f"{half} {code}",
                    subtype="county",
                    admin_level=2,
                )
            )
    islands = wkb(
        "MultiPolygon", [[ring(-180, 51, -179.5, 52)], [ring(179.5, 51, 180, 52)]]
    )
    degenerate_polygon = wkb(
        "Polygon", [[(-89.5, 40.25), (-89.25, 40.75), (-89.375, 40.5), (-89.5, 40.25)]]
    )
    return rows + [
        state("US-AK", islands, names=None),
        state("US-XI", box(-90.5, 40, -90.25, 40.5)),
        state("US-XI", box(-90.25, 40, -90, 40.25), id="second territory"),
        state(None, box(-91, 40, -90.5, 41)),
        state("US-IL", box(-91, 39, -89, 41), id="sea", **{"class": "maritime"}),
        state("US-IN", box(-90, 40, -88, 42), id="no level", admin_level=None),
        state("US-IL", box(-90, 40, -87, 44), id="abroad", country="XA"),
        state(
            None,
            box(-89.125, 40.875, -89, 41),
            id="town",
            subtype="locality",
            admin_level=None,
            names=None,
        ),
        state(
            "US-IL",
            degenerate_polygon,
            id="flat county",
            subtype="county",
            admin_level=2,
        ),
    ]


def _feature(rng: random.Random) -> dict:
    geometry_types = {
        "power_tower": ["Point", "Point", "MultiPoint"],
        "power_line": ["LineString"] * 5 + ["MultiLineString", "Point"],
        "substation": ["Point", "Point", "Polygon", "MultiPolygon"],
        "generator": ["Point"] * 3 + ["LineString"],
    }
    asset_class = rng.choice(
        ["power_line"] * 4 + ["substation"] * 2 + ["power_tower", "generator"]
    )
    geometry = random_shape(
        rng, rng.choice(geometry_types[asset_class]), rng.choice(TOWNS), 3, 1
    )
    return {
        "subtype": rng.choice(["power"] * 14 + ["Power", "water", None]),
        "class": rng.choice([asset_class] * 14 + ["power_pole", " substation", None]),
        "names": rng.choice(
            [
                None,
                {"primary": None},
                {"primary": ""},
                {"primary": ' "Zoë\'s"\r\n\\ 変電所 '},
            ]
        ),
        "operator_id": rng.choice([1, 1, 1, 2, 3, None]),
        "geometry": (
            rng.choice(EMPTY_OR_INVALID_GEOMETRIES) if rng.random() < 0.06 else geometry
        ),
    }


def _random_timestamp(rng: random.Random, year: int) -> datetime:
    return utc(year, *rng.choice(STORM_DAYS)) + timedelta(
        minutes=30 * rng.choice([-2, 0, 1, 2, 3, 15, 28, 48])
    )


def _random_warning(rng: random.Random, product_id: str) -> dict:
    year = rng.choice([2026] * 6 + [2025, 2025, 2024])
    issued = _random_timestamp(rng, year)
    town = rng.choice([*TOWNS, *TOWNS, (-86.0, 41.0), (-90.75, 40.75)])
    geometry = random_shape(
        rng,
        rng.choice(["Polygon"] * 5 + ["MultiPolygon"]),
        town,
        4,
        rng.choice([1, 3, 4]),
    )
    return {
        "product_id": product_id,
        "wfo": rng.choice(["XAAA", "XBBB", None]),
        "vtec_year": rng.choice([year] * 18 + [None, 1999]),
        "phenom": rng.choice(["SV"] * 7 + ["TO"] * 7 + ["FF", "to", "", None]),
        "sig": rng.choice(["W"] * 14 + ["A"] * 5 + [None]),
        "issued": rng.choice(
            [issued] * 12 + [issued + timedelta(microseconds=999_999), None]
        ),
        "expired": rng.choice(
            [
                None,
                *(
                    issued + timedelta(minutes=30 * n)
                    for n in (-1, 0, 1, 1, 2, 2, 3, 4, 30, 40000)
                ),
            ]
        ),
        "updated_at": rng.choice(
            [issued, issued, utc(2026, 7, 1), utc(2027, 1, 1), None]
        ),
        "windtag": rng.choice([None, 0.0, 50.0, 60.0, 70.0, 80.0, 999.0]),
        "hailtag": rng.choice([None, 0.0, 0.75, 2.0]),
        "tornadotag": rng.choice(
            ["OBSERVED"] * 4 + ["observed", "RADAR INDICATED", "", None]
        ),
        "damagetag": rng.choice(["CONSIDERABLE", "", None]),
        "is_emergency": rng.choice([True, False, False, False, None]),
        "geometry": (
            rng.choice(EMPTY_OR_INVALID_GEOMETRIES) if rng.random() < 0.06 else geometry
        ),
    }


def _make_map_files(rng: random.Random) -> list[dict]:
    def make_geojson_feature(properties: dict) -> dict:
        shape = parse(_feature(rng)["geometry"])
        sampled_properties = {
            name: rng.choice([value, value, value, None])
            for name, value in properties.items()
            if rng.random() < 0.9
        }
        geometry = shape.kind and {"type": shape.kind, "coordinates": shape.coordinates}
        return {
            "type": "Feature",
            "geometry": geometry,
            "properties": rng.choice([sampled_properties] * 8 + [None]),
        }

    content_by_path = {}
    for i in range(14):
        timestamps = {
            "issued": rng.choice(
                ["2026-03-08 02:30:00", "None", "2026-02-30 00:00:00"]
            ),
            "expired": "2026-03-08",
        }
        warning = {
            "warning_id": rng.choice([f"event {i}", ""]),
            "is_emergency": True,
            "damage_tag": "",
            **timestamps,
        }
        asset = {
            "asset_id": rng.choice(["a", ""]),
            "asset_name": rng.choice([' "Zoë"\n', ""]),
            "extra": {"a": [1]},
        }
        assets = [
            make_geojson_feature(
                {
                    **asset,
                    "asset_class": rng.choice(["power_line", "substation", "pole"]),
                }
            )
            for _ in range(i)
        ]
        for name, features in (
            ("warning", [make_geojson_feature(warning)] * (i % 3)),
            ("grid_assets", assets),
        ):
            document = {"type": "FeatureCollection", "features": features, "name": "x"}
            json_options = {
                "sort_keys": i % 2,
                "ensure_ascii": i % 3,
                "indent": i % 4 or None,
            }
            content_by_path[f"year/event {i}/{name}.geojson"] = json.dumps(
                document, **json_options
            )
    # Intentionally malformed files.
    valid_json = content_by_path["year/event 5/grid_assets.geojson"]
    malformed_contents = [
        None,
        "",
        valid_json[:-1],
        valid_json[:200],
        valid_json + "x",
        valid_json + "," + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    malformed_contents += [
        '{"type": "Error"}',
        '{"type": "FeatureCollection"}',
        '{"type": "FeatureCollection", "features": {}}',
    ]
    content_by_path |= {
        f"broken {i}/grid_assets.geojson": content
        for i, content in enumerate(malformed_contents)
    }
    content_by_path |= {
        "alone/grid_assets.geojson": valid_json,
        "alone/old_grid_assets.geojson": valid_json,
    }
    return [
        {"file_id": file_id, "file_path": path, "content_text": content_by_path[path]}
        for file_id, path in enumerate(content_by_path)
    ]


def _make_requests() -> list[dict]:
    request_params = [
        {"regions": "US-IL"},
        {
            "regions": " US-IN, ,US-IL\t,",
            "warning_types": "TO,TO,FF",
            "output_table": "lake.storms.border",
        },
        {
            "regions": "US-MI,US-OH,US-MA",
            "analysis_year": " 02025\n",
            "asset_classes": "power_pole,,substation",
        },
        {"regions": "US-AK", "analysis_year": "2100"},
        {"regions": "US-IL", "asset_classes": "windmill"},
        {},
        {"regions": " ,", "analysis_year": "1999", "output_table": "x"},
        {"regions": "US-IL", "warning_types": " "},
        {"regions": "US-IL", "asset_classes": ""},
        *(
            {"regions": "US-IL", "analysis_year": year}
            for year in ("", "2101", "+2026", "2026.0", "٢٠٢٦", "9" * 30)
        ),
        *(
            {"regions": codes}
            for codes in ("US-IN,US-IL,US-IN", "us-il,US-QQ", "US-XI", "US-I'L")
        ),
        *(
            {"regions": "US-IL", "output_table": name}
            for name in ("a.b", "a..b", "a.b.c.d", "")
        ),
    ]
    return [
        {"request_id": request_id, **params}
        for request_id, params in enumerate(request_params)
    ]


def generate_source_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            all_rows := rows + rng.choices(rows, k=len(rows) // 8), len(all_rows)
        )

    def sample_asset_id() -> str:
        return f"asset {rng.choice([rng.randrange(420), rng.randrange(6)]):03d}"

    features = [{"id": f"asset {i:03d}", **_feature(rng)} for i in range(400)]
    long_line = line(
        *(
            (-91 + step / 256, 40.25 + step / 512 + step % 2 / 64)
            for step in range(1200)
        )
    )
    edge_case_geometries = {
        "long": long_line,
        "swapped": point(41, -189),
        "island": point(180, 51.5),
        "remote": point(10, 10),
    }
    for name, geometry in edge_case_geometries.items():
        asset_class = "power_line" if name == "long" else "substation"
        features.append(
            {
                "id": name,
                "subtype": "power",
                "class": asset_class,
                "operator_id": 2,
                "geometry": geometry,
            }
        )
    changes = [
        {
            "change_id": change_id,
            "id": sample_asset_id(),
            "change_type": rng.choice(
                ["added", "changed", "changed", "removed", "Changed", None]
            ),
            "changed_at": utc(2026, 12, rng.randint(1, 3)),
            **_feature(rng),
        }
        for change_id in range(150)
    ]
    ratings = [
        {
            "rating_id": rating_id,
            "asset_id": sample_asset_id(),
            "valid_from": _random_timestamp(rng, rng.choice([2025, 2026])),
            "tier": rng.choice([1, 1, 2, 4, None]),
            "customers_served": rng.choice(
                [None, rng.randrange(5000), rng.randrange(5000)]
            ),
        }
        for rating_id in range(500)
    ]
    outages = [
        {
            "outage_id": outage_id,
            "asset_id": rng.choice([sample_asset_id()] * 15 + ["long", None]),
            "started_at": (
                started_at := _random_timestamp(rng, rng.choice([2025, 2026, 2026]))
            ),
            "restored_at": rng.choice(
                [
                    None,
                    *(started_at + timedelta(minutes=n) for n in (-5, 0, 20, 90, 400)),
                ]
            ),
            "customers_out": rng.choice([None, -1, 0, 12, 800]),
            "cause": rng.choice(["wind", "Wind", "planned", "", None]),
        }
        for outage_id in range(600)
    ]
    return {
        "division_areas": _make_divisions(),
        "infrastructure": with_duplicates(features),
        "weather_warnings": with_duplicates(
            [
                _random_warning(rng, f"product {rng.randrange(330):03d}")
                for _ in range(450)
            ]
        ),
        "infrastructure_changes": with_duplicates(changes),
        "asset_criticality": ratings,
        "outage_reports": with_duplicates(outages),
        "geojson_files": _make_map_files(rng),
        "run_requests": _make_requests(),
    }
