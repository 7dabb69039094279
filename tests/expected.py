"""Expected job results, computed in plain Python over all rows. Methods are named after the jobs."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from functools import cached_property
from itertools import product
from types import SimpleNamespace as Row

import numpy as np
import pyarrow.parquet as pq

from tests import shapes
from tests.compare import canonical
from tests.made_up import utc

ASSET_CLASSES = ("power_tower", "power_line", "substation", "generator")
GRID_CLASSES = ("power_line", "substation")
WARNING_TYPES = ("SV", "TO")
MIDWEST = [f"US-{code}" for code in "IL IN IA MO WI MI OH KY MN TN".split()]
EAST_COAST = [
    f"US-{code}" for code in "ME NH MA RI CT NY NJ DE MD DC VA NC SC GA FL".split()
]
HOME_STATE_CODES = ["US-IL"]
_VERSION_ORDER = """updated_at geometry wfo vtec_year phenom sig issued expired
    windtag hailtag tornadotag damagetag is_emergency""".split()


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def deduplicate(rows: Iterable[Row], key: str = "id") -> list[Row]:
    return list({getattr(row, key): row for row in rows}.values())


def get_latest_versions(rows: Iterable[Row]) -> list[Row]:
    def version_sort_key(row: Row) -> list:
        return [
            (value is not None, value) for value in map(vars(row).get, _VERSION_ORDER)
        ]

    return [
        max(versions, key=version_sort_key)
        for versions in group_by(rows, lambda row: row.product_id).values()
    ]


def find_candidate_pairs(
    left: list[Row], right: list[Row], buffer: float = 0.0
) -> Iterable[tuple[Row, Row]]:
    right = [row for row in right if row.shape.vertices]
    west, south, east, north = (
        np.array([row.shape.bounds for row in right]).reshape(-1, 4).T
    )
    for row in (row for row in left if row.shape.vertices):
        x1, y1, x2, y2 = row.shape.bounds
        bbox_overlaps = (
            (west <= x2 + buffer)
            & (east >= x1 - buffer)
            & (south <= y2 + buffer)
            & (north >= y1 - buffer)
        )
        yield from ((row, right[index]) for index in np.flatnonzero(bbox_overlaps))


def pairs(left: list[Row], right: list[Row]) -> list[tuple[Row, Row]]:
    return [
        (a, b)
        for a, b in find_candidate_pairs(left, right)
        if shapes.intersects(a.shape, b.shape)
    ]


def find_matches_per_row(
    left: list[Row], right: list[Row]
) -> list[tuple[Row, list[Row]]]:
    pairs_by_row = group_by(pairs(left, right), lambda pair: id(pair[0]))
    return [(row, [match for _, match in pairs_by_row[id(row)]]) for row in left]


def filter_intersecting(left: list[Row], right: list[Row]) -> list[Row]:
    return [row for row, matches in find_matches_per_row(left, right) if matches]


def is_in_force(warning: Row, timestamp: datetime | None) -> bool:
    return (
        None not in (warning.issued, warning.expired, timestamp)
        and warning.issued <= timestamp < warning.expired
    )


def filter_valid_periods(warnings: list[Row]) -> list[Row]:
    return [warning for warning in warnings if is_in_force(warning, warning.issued)]


def observed(warning: Row) -> bool:
    return (warning.phenom, warning.tornadotag) == ("TO", "OBSERVED")


def tornadoes_in(warnings: list[Row]) -> int:
    return sum(warning.phenom == "TO" for warning in warnings)


def greatest(values: Iterable):
    return max((value for value in values if value is not None), default=None)


def minutes_between(start: datetime, end: datetime) -> float:
    return (end - start) / timedelta(minutes=1)


def round_ratio(numerator: int, denominator: int) -> float:
    return math.floor(Fraction(10 * numerator, denominator) + Fraction(1, 2)) / 10


def compute_hop_distances(edges: Iterable[tuple], sources: Iterable) -> dict:
    """Return the hop count from the nearest source to each reachable node, using breadth-first search."""
    return _breadth_first_search(
        group_by(
            (edge for a, b in edges for edge in ((a, b), (b, a))), lambda edge: edge[0]
        ),
        sources,
    )


def _breadth_first_search(adjacency: dict, sources: Iterable) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = deque(distances)
    while queue:
        for node, neighbour in adjacency[queue.popleft()]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    adjacency = group_by(
        (edge for a, b in edges for edge in ((a, b), (b, a))), lambda edge: edge[0]
    )
    components, visited = [], set()
    for node in nodes:
        if node not in visited:
            components.append(list(_breadth_first_search(adjacency, [node])))
            visited.update(components[-1])
    return components


def count_by_key(keys: Iterable[tuple]) -> list[tuple]:
    return [(*key, count) for key, count in Counter(keys).items()]


def compute_pair_counts(exposures: list[tuple[Row, Row]]) -> tuple[int, int, int]:
    return (
        len(exposures),
        len({a.id for a, _ in exposures}),
        len({w.product_id for _, w in exposures}),
    )


def asset_values(a: Row) -> tuple:
    return a.id, a.kind, a.name, a.geometry


def warning_values(w: Row) -> tuple:
    return (
        w.product_id,
        w.phenom,
        w.issued,
        w.expired,
        w.windtag,
        w.hailtag,
        w.tornadotag,
        w.damagetag,
        w.is_emergency,
    )


def outline(row: Row) -> tuple:
    return row.shape.kind if row.shape.vertices else None, len(row.shape.vertices)


def warning_properties(w: Row) -> dict:
    timestamps = {
        name: timestamp and f"{timestamp:%Y-%m-%d %H:%M:%S}"
        for name, timestamp in (("issued", w.issued), ("expired", w.expired))
    }
    tags = {
        "tornado_tag": w.tornadotag,
        "damage_tag": w.damagetag,
        "is_emergency": w.is_emergency,
    }
    return {"warning_id": w.product_id, **timestamps, **tags}


def feature(row: Row) -> dict:
    is_asset = hasattr(row, "id")
    properties = (
        {"asset_id": row.id, "asset_class": row.kind, "asset_name": row.name}
        if is_asset
        else warning_properties(row)
    )
    geometry = (
        {"type": row.shape.kind, "coordinates": row.shape.coordinates}
        if row.shape.vertices
        else None
    )
    return {"type": "Feature", "geometry": geometry, "properties": properties}


def power(features: Iterable[Row], classes: Iterable[str] = ASSET_CLASSES) -> list[Row]:
    return [row for row in features if row.subtype == "power" and row.kind in classes]


class Expected:
    def __init__(
        self,
        data_dir: str,
        home_config: tuple = (HOME_STATE_CODES, 2026, WARNING_TYPES, ASSET_CLASSES),
    ):
        self.data_dir, (
            self.home,
            self.home_year,
            self.home_types,
            self.home_classes,
        ) = (data_dir, home_config)

        def load_table(table: str) -> list[Row]:
            return [
                Row(
                    **row,
                    kind=row.get("class"),
                    name=(row.get("names") or {}).get("primary"),
                    shape=shapes.parse(row.get("geometry")),
                )
                for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
            ]

        self.features = load_table("infrastructure")
        self.archive = load_table("weather_warnings")
        self.divisions = load_table("division_areas")
        self.changes = load_table("infrastructure_changes")
        self.ratings = group_by(
            load_table("asset_criticality"), lambda row: row.asset_id
        )
        self.outages = deduplicate(load_table("outage_reports"), "outage_id")
        self.files = load_table("geojson_files")
        self.requests = load_table("run_requests")
        self.assets = deduplicate(power(self.features))
        self.warnings = get_latest_versions(self.warning_rows())
        self.tornadoes = get_latest_versions(filter(observed, self.warning_rows()))

    def warning_rows(
        self,
        year: int | None = 2026,
        types: Iterable[str] = WARNING_TYPES,
        sig: str = "W",
    ) -> list[Row]:
        return [
            w
            for w in self.archive
            if w.sig == sig
            and w.phenom in types
            and (year is None or w.vtec_year == year)
        ]

    def areas(self, subtype: str = "region", level: int = 1) -> list[Row]:
        return [
            d
            for d in self.divisions
            if (d.country, d.subtype, d.admin_level, d.kind)
            == ("US", subtype, level, "land")
        ]

    def within(self, state_codes: list[str], rows: list[Row]) -> list[Row]:
        return filter_intersecting(
            rows, [state for state in self.areas() if state.region in state_codes]
        )

    @cached_property
    def exposure(self) -> list[tuple[Row, list[Row]]]:
        return find_matches_per_row(self.assets, self.warnings)

    @cached_property
    def pairs(self) -> list[tuple[Row, Row]]:
        return pairs(self.assets, self.warnings)

    def national_pairs(self):
        return [(*asset_values(a), *warning_values(w)) for a, w in self.pairs]

    # Batch job and run requests

    def run(
        self,
        state_codes: list[str],
        year: int = 2026,
        types: Iterable[str] = WARNING_TYPES,
        classes: Iterable[str] = ASSET_CLASSES,
    ):
        warnings = get_latest_versions(
            self.within(state_codes, self.warning_rows(year, types))
        )
        assets = deduplicate(self.within(state_codes, power(self.features, classes)))
        return warnings, assets, pairs(assets, warnings)

    def exposure_job(self):
        return [
            (",".join(MIDWEST), 2026, *asset_values(a), *warning_values(w))
            for a, w in self.run(MIDWEST)[2]
        ]

    def exposure_scale_runs(self):
        runs = (
            (len(codes), *map(len, self.run(codes)))
            for codes in (HOME_STATE_CODES, MIDWEST[:5], MIDWEST, EAST_COAST)
        )
        return [(*run, run[-1]) for run in runs]

    def regional_warnings(self):
        return [(*warning_values(w), w.geometry) for w in self.run(EAST_COAST)[0]]

    def regional_assets(self):
        return map(asset_values, self.run(MIDWEST)[1])

    def national_exposure_job(self):
        codes = {state.region for state in self.areas()} - {None}
        return [
            (code, a.id, a.kind, w.product_id, w.phenom, w.issued)
            for code in codes
            for a, w in self.run([code])[2]
        ]

    def _checked_requests(self):
        def parse_list(text: str | None, default: Iterable[str]) -> list[str]:
            return (
                list(default)
                if text is None
                else list(filter(None, map(str.strip, text.split(","))))
            )

        state_counts = Counter(state.region for state in self.areas())
        for r in self.requests:
            codes, types, classes = (
                parse_list(r.regions, ()),
                parse_list(r.warning_types, WARNING_TYPES),
                parse_list(r.asset_classes, ASSET_CLASSES),
            )
            raw_year = "2026" if r.analysis_year is None else r.analysis_year.strip()
            year = (
                int(raw_year)
                if raw_year.isascii()
                and raw_year.isdigit()
                and 2000 <= int(raw_year) <= 2100
                else None
            )
            invalid_codes = sorted(
                {
                    code
                    for code in codes
                    if codes.count(code) > 1 or state_counts[code] != 1
                }
            )
            is_valid_table = (
                r.output_table is None
                or [bool(part) for part in r.output_table.split(".")] == [True] * 3
            )
            checks = {
                "no_regions": codes,
                "no_warning_types": types,
                "no_asset_classes": classes,
                "bad_year": year,
            }
            checks |= {
                "bad_regions": not invalid_codes,
                "bad_table": is_valid_table,
                "ok": False,
            }
            yield (
                r.request_id,
                next(status for status in checks if not checks[status]),
                invalid_codes,
                (codes, year, types, classes),
            )

    def run_request_validation(self):
        return [
            (request_id, status, ",".join(args[0]), args[1], ",".join(invalid_codes))
            for request_id, status, invalid_codes, args in self._checked_requests()
        ]

    def run_request_summaries(self):
        valid_requests = (
            (request_id, args)
            for request_id, status, _, args in self._checked_requests()
            if status == "ok"
        )
        return [
            (request_id, len(args[0]), *map(len, self.run(*args)))
            for request_id, args in valid_requests
        ]

    # Single-state analysis

    @cached_property
    def _home_warnings(self) -> list[Row]:
        return self.within(
            self.home, self.warning_rows(self.home_year, self.home_types)
        )

    @cached_property
    def _home_assets(self) -> list[Row]:
        return self.within(self.home, power(self.features, self.home_classes))

    @cached_property
    def _home_pairs(self) -> list[tuple[Row, Row]]:
        return pairs(self._home_assets, self._home_warnings)

    @cached_property
    def _home_tornadoes(self) -> list[Row]:
        return get_latest_versions(filter(observed, self._home_warnings))

    def sql_warning_impact_areas(self):
        localities = [
            d
            for d in self.divisions
            if (d.country, d.subtype, d.kind) == ("US", "locality", "land")
        ]
        for area, assets in find_matches_per_row(
            self.areas("county", 2) + localities, self.assets
        ):
            for w in filter_intersecting(self.warnings, [area]):
                counts = len(assets), len(filter_intersecting(assets, [w]))
                yield w.product_id, w.phenom, area.id, area.subtype, area.name, area.region, *counts

    def state_warning_counts(self):
        return count_by_key(
            (state.name, state.region, w.phenom)
            for w, state in pairs(self.warning_rows(), self.areas())
        )

    def state_warnings(self):
        return [
            (*warning_values(w)[:2], w.sig, *warning_values(w)[2:], w.geometry)
            for w in self._home_warnings
        ]

    def state_assets(self):
        return map(asset_values, self._home_assets)

    def state_exposure_job(self):
        return [
            ("US-IL", 2026, *asset_values(a), *warning_values(w))
            for a, w in self._home_pairs
        ]

    def warning_type_counts(self):
        return [
            (*row, len(self._home_warnings))
            for row in count_by_key((w.phenom,) for w in self._home_warnings)
        ]

    def asset_profile(self):
        return count_by_key((a.kind, f"ST_{a.shape.kind}") for a in self._home_assets)

    def asset_totals(self):
        return count_by_key((a.kind,) for a in deduplicate(self._home_assets))

    def exposure_summary(self):
        groups = group_by(self._home_pairs, lambda pair: (pair[0].kind, pair[1].phenom))
        return [
            (*key, *compute_pair_counts(exposures)) for key, exposures in groups.items()
        ]

    def exposed_asset_counts(self):
        return [
            (asset_class, phenom, exposed)
            for asset_class, phenom, _, exposed, _ in self.exposure_summary()
        ]

    def exposure_rate(self):
        totals = dict(self.asset_totals())
        return [
            (*row, totals[row[0]], round_ratio(100 * row[2], totals[row[0]]))
            for row in self.exposed_asset_counts()
        ]

    def tornado_characteristics(self):
        warnings = get_latest_versions(
            w for _, w in self._home_pairs if w.phenom == "TO"
        )
        return count_by_key(
            (w.tornadotag, w.damagetag, w.is_emergency) for w in warnings
        )

    def thunderstorm_profile(self):
        warnings = get_latest_versions(
            w for _, w in self._home_pairs if w.phenom == "SV"
        )
        stats = []
        for tag in ("windtag", "hailtag"):
            values = [vars(w)[tag] for w in warnings if vars(w)[tag] is not None]
            stats += (
                [min(values), max(values), sum(values) / len(values)]
                if values
                else [None] * 3
            )
        return [(len(warnings), *stats)]

    def exposure_frequency(self):
        for (asset_id, asset_class), exposures in group_by(
            self._home_pairs, lambda pair: (pair[0].id, pair[0].kind)
        ).items():
            warnings = [w for _, w in exposures]
            counts = (
                len(warnings),
                sum(w.phenom == "SV" for w in warnings),
                tornadoes_in(warnings),
            )
            flags = int(any(w.tornadotag == "OBSERVED" for w in warnings)), int(
                any(w.is_emergency for w in warnings)
            )
            yield asset_id, asset_class, *counts, greatest(
                w.windtag for w in warnings
            ), greatest(w.hailtag for w in warnings), *flags

    def frequency_summary(self):
        for asset_class, rows in group_by(
            self.exposure_frequency(), lambda row: row[1]
        ).items():
            _, _, totals, _, tornado_counts, _, _, observed_flags, emergency_flags = (
                zip(*rows)
            )
            means = round_ratio(sum(totals), len(rows)), round_ratio(
                sum(tornado_counts), len(rows)
            )
            yield asset_class, len(rows), means[0], max(totals), means[1], sum(
                observed_flags
            ), sum(emergency_flags)

    def observed_tornado_warnings(self):
        return [
            (w.product_id, w.issued, w.expired, *warning_values(w)[-3:], w.geometry)
            for w in self._home_tornadoes
        ]

    def observed_tornado_assets(self):
        exposures = pairs(self._home_assets, self._home_tornadoes)
        return [
            (*asset_values(a), w.product_id, w.damagetag, w.is_emergency)
            for a, w in exposures
        ]

    def observed_grid_assets(self):
        return map(
            asset_values,
            filter_intersecting(
                deduplicate(power(self._home_assets, GRID_CLASSES)),
                self._home_tornadoes,
            ),
        )

    def observed_asset_counts(self):
        return count_by_key(
            (a.kind,)
            for a in filter_intersecting(
                deduplicate(self._home_assets), self._home_tornadoes
            )
        )

    def observed_tornado_map_layers(self):
        for w in self._home_tornadoes:
            yield "warnings", w.product_id, w.issued, w.expired, *warning_values(w)[
                -3:
            ], None, None, *outline(w)
        for a in filter_intersecting(
            deduplicate(power(self._home_assets, GRID_CLASSES)), self._home_tornadoes
        ):
            yield "grid_assets", a.id, *[None] * 5, a.kind, a.name, *outline(a)

    # Events and map files

    @cached_property
    def _events(self) -> list[tuple[Row, list[Row]]]:
        warnings, assets, _ = self.run(MIDWEST)
        return [
            (w, exposed)
            for w, exposed in find_matches_per_row(
                warnings, power(assets, GRID_CLASSES)
            )
            if exposed
        ]

    def _worst_event(self) -> list[tuple[Row, list[Row]]]:
        tornado_events = [(w, assets) for w, assets in self._events if observed(w)]
        return sorted(
            tornado_events, key=lambda event: (-len(event[1]), event[0].product_id)
        )[:1]

    def event_summary(self):
        for w, assets in self._events:
            line_count = len(power(assets, ["power_line"]))
            yield w.product_id, w.issued, w.expired, w.is_emergency, len(
                assets
            ), line_count, len(assets) - line_count

    def event_grid_assets(self):
        return [asset_values(a) for _, assets in self._worst_event() for a in assets]

    def event_export(self):
        for event, assets in self._worst_event():
            (w,) = get_latest_versions(
                row for row in self.archive if row.product_id == event.product_id
            )
            yield "warning.geojson", w.product_id, *outline(w), canonical(feature(w))
            yield from (
                ("grid_assets.geojson", a.id, *outline(a), canonical(feature(a)))
                for a in assets
            )

    def observed_assets_from_table(self):
        exposed_assets = deduplicate(a for a, w in self.run(MIDWEST)[2] if observed(w))
        class_counts = Counter(a.kind for a in exposed_assets)
        return [(*asset_values(a), class_counts[a.kind]) for a in exposed_assets]

    def _file_features(self):
        for file in self.files:
            try:
                document = json.loads(file.content_text)
                features = (
                    document["features"]
                    if document["type"] == "FeatureCollection"
                    else None
                )
            except (TypeError, KeyError, ValueError):
                continue
            for index, item in enumerate(
                features if isinstance(features, list) else []
            ):
                geometry = item.get("geometry") or {}
                yield (
                    file,
                    index,
                    item.get("properties") or {},
                    shapes.Shape(geometry.get("type"), geometry.get("coordinates", [])),
                )

    def geojson_read(self):
        def parse_timestamp(text: str | None) -> datetime | None:
            try:
                return datetime.fromisoformat(
                    re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)[0] + "Z"
                )
            except (TypeError, ValueError):
                return None

        for file, index, properties, shape in self._file_features():
            identifiers = map(
                properties.get, ("asset_id", "asset_class", "asset_name", "warning_id")
            )
            timestamps = (
                parse_timestamp(properties.get(name)) for name in ("issued", "expired")
            )
            tags = map(properties.get, ("tornado_tag", "damage_tag", "is_emergency"))
            yield file.file_id, index, shape.kind, len(
                shape.vertices
            ), *shape.bounds, *identifiers, *timestamps, *tags

    def explorer_layers(self):
        warning_ids = {
            file.file_path: properties.get("warning_id")
            for file, index, properties, _ in self._file_features()
            if index == 0
        }
        substation_layers = {"Polygon": "substation-fill", "Point": "substation-points"}
        for file, index, properties, shape in self._file_features():
            directory, _, filename = file.file_path.rpartition("/")
            styles = {"power_line": ("power-lines", "Power Line")}
            styles["substation"] = (
                substation_layers.get(str(shape.kind).removeprefix("Multi")),
                "Substation",
            )
            layer, class_label = styles.get(properties.get("asset_class"), (None, None))
            if filename == "grid_assets.geojson" and layer:
                labels = (
                    properties.get("asset_name") or "Unnamed asset",
                    properties.get("asset_id") or "—",
                )
                yield file.file_id, index, warning_ids.get(
                    f"{directory}/warning.geojson"
                ) or "—", layer, class_label, *labels

    def geometry_as_geojson(self):
        for row in deduplicate(self.features):
            geometry_type = row.shape.kind
            geojson = canonical(
                {"type": row.shape.kind, "coordinates": row.shape.coordinates}
            )
            yield row.id, geometry_type and f"ST_{geometry_type}", len(
                row.shape.vertices
            ), geometry_type and geojson

    def geojson_warning_export(self):
        return [
            (*warning_properties(w).values(), *outline(w), canonical(feature(w)))
            for w in get_latest_versions(self.archive)
        ]

    def geojson_asset_export(self):
        for w, assets in find_matches_per_row(
            self.tornadoes, power(self.assets, GRID_CLASSES)
        ):
            document = canonical(
                {"type": "FeatureCollection", "features": list(map(feature, assets))}
            )
            yield w.product_id, len(assets), sum(
                len(a.shape.vertices) for a in assets
            ), document

    def geoparquet_asset_layers(self):
        return [
            (a.id, a.kind, a.name, len(warnings), *outline(a), *a.shape.bounds)
            for a, warnings in self.exposure
            if a.shape.vertices
        ]

    # Geometry

    def features_by_division(self):
        return [
            (a.id, a.kind, area.id, area.subtype)
            for a, area in pairs(self.features, self.divisions)
        ]

    def asset_contacts(self):
        assets = deduplicate(row for row in self.features if row.subtype == "power")
        return [
            (a.id, b.id, a.kind, b.kind)
            for a, b in pairs(assets, assets)
            if a.id < b.id
        ]

    def asset_shape_changes(self):
        features_by_id = {
            row.id: row for row in self.features if row.geometry is not None
        }
        for new in deduplicate(self.changes, "change_id"):
            if (old := features_by_id.get(new.id)) and new.geometry not in (
                None,
                old.geometry,
            ):
                geometry_types = (
                    row.shape.kind and f"ST_{row.shape.kind}" for row in (old, new)
                )
                geojson = new.shape.kind and canonical(
                    {"type": new.shape.kind, "coordinates": new.shape.coordinates}
                )
                yield new.change_id, new.id, *geometry_types, shapes.intersects(
                    old.shape, new.shape
                ), geojson

    def line_exposed_length(self):
        for a, warnings in self.exposure:
            if (
                a.kind == "power_line"
                and warnings
                and a.shape.kind.endswith("LineString")
            ):
                lengths = [shapes.great_circle_km(*edge) for edge in a.shape.edges]
                for w in warnings:
                    exposed_km = sum(
                        km * shapes.fraction_inside(edge, w.shape)
                        for km, edge in zip(lengths, a.shape.edges)
                    )
                    yield a.id, w.product_id, sum(lengths), exposed_km * (
                        exposed_km >= 1e-6
                    )

    def tornado_near_misses(self):
        for w, a in find_candidate_pairs(
            self.tornadoes, power(self.assets, GRID_CLASSES), 0.06
        ):
            if (
                not shapes.intersects(a.shape, w.shape)
                and (distance := shapes.distance(a.shape, w.shape)) <= 0.05
            ):
                yield w.product_id, a.id, a.kind, distance

    def warning_state_area_shares(self):
        for w, states in find_matches_per_row(self.warnings, self.areas()):
            total_area = shapes.covered_area(w.shape, [w.shape])
            for state in states:
                share = (
                    shapes.covered_area(w.shape, [state.shape]) / total_area
                    if total_area
                    else None
                )
                yield w.product_id, state.id, state.region, len(
                    states
                ), share and share * (share >= 1e-6)

    def county_warned_area_share(self):
        for county, county_warnings in find_matches_per_row(
            self.areas("county", 2), self.warnings
        ):
            for phenom, warnings in group_by(
                county_warnings, lambda w: w.phenom
            ).items():
                total_area = shapes.covered_area(county.shape, [county.shape])
                share = (
                    shapes.covered_area(county.shape, [w.shape for w in warnings])
                    / total_area
                    if total_area
                    else None
                )
                yield county.id, county.region, phenom, len(warnings), share

    def nearest_unexposed_substation(self):
        substations = sorted(
            (a for a in power(self.assets, ["substation"]) if a.shape.vertices),
            key=lambda a: a.id,
        )
        coordinates = np.array([a.shape.vertices[0] for a in substations])
        for w, exposed in find_matches_per_row(self.tornadoes, substations):
            unexposed_idx = np.flatnonzero(
                ~np.isin([a.id for a in substations], [a.id for a in exposed])
            )
            for a in exposed:
                sq_distances = (
                    (coordinates[unexposed_idx] - a.shape.vertices[0]) ** 2
                ).sum(axis=1)
                nearest = (
                    (
                        substations[unexposed_idx[sq_distances.argmin()]].id,
                        math.sqrt(sq_distances.min()),
                    )
                    if len(unexposed_idx)
                    else (None, None)
                )
                yield w.product_id, a.id, *nearest

    # Backfills, snapshots and incremental updates

    def exposure_history_backfill(self):
        for year in {w.vtec_year for w in self.archive} & set(range(2000, 2101)):
            groups = group_by(
                pairs(self.assets, get_latest_versions(self.warning_rows(year))),
                lambda p: (p[0].kind, p[1].phenom),
            )
            yield from (
                (year, *key, *compute_pair_counts(exposures))
                for key, exposures in groups.items()
            )

    def known_at(self, cutoff: datetime) -> dict[tuple, tuple[Row, Row]]:
        warnings = get_latest_versions(
            w
            for w in self.warning_rows()
            if w.updated_at is None or w.updated_at < cutoff
        )
        return {(a.id, w.product_id): (a, w) for a, w in pairs(self.assets, warnings)}

    def exposure_snapshots(self):
        cutoffs = [utc(2026, 4, 1), utc(2026, 7, 1), utc(2026, 10, 1), utc(2027, 1, 1)]
        snapshots = [{}, *map(self.known_at, cutoffs)]
        for (index, cutoff), asset_class in product(enumerate(cutoffs), ASSET_CLASSES):
            old, new = (
                {key for key, (a, _) in snapshot.items() if a.kind == asset_class}
                for snapshot in snapshots[index : index + 2]
            )
            yield cutoff, asset_class, len(new), len(new - old), len(old - new)

    def exposure_merge_warning_updates(self):
        old = self.known_at(utc(2026, 7, 1))
        new = self.known_at(datetime.max.replace(tzinfo=timezone.utc))
        for key, (_, w) in (old | new).items():
            matched_action = (
                key in old
                and key in new
                and ("kept" if old[key][1] is w else "updated")
            )
            yield *key, matched_action or (
                "inserted" if key in new else "deleted"
            ), w.expired, w.windtag, w.tornadotag

    @cached_property
    def changed_features(self) -> list[Row]:
        parseable_changes = [
            c for c in self.changes if c.geometry is None or c.shape.kind
        ]
        valid_changes = [
            c
            for c in parseable_changes
            if c.change_type in ("added", "changed", "removed")
        ]
        merged_rows = deduplicate(
            [
                *self.features,
                *sorted(valid_changes, key=lambda c: (c.changed_at, c.change_id)),
            ]
        )
        return [row for row in merged_rows if vars(row).get("change_type") != "removed"]

    def infrastructure_upsert(self):
        return [
            (
                r.id,
                r.subtype,
                r.kind,
                r.name,
                r.operator_id,
                r.geometry,
                vars(r).get("change_id"),
            )
            for r in self.changed_features
        ]

    def exposure_refresh_asset_changes(self):
        snapshots = self.pairs, pairs(power(self.changed_features), self.warnings)
        old, new = (
            {(a.id, w.product_id): (a.kind, w.phenom) for a, w in snapshot}
            for snapshot in snapshots
        )
        return [
            (*key, "lost" if key in old else "gained", *(old.get(key) or new[key]))
            for key in old.keys() ^ new.keys()
        ]

    # Source data quality

    def source_ingest(self):
        tables = {
            "division_areas": self.divisions,
            "weather_warnings": self.archive,
            "infrastructure": self.features,
        }
        for table, row in ((table, row) for table in tables for row in tables[table]):
            shape = row.shape
            status_flags = {
                "missing": row.geometry is None,
                "unreadable": not shape.kind,
                "empty": not shape.vertices,
            }
            status_flags |= {
                "out_of_range": any(
                    abs(x) > 180 or abs(y) > 90 for x, y in shape.vertices
                ),
                "ok": True,
            }
            key = vars(row).get("id") or row.product_id
            status = next(filter(status_flags.get, status_flags))
            yield table, key, status, shape.kind and f"ST_{shape.kind}", len(
                shape.vertices
            ), *shape.bounds

    def warning_quality_audit(self):
        for key, rows in group_by(self.archive, lambda w: (w.wfo, w.vtec_year)).items():
            yield (
                *key,
                len(rows),
                len(deduplicate(rows, "product_id")),
                len(rows) - len({tuple(vars(w).values()) for w in rows}),
                sum(not w.shape.vertices for w in rows),
                len(rows) - len(filter_valid_periods(rows)),
                sum(
                    None not in (w.issued, w.vtec_year) and w.issued.year != w.vtec_year
                    for w in rows
                ),
                sum(not (w.phenom and w.sig) for w in rows),
                sum(
                    (w.phenom, w.sig) == ("TO", "W") and not w.tornadotag for w in rows
                ),
            )

    def product_dedup_loss(self):
        for product_id, matches in group_by(
            find_matches_per_row(self.warning_rows(), self.assets),
            lambda item: item[0].product_id,
        ).items():
            (latest,), polygon_count = get_latest_versions(w for w, _ in matches), len(
                {w.geometry for w, _ in matches} - {None}
            )
            asset_counts = (
                len({a.id for _, assets in matches for a in assets}),
                next(len(assets) for w, assets in matches if w is latest),
            )
            if polygon_count > 1:
                yield product_id, polygon_count, *asset_counts, asset_counts[
                    0
                ] - asset_counts[1]

    # National analysis

    def by_state_and_class(self) -> dict[tuple, list[tuple[Row, list[Row]]]]:
        groups = defaultdict(list)
        for (a, warnings), (_, states) in zip(
            self.exposure, find_matches_per_row(self.assets, self.areas())
        ):
            for code in {state.region for state in states} - {None}:
                groups[code, a.kind].append((a, warnings))
        return groups

    def state_exposure_rates(self):
        for (key, group), phenom in product(
            self.by_state_and_class().items(), WARNING_TYPES
        ):
            exposed_count = sum(
                any(w.phenom == phenom for w in warnings) for _, warnings in group
            )
            yield *key, phenom, len(group), exposed_count, round_ratio(
                100 * exposed_count, len(group)
            )

    def top_exposed_assets_per_state(self):
        for key, group in self.by_state_and_class().items():
            ranked = sorted(
                (-len(warnings), -tornadoes_in(warnings), a.id)
                for a, warnings in group
                if warnings
            )[:10]
            yield from (
                (*key, rank, asset_id, -neg_total, -neg_tornadoes)
                for rank, (neg_total, neg_tornadoes, asset_id) in enumerate(ranked, 1)
            )

    def county_exposure_rollup(self):
        areas = defaultdict(list)
        for (_, warnings), (_, counties) in zip(
            self.exposure, find_matches_per_row(self.assets, self.areas("county", 2))
        ):
            for area in {
                area
                for c in counties
                for area in (("county", c.id), ("state", c.region), ("nation", "US"))
            }:
                areas[area].append(warnings)
        for area, warnings_per_asset in areas.items():
            if area[1] is not None:
                yield (
                    *area,
                    len(warnings_per_asset),
                    sum(map(bool, warnings_per_asset)),
                    sum(tornadoes_in(warnings) > 0 for warnings in warnings_per_asset),
                    sum(map(len, warnings_per_asset)),
                )

    def unexposed_assets(self):
        unexposed = (a for a, warnings in self.exposure if not warnings)
        return [
            (
                a.id,
                a.kind,
                a.operator_id,
                "not_warned" if a.shape.vertices else "shapeless",
            )
            for a in unexposed
        ]

    def warnings_without_assets(self):
        matched_ids = {w.product_id for _, w in self.pairs}
        for w, states in find_matches_per_row(
            [w for w in self.warnings if w.product_id not in matched_ids], self.areas()
        ):
            if states:
                yield w.product_id, w.phenom, w.issued, ",".join(
                    sorted({state.region for state in states} - {None})
                )

    def exposure_dashboard_cube(self):
        cells = defaultdict(list)
        for a, w in self.pairs:
            for cell in product(
                (f"{w.issued:%Y-%m}" if w.issued else "unknown", "ALL"),
                (a.kind, "ALL"),
                (w.phenom, "ALL"),
            ):
                cells[cell].append((a, w))
        return [
            (
                *cell,
                *compute_pair_counts(exposures),
                len({a.id for a, w in exposures if w.is_emergency}),
            )
            for cell, exposures in cells.items()
        ]

    def exposure_heatmap_tiles(self):
        tiles = defaultdict(list)
        for (a, warnings), zoom in product(self.exposure, (6, 9, 12)):
            for lon, lat in a.shape.vertices[:1]:
                if -180 <= lon < 180 and -85 <= lat <= 85:
                    tile_y = (
                        2**zoom
                        * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi)
                        / 2
                    )
                    tiles[
                        zoom,
                        math.floor(2**zoom * (lon + 180) / 360),
                        math.floor(tile_y),
                    ].append(warnings)
        return [
            (
                *tile,
                len(group),
                sum(map(bool, group)),
                sum(map(len, group)),
                sum(map(tornadoes_in, group)),
            )
            for tile, group in tiles.items()
        ]

    # Temporal analysis

    @staticmethod
    def _episodes(warnings: list[Row]) -> list[list[datetime]]:
        merged = []
        for start, end in sorted(
            (w.issued, w.expired) for w in filter_valid_periods(warnings)
        ):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged

    def asset_time_under_warning(self):
        for a, warnings in self.exposure:
            if durations := [
                minutes_between(*episode) for episode in self._episodes(warnings)
            ]:
                max_concurrent = max(
                    sum(is_in_force(other, w.issued) for other in warnings)
                    for w in warnings
                )
                yield a.id, len(durations), sum(durations), max(
                    durations
                ), max_concurrent

    def operator_peak_exposure(self):
        for operator_id, group in group_by(
            self.exposure, lambda item: item[0].operator_id
        ).items():
            episodes = Counter(
                tuple(episode)
                for _, warnings in group
                for episode in self._episodes(warnings)
            )
            peak_candidates = [
                (
                    -sum(
                        n for (start, end), n in episodes.items() if start <= ts < end
                    ),
                    ts,
                )
                for ts, _ in episodes
            ]
            if peak_candidates and operator_id is not None:
                yield operator_id, len(group), -min(peak_candidates)[0], min(
                    peak_candidates
                )[1]

    def warning_escalations(self):
        for a, warnings in self.exposure:
            for w in (w for w in warnings if w.phenom == "TO"):
                prior_warnings = [
                    (prior.issued, prior.product_id)
                    for prior in warnings
                    if prior.phenom == "SV"
                    and is_in_force(prior, w.issued)
                    and prior.issued < w.issued
                ]
                if prior_warnings:
                    yield a.id, w.product_id, min(prior_warnings)[1], minutes_between(
                        min(prior_warnings)[0], w.issued
                    )

    def watch_lead_time(self):
        for w, watches in find_matches_per_row(
            self.warnings, get_latest_versions(self.warning_rows(None, sig="A"))
        ):
            active = sorted(
                (watch.issued, watch.product_id)
                for watch in watches
                if is_in_force(watch, w.issued)
            )
            earliest = (
                (active[0][1], minutes_between(active[0][0], w.issued))
                if active
                else (None, None)
            )
            yield w.product_id, w.phenom, len(active), *earliest

    # Ratings and outages

    def _rating(self, asset: Row, predicate: Callable[[Row], bool]) -> Row | None:
        return max(
            filter(predicate, self.ratings[asset.id]),
            key=lambda r: (r.valid_from, r.rating_id),
            default=None,
        )

    def asset_priority_ranking(self):
        for operator_id, group in group_by(
            self.exposure, lambda item: item[0].operator_id
        ).items():
            rows = [
                (
                    a.id,
                    any(w.is_emergency for w in warnings),
                    any(map(observed, warnings)),
                    getattr(self._rating(a, bool), "tier", None),
                    len(warnings),
                )
                for a, warnings in group
                if warnings
            ]
            rows.sort(
                key=lambda r: (
                    not r[1],
                    not r[2],
                    math.inf if r[3] is None else r[3],
                    -r[4],
                    r[0],
                )
            )
            yield from (
                (row[0], operator_id, priority, *row[1:])
                for priority, row in enumerate(rows, 1)
            )

    def customers_at_risk(self):
        for product_id, exposures in group_by(
            self.pairs, lambda pair: pair[1].product_id
        ).items():
            issued = exposures[0][1].issued
            ratings = list(
                filter(
                    None,
                    (
                        self._rating(
                            a, lambda r, as_of=issued: as_of and r.valid_from <= as_of
                        )
                        for a, _ in exposures
                    ),
                )
            )
            yield (
                product_id,
                len(exposures),
                len(ratings),
                sum(r.tier == 1 for r in ratings),
                sum(r.customers_served or 0 for r in ratings),
            )

    def _outage_warnings(
        self, warnings: list[Row]
    ) -> list[tuple[Row, list[Row] | None]]:
        outage_asset_ids = {outage.asset_id for outage in self.outages}
        warnings_by_asset = {
            a.id: matches
            for a, matches in find_matches_per_row(
                deduplicate(row for row in self.features if row.id in outage_asset_ids),
                warnings,
            )
        }
        return [
            (
                o,
                (
                    [
                        w
                        for w in warnings_by_asset[o.asset_id]
                        if is_in_force(w, o.started_at)
                    ]
                    if o.asset_id in warnings_by_asset
                    else None
                ),
            )
            for o in self.outages
        ]

    def outage_warning_attribution(self):
        for outage, warnings in self._outage_warnings(
            get_latest_versions(self.warning_rows(None))
        ):
            if warnings:
                w = min(
                    warnings,
                    key=lambda w: (
                        w.phenom != "TO",
                        -w.issued.timestamp(),
                        w.product_id,
                    ),
                )
                yield outage.outage_id, "warned", len(
                    warnings
                ), w.product_id, w.phenom, minutes_between(w.issued, outage.started_at)
            else:
                yield outage.outage_id, (
                    "unknown_asset" if warnings is None else "unwarned"
                ), 0, None, None, None

    def hits(self, warnings: list[Row]) -> list[tuple[Row, Row, bool]]:
        outages_by_asset = group_by(self.outages, lambda outage: outage.asset_id)
        return [
            (a, w, any(is_in_force(w, o.started_at) for o in outages_by_asset[a.id]))
            for a, w in pairs(self.assets, filter_valid_periods(warnings))
        ]

    def outage_rate_by_severity(self):
        groups = group_by(
            self.hits(self.warnings),
            lambda r: (r[0].kind, r[1].phenom, r[1].tornadotag, r[1].damagetag),
        )
        return [
            (*key, len(rows), outage_count, outage_count / len(rows))
            for key, rows in groups.items()
            for outage_count in [sum(r[2] for r in rows)]
        ]

    # Graph analysis

    @cached_property
    def _line_ends(self) -> list[tuple[str, tuple]]:
        lines = [
            a
            for a in power(self.assets, ["power_line"])
            if str(a.shape.kind).endswith("LineString")
        ]
        return [
            (a.id, tuple(endpoint))
            for a in lines
            for path in a.shape.paths
            for endpoint in (path[0], path[-1])
        ]

    def _junctions_of(self, asset_class: str) -> list[tuple[Row, set]]:
        junctions = [
            Row(at=point, shape=shapes.Shape("Point", point))
            for point in {point for _, point in self._line_ends}
        ]
        return [
            (a, {junction.at for junction in matches})
            for a, matches in find_matches_per_row(
                power(self.assets, [asset_class]), junctions
            )
        ]

    def grid_components(self):
        exposed_ids = {
            a.id
            for a in filter_intersecting(
                power(self.assets, ["power_line"]),
                get_latest_versions(self.warning_rows(types=["TO"])),
            )
        }
        for component in find_connected_components(
            (line_id for line_id, _ in self._line_ends), self._line_ends
        ):
            line_ids = [node for node in component if isinstance(node, str)]
            summary = (
                min(line_ids),
                len(line_ids),
                len(exposed_ids.intersection(line_ids)),
            )
            yield from ((line_id, *summary) for line_id in line_ids)

    def substation_hops_to_generator(self):
        distances = compute_hop_distances(
            self._line_ends,
            (node for _, nodes in self._junctions_of("generator") for node in nodes),
        )
        substation_warnings = find_matches_per_row(
            power(self.assets, ["substation"]),
            get_latest_versions(self.warning_rows(types=["TO"])),
        )
        for (a, nodes), (_, warnings) in zip(
            self._junctions_of("substation"), substation_warnings
        ):
            yield a.id, min(
                (distances[node] // 2 for node in nodes if node in distances),
                default=None,
            ), len(warnings)

    def tornado_islanding(self):
        generator_nodes = [
            node for _, nodes in self._junctions_of("generator") for node in nodes
        ]
        substations = self._junctions_of("substation")

        def find_supplied_substations(removed_ids: set[str]) -> set[str]:
            reachable = compute_hop_distances(
                (edge for edge in self._line_ends if edge[0] not in removed_ids),
                generator_nodes,
            )
            return {
                a.id
                for a, nodes in substations
                if any(node in reachable for node in nodes)
            }

        baseline_ids = find_supplied_substations(set())
        for w, assets in find_matches_per_row(
            self.tornadoes, power(self.assets, GRID_CLASSES)
        ):
            exposed_ids = {a.id for a in assets}
            yield from (
                (w.product_id, asset_id, asset_id in exposed_ids)
                for asset_id in baseline_ids - find_supplied_substations(exposed_ids)
            )

    def storm_outbreak_clusters(self):
        issue_times = {w.product_id: w.issued for w in self.warnings}
        pairs_by_warning = group_by(self.pairs, lambda pair: pair[1].product_id)
        overlapping = pairs(
            filter_valid_periods(self.warnings), filter_valid_periods(self.warnings)
        )
        edges = [
            (v.product_id, w.product_id)
            for v, w in overlapping
            if v.issued < w.expired and w.issued < v.expired
        ]
        for cluster in find_connected_components(issue_times, edges):
            start = min(filter(None, map(issue_times.get, cluster)), default=None)
            summary = (
                min(cluster),
                len(cluster),
                start,
                len(
                    {
                        a.id
                        for product_id in cluster
                        for a, _ in pairs_by_warning[product_id]
                    }
                ),
            )
            yield from ((product_id, *summary) for product_id in cluster)

    def exposure_hotspots(self):
        cell_counts = Counter(
            tuple(math.floor(64 * coord) for coord in a.shape.vertices[0])
            for a, w in self.pairs
            if w.phenom == "TO"
        )
        total = cell_counts.total()
        hot_cells = {
            cell
            for cell, count in cell_counts.items()
            if count * len(cell_counts) >= 2 * total
        }
        neighbour_edges = (
            ((x, y), (x + dx, y + dy))
            for x, y in hot_cells
            for dx, dy in product((-1, 0, 1), repeat=2)
        )
        for hotspot in find_connected_components(
            hot_cells, (edge for edge in neighbour_edges if edge[1] in hot_cells)
        ):
            yield from (
                (
                    *cell,
                    cell_counts[cell],
                    *min(hotspot),
                    len(hotspot),
                    sum(map(cell_counts.get, hotspot)),
                )
                for cell in hotspot
            )

    # Streaming jobs

    def stream_exposure_alerts(self):
        urgent = [
            w for w in self.archive if w.sig == "W" and (w.is_emergency or observed(w))
        ]
        return {
            (w.product_id, a.id, a.kind, a.operator_id)
            for a, w in pairs(power(self.assets, GRID_CLASSES), urgent)
        }

    def stream_exposure_upsert(self):
        return [
            (a.id, a.kind, w.product_id, w.phenom, w.expired, w.windtag, w.tornadotag)
            for a, w in self.pairs
        ]

    def stream_state_warning_hours(self):
        warning_state_pairs = pairs(
            [w for w in self.warning_rows(None) if w.issued],
            [s for s in self.areas() if s.region is not None],
        )
        hourly_groups = group_by(
            warning_state_pairs,
            lambda p: (
                p[1].region,
                p[0].issued.replace(minute=0, second=0, microsecond=0),
                p[0].phenom,
            ),
        )
        for key, group in hourly_groups.items():
            product_id_sets = [
                {w.product_id for w, _ in group},
                {w.product_id for w, _ in group if w.is_emergency},
            ]
            yield *key, *map(len, product_id_sets), greatest(
                w.windtag for w, _ in group
            )

    def stream_asset_exposure_counters(self):
        for a, warnings in find_matches_per_row(self.assets, self.warning_rows()):
            product_id_sets = [
                {w.product_id for w in warnings},
                {w.product_id for w in warnings if w.phenom == "TO"},
            ]
            if warnings:
                yield (
                    a.id,
                    *map(len, product_id_sets),
                    *(
                        greatest(vars(w)[name] for w in warnings)
                        for name in ("windtag", "hailtag", "issued")
                    ),
                )

    def stream_outage_warning_match(self):
        matches = (
            (o, w)
            for o, warnings in self._outage_warnings(self.warning_rows(None))
            for w in warnings or ()
        )
        return {
            (o.outage_id, w.product_id, o.asset_id, o.started_at, o.customers_out)
            for o, w in matches
        }

    def stream_operator_storm_sessions(self):
        exposures = pairs(
            [a for a in self.assets if a.operator_id is not None],
            [w for w in self.warning_rows() if w.issued],
        )
        exposures.sort(key=lambda pair: pair[1].issued)
        for operator_id, operator_exposures in group_by(
            exposures, lambda pair: pair[0].operator_id
        ).items():
            sessions = []
            for a, w in operator_exposures:
                if not sessions or w.issued - sessions[-1][-1][1].issued > timedelta(
                    hours=6
                ):
                    sessions.append([])
                sessions[-1].append((a, w))
            for session in sessions:
                _, asset_count, warning_count = compute_pair_counts(session)
                yield operator_id, session[0][1].issued, session[-1][
                    1
                ].issued, warning_count, asset_count
