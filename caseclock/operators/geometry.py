"""Map layers: grid vertices to degrees, box filter, vertex thinning and GeoJSON lines.

Projection and box tests are Column expressions inside nested ``transform``;
only the Douglas-Peucker thinning, which is inherently recursive per line,
runs in Python -- vectorised NumPy over Arrow batches via ``mapInArrow``, one
feature at a time, parallel over partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseclock.config import LAYER_BOX, WEB_MERCATOR_RADIUS, Box, TransverseMercator
from caseclock.functions.geo import grid_to_lonlat, map_vertices

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
COORDS = T.ArrayType(T.ArrayType(T.ArrayType(XY)))


def vertices_lonlat(shapes: DataFrame, grid: TransverseMercator, key: str = "shape_id") -> DataFrame:
    """One row per vertex: key, part, ring, vertex (0-based) and lon/lat; z is ignored."""
    parts = shapes.select(key, F.posexplode("coords").alias("part", "rings"))
    rings = parts.select(key, "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select(key, "part", "ring", F.posexplode("verts").alias("vertex", "v"))
    lon, lat = grid_to_lonlat(F.col("v.x"), F.col("v.y"), grid)
    return verts.select(key, F.col("part").cast("int"), F.col("ring").cast("int"),
                        F.col("vertex").cast("int"), lon.alias("lon"), lat.alias("lat"))


def coords_lonlat(coords: Column, grid: TransverseMercator) -> Column:
    """Nested grid coordinates to nested (x = lon, y = lat) degrees."""
    def convert(v: Column) -> Column:
        lon, lat = grid_to_lonlat(v["x"], v["y"], grid)
        return F.struct(lon.alias("x"), lat.alias("y"))
    return map_vertices(coords, convert)


def touches_box(coords: Column, box: Box = LAYER_BOX) -> Column:
    """Envelope of all vertices touches the box (boundary contact counts)."""
    flat = F.flatten(F.flatten(coords))
    xs, ys = F.transform(flat, lambda v: v["x"]), F.transform(flat, lambda v: v["y"])
    return ((F.array_max(xs) >= box.lon_min) & (F.array_min(xs) <= box.lon_max)
            & (F.array_max(ys) >= box.lat_min) & (F.array_min(ys) <= box.lat_max))


def segment_distances(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    ab = b - a
    denom = float(ab @ ab)
    if denom == 0.0:
        return np.hypot(p[:, 0] - a[0], p[:, 1] - a[1])
    t = np.clip(((p - a) @ ab) / denom, 0.0, 1.0)
    proj = a + t[:, None] * ab
    return np.hypot(p[:, 0] - proj[:, 0], p[:, 1] - proj[:, 1])


def douglas_peucker(pts: np.ndarray, tol: float, min_points: int = 2) -> np.ndarray:
    """Mask of kept vertices: both ends, then recursively the farthest vertex beyond ``tol``.

    Distances are to the segment joining the two kept ends (to the end itself
    when both coincide); ties take the earliest vertex; a vertex exactly at the
    tolerance is dropped. If fewer than ``min_points`` survive, the farthest
    remaining vertices are added back so closed rings stay valid.
    """
    n = len(pts)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        d = segment_distances(pts[i + 1:j], pts[i], pts[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    while keep.sum() < min(min_points, n):
        idx = np.flatnonzero(keep)
        best, best_m = -1.0, -1
        for i, j in zip(idx[:-1], idx[1:]):
            if j > i + 1:
                d = segment_distances(pts[i + 1:j], pts[i], pts[j])
                k = int(np.argmax(d))
                if d[k] > best:
                    best, best_m = float(d[k]), i + 1 + k
        if best_m < 0:
            break
        keep[best_m] = True
    return keep


def mercator(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    r = WEB_MERCATOR_RADIUS
    return np.column_stack([r * np.radians(lon), r * np.arcsinh(np.tan(np.radians(lat)))])


def _lengths(lists: pa.Array) -> np.ndarray:
    """Entries of every list; NULL counts as empty."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _nested(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of neighbouring values, for runs of the given lengths."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def _thin(coords: pa.Array, tolerances: np.ndarray, closed_rings: bool, mercator_out: bool) -> list[pa.Array]:
    """Thinned coordinates of a batch, with kept and dropped vertices per row; empty rings and parts go."""
    parts = coords.flatten()
    rings = parts.flatten()
    per_row, per_part, per_ring = _lengths(coords), _lengths(parts), _lengths(rings)
    lon, lat = (v.to_numpy(zero_copy_only=False).astype(float) for v in rings.flatten().flatten())
    xy = mercator(lon, lat)
    ring_tolerance = np.repeat(np.repeat(tolerances, per_row), per_part)
    ends = np.cumsum(per_ring)
    keep = np.zeros(len(lon), bool)
    for a, b, tol in zip(ends - per_ring, ends, ring_tolerance):
        keep[a:b] = douglas_peucker(xy[a:b], tol, 4 if closed_rings else 2)
    x, y = (xy[:, 0], xy[:, 1]) if mercator_out else (lon, lat)
    kept = _sums(keep, per_ring)
    rings_left, kept_row = _sums(kept > 0, per_part), _sums(_sums(kept, per_part), per_row)
    all_row = _sums(_sums(per_ring, per_part), per_row)
    vertices = pa.StructArray.from_arrays([pa.array(x[keep]), pa.array(y[keep])], ["x", "y"])
    out = _nested(_nested(_nested(vertices, kept[kept > 0]), rings_left[rings_left > 0]), _sums(rings_left > 0, per_row))
    return [out, pa.array(kept_row, pa.int64()), pa.array(all_row - kept_row, pa.int64())]


def simplify(df: DataFrame, tolerance: Column, closed_rings: bool, mercator_out: bool = False) -> DataFrame:
    """Thin every ring of ``coords`` (lon/lat) in web-Mercator metres with a per-row tolerance.

    Other columns pass through. Adds kept and dropped vertex counts; coordinates stay in degrees
    unless ``mercator_out``. Runs in Arrow batches on the executors.
    """
    others = [f for f in df.schema.fields if f.name != "coords"]
    names = [f.name for f in others] + ["coords", "kept", "dropped"]
    schema = T.StructType(others + [T.StructField("coords", COORDS), T.StructField("kept", T.LongType()),
                                    T.StructField("dropped", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tolerances = batch.column("__tol").to_numpy(zero_copy_only=False)
            thin = _thin(batch.column("coords"), tolerances, closed_rings, mercator_out)
            yield pa.RecordBatch.from_arrays([batch.column(f) for f in names[:-3]] + thin, names)

    return df.withColumn("__tol", tolerance.cast("double")).mapInArrow(run, schema)


def _absent(c: Column) -> Column:
    """NULL for NULL or a 'nan' placeholder."""
    return F.when(c.isNotNull() & (F.lower(F.trim(c)) != "nan"), c)


def polygon_layer(shapes: DataFrame, layer: str, props: list[str], grid: TransverseMercator,
                  tolerance: float = 8.0, box: Box = LAYER_BOX) -> DataFrame:
    """Polygons of one layer: to degrees, simplified, then kept when touching the box."""
    rows = shapes.where(F.col("layer") == layer).select(
        "shape_id", *[_absent(F.col(p)).alias(p) for p in props], "geom_type",
        coords_lonlat(F.col("coords"), grid).alias("coords"))
    thin = simplify(rows, F.lit(tolerance), closed_rings=True)
    out = thin.where(F.size(F.flatten(F.flatten("coords"))) > 0).where(touches_box(F.col("coords"), box))
    return out.select("shape_id", *props, "geom_type", "coords")


def river_layer(segments: DataFrame, grid: TransverseMercator, main_tol: float = 20.0,
                other_tol: float = 50.0, box: Box = LAYER_BOX) -> DataFrame:
    """River lines: to degrees, kept when touching the box, then simplified by river class."""
    name = F.col("N_QUEBRADA")
    rows = segments.select(
        "segment_id", F.when(F.col("RIO") == 1, 1).otherwise(0).cast("int").alias("RIO"),
        F.when(name.isNull() | (name == "") | (name == "None"), F.lit(None)).otherwise(name).alias("N_QUEBRADA"),
        "geom_type", coords_lonlat(F.col("coords"), grid).alias("coords"))
    rows = rows.where(F.size(F.flatten(F.flatten("coords"))) > 0).where(touches_box(F.col("coords"), box))
    tol = F.when(F.col("RIO") == 1, main_tol).otherwise(other_tol)
    thin = simplify(rows, tol, closed_rings=False)
    return thin.where(F.size(F.flatten(F.flatten("coords"))) > 0).select(
        "segment_id", "RIO", "N_QUEBRADA", "geom_type", "coords")


def simplify_lines(segments: DataFrame, grid: TransverseMercator, main_tol: float = 20.0,
                   other_tol: float = 50.0, box: Box = LAYER_BOX) -> DataFrame:
    """Per kept river segment: vertices kept per part in web-Mercator metres, and counts."""
    rows = segments.select("segment_id", F.when(F.col("RIO") == 1, 1).otherwise(0).alias("rio"),
                           coords_lonlat(F.col("coords"), grid).alias("coords"))
    rows = rows.where(F.size(F.flatten(F.flatten("coords"))) > 0).where(touches_box(F.col("coords"), box))
    tol = F.when(F.col("rio") == 1, main_tol).otherwise(other_tol)
    thin = simplify(rows, tol, closed_rings=False, mercator_out=True)
    return thin.select("segment_id", "kept", "dropped",
                       F.transform("coords", lambda p: p[0]).alias("parts"))


def label_points(river: DataFrame, n: int = 60) -> DataFrame:
    """One label point for each of the first ``n`` named main rivers, by segment id.

    The point is the middle vertex of the first part of the simplified line.
    """
    cand = river.where((F.col("RIO") == 1) & F.col("N_QUEBRADA").isNotNull()).orderBy("segment_id").limit(n)
    first = F.element_at(F.col("coords"), 1).getItem(0)
    mid = F.element_at(first, (F.floor(F.size(first) / 2) + 1).cast("int"))
    return cand.select("segment_id", "N_QUEBRADA", F.round(mid["x"], 6).alias("lon"),
                       F.round(mid["y"], 6).alias("lat"))


def _positions(ring: Column) -> Column:
    return F.transform(ring, lambda v: F.array(v["x"], v["y"]))


def geometry_json(geom_type: Column, coords: Column) -> Column:
    """GeoJSON geometry object of (part, ring, vertex) coordinates as a JSON string."""
    first_part = F.element_at(coords, 1)
    coordinates = (
        F.when(geom_type == "Polygon", F.to_json(F.transform(first_part, _positions)))
        .when(geom_type == "MultiPolygon",
              F.to_json(F.transform(coords, lambda part: F.transform(part, _positions))))
        .when(geom_type == "LineString", F.to_json(_positions(F.element_at(first_part, 1))))
        .when(geom_type == "MultiLineString",
              F.to_json(F.transform(coords, lambda part: _positions(F.element_at(part, 1))))))
    return F.concat(F.lit('{"type":"'), geom_type, F.lit('","coordinates":'), coordinates, F.lit("}"))


def point_json(lon: Column, lat: Column) -> Column:
    """GeoJSON Point geometry as a JSON string."""
    return F.concat(F.lit('{"type":"Point","coordinates":'), F.to_json(F.array(lon, lat)), F.lit("}"))


def geojson_lines(df: DataFrame, key: str, props: list[str], layer: str | None = None,
                  with_id: bool = False, geom: Column | None = None) -> DataFrame:
    """One GeoJSON Feature per row, as a JSON string column ``value``.

    With ``with_id`` features get a 0-based id in key order; only the keys are
    ranked, so no geometry moves. Keys must be unique then.
    With ``layer`` every feature's properties carry it as ``capa``.
    """
    prop_cols = [F.col(p) for p in props]
    if layer is not None:
        prop_cols.append(F.lit(layer).alias("capa"))
    geometry = geom if geom is not None else geometry_json(F.col("geom_type"), F.col("coords"))
    out = df
    head = F.lit('{"type":"Feature",')
    if with_id:
        ids = df.select(F.col(key).alias("__key"), (F.row_number().over(Window.orderBy(key)) - 1).alias("__id"))
        out = out.join(ids, F.col(key) == F.col("__key"))
        head = F.concat(head, F.lit('"id":'), F.col("__id").cast("string"), F.lit(","))
    value = F.concat(head, F.lit('"properties":'),
                     F.to_json(F.struct(*prop_cols), {"ignoreNullFields": "false"}),
                     F.lit(',"geometry":'), geometry, F.lit("}"))
    return out.select(value.alias("value"))


def write_features(lines: DataFrame, path: str) -> None:
    """Write GeoJSON features, one per line (newline-delimited GeoJSON)."""
    lines.write.mode("overwrite").text(path)
