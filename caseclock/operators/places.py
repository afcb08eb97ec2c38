"""Which map polygon a point lies in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import POINT_BOX, Box, TransverseMercator
from caseclock.functions.geo import tile_xy
from caseclock.operators.geometry import coords_lonlat
from caseclock.operators.labels import with_municipality_label

#: Points and shapes meet by map tile; one of this zoom is about ten kilometres wide.
ZOOM = 12


def in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point crosses the ring an odd number of times; open rings are closed."""
    end = F.get(ring, F.size(ring) - 1)
    start = F.struct(F.lit(False).alias("odd"), end["x"].alias("x"), end["y"].alias("y"))

    def cross(a: Column, v: Column) -> Column:
        spans = (a["y"] > y) != (v["y"] > y)
        hit = F.when(spans, x < v["x"] + (a["x"] - v["x"]) * (y - v["y"]) / (a["y"] - v["y"])).otherwise(False)
        return F.struct((a["odd"] != hit).alias("odd"), v["x"].alias("x"), v["y"].alias("y"))

    return F.aggregate(ring, start, cross, lambda a: a["odd"])


def contains(coords: Column, x: Column, y: Column) -> Column:
    """Whether the point lies inside the outer ring of a part and in none of that part's holes."""
    return F.exists(coords, lambda part: in_ring(F.get(part, F.lit(0)), x, y)
                    & ~F.exists(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), lambda hole: in_ring(hole, x, y)))


def shape_tiles(shapes: DataFrame, grid: TransverseMercator, box: Box = POINT_BOX) -> DataFrame:
    """Shapes in degrees, once for every tile (tx, ty) that their part of `box` touches.

    Vertices without finite coordinates are left out, and so are shapes without any vertex.
    """
    finite = lambda v: (F.abs(v["x"]) < float("inf")) & (F.abs(v["y"]) < float("inf"))
    clean = F.transform("coords", lambda part: F.transform(part, lambda ring: F.filter(ring, finite)))
    rows = shapes.withColumn("coords", coords_lonlat(clean, grid))
    flat = F.flatten(F.flatten("coords"))
    xs, ys = F.transform(flat, lambda v: v["x"]), F.transform(flat, lambda v: v["y"])
    west, east = F.greatest(F.array_min(xs), F.lit(box.lon_min)), F.least(F.array_max(xs), F.lit(box.lon_max))
    south, north = F.greatest(F.array_min(ys), F.lit(box.lat_min)), F.least(F.array_max(ys), F.lit(box.lat_max))
    rows = (rows.where(F.size(flat) > 0).withColumns({"_w": west, "_e": east, "_s": south, "_n": north})
            .where("_w <= _e and _s <= _n"))
    x0, y0 = tile_xy(F.col("_w"), F.col("_n"), ZOOM)
    x1, y1 = tile_xy(F.col("_e"), F.col("_s"), ZOOM)
    return (rows.withColumn("tx", F.explode(F.sequence(x0, x1))).withColumn("ty", F.explode(F.sequence(y0, y1)))
            .drop("_w", "_e", "_s", "_n"))


def municipality_by_location(case_mart: DataFrame, shapes: DataFrame, spellings: DataFrame, grid: TransverseMercator) -> DataFrame:
    """Per located case and municipality polygon around it: the recorded and the mapped municipality, and whether they agree."""
    x, y = tile_xy(F.col("longitud"), F.col("latitud"), ZOOM)
    located = with_municipality_label(
        case_mart.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()).select("tramite_id", "municipio", "latitud", "longitud"),
        "municipio", spellings, "municipio_registrado").withColumns({"px": x, "py": y})
    areas = with_municipality_label(shapes.where(F.col("layer") == "municipio").select("shape_id", "MpNombre", "coords"),
                                    "MpNombre", spellings, "municipio_mapa")
    areas = shape_tiles(areas, grid)
    around = ((F.col("px") == F.col("tx")) & (F.col("py") == F.col("ty")) & contains(F.col("coords"), F.col("longitud"), F.col("latitud")))
    return located.join(areas, around, "left").select(
        "tramite_id", "shape_id", "municipio_registrado", "municipio_mapa",
        F.coalesce(F.col("municipio_registrado") == F.col("municipio_mapa"), F.lit(False)).alias("coincide"))
