"""Nearest lines to points: a join that searches rings of square tiles until no closer line is possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseclock.config import TransverseMercator
from caseclock.functions.geo import lonlat_to_grid
from caseclock.session import fresh_folder
from caseclock.sources.tables import publish

#: Distances closer together than this count as equal, in metres.
EQUAL = 0.01
#: Width of the first tiles in metres. Every round doubles it for the points that are left.
FIRST_TILE = 500.0


def finite_vertices(vertices: Column) -> Column:
    return F.filter(vertices, lambda v: (F.abs(v["x"]) < float("inf")) & (F.abs(v["y"]) < float("inf")))


def straight_pieces(lines: DataFrame, key: str = "segment_id") -> DataFrame:
    """The straight pieces (x1, y1, x2, y2) of all lines with their key; a part of one vertex is a piece without length.

    Vertices without finite coordinates are skipped, so lines without any give no rows.
    """
    xy = lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))
    runs = lines.select(key, F.explode(F.flatten("coords")).alias("v")).select(key, F.transform(finite_vertices(F.col("v")), xy).alias("v"))
    n = F.size("v")
    ends = F.arrays_zip(F.slice("v", 1, F.greatest(n - 1, F.lit(1))).alias("a"), F.slice("v", F.least(n, F.lit(2)), F.greatest(n - 1, F.lit(1))).alias("b"))
    return (runs.where(n > 0).select(key, F.explode(ends).alias("p"))
            .select(key, F.col("p.a.x").alias("x1"), F.col("p.a.y").alias("y1"), F.col("p.b.x").alias("x2"), F.col("p.b.y").alias("y2")))


def shortened(pieces: DataFrame, size: float) -> DataFrame:
    """The pieces, each cut evenly into as many as it takes for none to be longer than `size`."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    cut = (pieces.withColumn("cuts", F.greatest(F.ceil(F.hypot(dx, dy) / size), F.lit(1)))
           .withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))))
    at = lambda a, d, k: F.col(a) + d * k / F.col("cuts")
    return cut.select(*(c for c in pieces.columns if c not in ("x1", "y1", "x2", "y2")),
                      at("x1", dx, F.col("k")).alias("x1"), at("y1", dy, F.col("k")).alias("y1"),
                      at("x1", dx, F.col("k") + 1).alias("x2"), at("y1", dy, F.col("k") + 1).alias("y2"))


def on_tiles(pieces: DataFrame, size: float) -> DataFrame:
    """The pieces once for each tile (tx, ty) that they may touch."""
    span = lambda a, b: F.explode(F.sequence(F.floor(F.least(a, b) / size), F.floor(F.greatest(a, b) / size)))
    return pieces.withColumn("tx", span("x1", "x2")).withColumn("ty", span("y1", "y2"))


def tiled(pieces: DataFrame, size: float) -> DataFrame:
    """The pieces, cut to at most a tile's width, once for each tile (tx, ty) that they may touch."""
    return on_tiles(shortened(pieces, size), size)


def distance_to_piece(x: Column, y: Column) -> Column:
    """Metres from a point to the nearest place of the piece x1, y1, x2, y2."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    length = dx * dx + dy * dy
    t = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((x - F.col("x1")) * dx + (y - F.col("y1")) * dy) / length))).otherwise(0.0)
    return F.hypot(x - F.col("x1") - t * dx, y - F.col("y1") - t * dy)


def nearest_lines(points: DataFrame, lines: DataFrame, key: str = "segment_id") -> DataFrame:
    """Rows (x, y, key, distance) for every distinct point: the nearest line and its distance, however far.

    Among lines about equally near, the least key wins. A point meets the pieces in the nine tiles around
    it; whatever it finds within a tile's width is final, and the others go on with tiles twice as wide.
    Without lines there are no rows.
    """
    spark = points.sparkSession
    keep = lambda df, name: publish(df, fresh_folder(spark, name))
    pieces = keep(straight_pieces(lines, key), "line-pieces")
    left = keep(points.where("x is not null and y is not null").select("x", "y").distinct(), "points-to-place")
    ends = pieces.select("x1", "y1").union(pieces.select("x2", "y2")).union(left)
    low_x, high_x, low_y, high_y, n = ends.agg(F.min("x1"), F.max("x1"), F.min("y1"), F.max("y1"), F.count("*")).first()
    found, size, whole = [], FIRST_TILE, max(high_x - low_x, high_y - low_y) if n else 0.0
    of_point = Window.partitionBy("x", "y")
    near = F.sequence(F.lit(-1), F.lit(1))
    while pieces.head(1) and left.head(1):
        last = size > whole  # the nine tiles hold everything
        around = (left.withColumn("i", F.explode(near)).withColumn("j", F.explode(near))
                  .select("x", "y", (F.floor(F.col("x") / size) + F.col("i")).alias("tx"), (F.floor(F.col("y") / size) + F.col("j")).alias("ty")))
        each = (around.join(tiled(pieces, size), ["tx", "ty"]).groupBy("x", "y", key)
                .agg(F.min(distance_to_piece(F.col("x"), F.col("y"))).alias("d")))
        best = (each.withColumn("distance", F.min("d").over(of_point)).where(F.col("d") <= F.col("distance") + EQUAL)
                .groupBy("x", "y", "distance").agg(F.min(key).alias(key)))
        done = keep(best if last else best.where(F.col("distance") + EQUAL <= size), "nearest-lines")
        found.append(done.select("x", "y", key, "distance"))
        if last:
            break
        left, size = keep(left.join(done, ["x", "y"], "left_anti"), "points-to-place"), 2 * size
    if not found:
        return left.limit(0).select("x", "y", F.lit(None).cast(lines.schema[key].dataType).alias(key), F.lit(0.0).alias("distance"))
    return reduce(DataFrame.union, found)


def case_nearest_river(case_mart: DataFrame, segments: DataFrame, grid: TransverseMercator) -> DataFrame:
    """Per located case its nearest river or stream and the distance in metres; nulls where no line can be used."""
    x, y = lonlat_to_grid(F.col("longitud"), F.col("latitud"), grid)
    cases = publish(case_mart.where("latitud is not null and longitud is not null").select("tramite_id", x.alias("x"), y.alias("y")),
                    fresh_folder(case_mart.sparkSession, "located-cases"))
    name = F.col("N_QUEBRADA")
    named = segments.select("segment_id", F.when((name != "") & (name != "None"), name).alias("N_QUEBRADA"))
    return (cases.join(nearest_lines(cases, segments), ["x", "y"], "left").join(named, "segment_id", "left")
            .select("tramite_id", "segment_id", "N_QUEBRADA", F.col("distance").alias("distancia_m")))
