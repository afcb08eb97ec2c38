"""What lies in each sub-basin: its area, its rivers and streams, and the permit cases.

Lines are cut wherever they meet a border. Each bit then lies in or out of a shape as a whole, so its middle
stands for it, and lengths and cases alike become weighted points to be placed in shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import TransverseMercator
from caseclock.functions.geo import lonlat_to_grid
from caseclock.operators.nearest import finite_vertices, on_tiles, shortened, straight_pieces, tiled
from caseclock.session import fresh_folder
from caseclock.sources.tables import publish

#: Tiles in which lines meet borders, and those in which points meet shapes, in metres.
LINE_TILE, SHAPE_TILE = 500.0, 500.0
#: Borders reach this share of their length beyond their ends, so that a line through a vertex is always cut.
SLACK = 1e-9


def closed_rings(coords: Column) -> Column:
    """Rings of vertices (x, y) that end where they start, without vertices that are not finite."""
    xy = lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))
    plain = F.transform(coords, lambda part: F.transform(part, lambda ring: F.transform(finite_vertices(ring), xy)))
    return F.transform(plain, lambda part: F.transform(part, lambda ring: F.concat(ring, F.slice(ring, 1, 1))))


def ring_area(ring: Column) -> Column:
    """Area inside a closed ring, measured from its first vertex to keep the digits."""
    o = F.get(ring, F.lit(0))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))

    def add(a: Column, v: Column) -> Column:
        x, y = v["x"] - o["x"], v["y"] - o["y"]
        return F.struct((a["sum"] + a["x"] * y - x * a["y"]).alias("sum"), x.alias("x"), y.alias("y"))

    return F.aggregate(ring, start, add, lambda a: F.abs(a["sum"]) / 2)


def covered_area(coords: Column) -> Column:
    """Area of the outer rings less that of the holes."""
    part_area = lambda part: F.aggregate(F.transform(part, lambda ring, i: F.when(i == 0, ring_area(ring)).otherwise(-ring_area(ring))), F.lit(0.0), lambda a, v: a + v)
    return F.aggregate(F.transform(coords, part_area), F.lit(0.0), lambda a, v: a + v)


def _share_before_border() -> Column:
    """Where the piece x1..y2 meets the border bx1..by2, as a share of the piece; null where it does not."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    ex, ey = F.col("bx2") - F.col("bx1"), F.col("by2") - F.col("by1")
    ox, oy = F.col("bx1") - F.col("x1"), F.col("by1") - F.col("y1")
    turn = dx * ey - dy * ex
    t, u = F.try_divide(ox * ey - oy * ex, turn), F.try_divide(ox * dy - oy * dx, turn)
    return F.when((t > 0) & (t < 1) & u.between(-SLACK, 1 + SLACK), t)


def bits_between_borders(lines: DataFrame, borders: DataFrame, kind: str) -> DataFrame:
    """The lines as points (kind, x, y, weight): middle and length of every bit between two borders.

    Equal pieces of one kind are cut once. A piece is at most a tile long, so few borders cut it.
    """
    pieces = shortened(lines, LINE_TILE).groupBy(kind, "x1", "y1", "x2", "y2").agg(F.count(F.lit(1)).alias("times"))
    edge = tiled(borders.select("x1", "y1", "x2", "y2").distinct(), LINE_TILE).select("tx", "ty", *(F.col(c).alias(f"b{c}") for c in ("x1", "y1", "x2", "y2")))
    cut = (on_tiles(pieces, LINE_TILE).join(edge, ["tx", "ty"], "left").groupBy(*pieces.columns)
           .agg(F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.collect_set(_share_before_border()))).alias("t")))
    n = F.size("t") - 1
    ends = F.arrays_zip(F.slice("t", F.lit(1), n).alias("a"), F.slice("t", F.lit(2), n).alias("b"))
    middle = (F.col("e.a") + F.col("e.b")) / 2
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    return cut.withColumn("e", F.explode(ends)).select(
        kind, (F.col("x1") + dx * middle).alias("x"), (F.col("y1") + dy * middle).alias("y"),
        (F.hypot(dx, dy) * (F.col("e.b") - F.col("e.a")) * F.col("times")).alias("weight"))


def edges(ring: Column) -> Column:
    """The straight pieces (x1, y1, x2, y2) of a closed ring."""
    pair = lambda v, w: F.struct(v["x"].alias("x1"), v["y"].alias("y1"), w["x"].alias("x2"), w["y"].alias("y2"))
    return F.zip_with(F.slice(ring, F.lit(1), F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, F.lit(2), F.greatest(F.size(ring) - 1, F.lit(0))), pair)


def _inside(parts: Column, x: Column, y: Column) -> Column:
    """Whether an eastward ray from the point shows it in a part's outer ring and in none of its holes, rings given as edges."""
    def odd(ring: Column) -> Column:
        def crossed(e: Column) -> Column:
            return F.when((e["y1"] > y) != (e["y2"] > y), x < e["x2"] + (e["x1"] - e["x2"]) * (y - e["y2"]) / (e["y1"] - e["y2"])).otherwise(False)
        return F.aggregate(ring, F.lit(False), lambda a, e: a != crossed(e))

    return F.exists(parts, lambda part: odd(F.get(part, F.lit(0))) & ~F.exists(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), odd))


def shapes_on_tiles(shapes: DataFrame, key: str) -> DataFrame:
    """Closed shapes once for every tile (tx, ty) around them, with only the edges that eastward rays from that tile can meet."""
    flat = F.flatten(F.flatten("coords"))
    span = lambda axis: F.sequence(*(F.floor(f(F.transform(flat, lambda v: v[axis])) / SHAPE_TILE) for f in (F.array_min, F.array_max)))
    each_ring = lambda parts, f: F.transform(parts, lambda part: F.transform(part, f))
    south, west = F.col("ty") * SHAPE_TILE, F.col("tx") * SHAPE_TILE
    # A metre to spare, as a point's tile is found by a division.
    level = lambda e: (F.greatest(e["y1"], e["y2"]) >= south - 1) & (F.least(e["y1"], e["y2"]) <= south + SHAPE_TILE + 1)
    ahead = lambda e: F.greatest(e["x1"], e["x2"]) >= west - 1
    rows = (shapes.where(F.size(flat) > 0).select(key, each_ring(F.col("coords"), edges).alias("parts"), span("x").alias("columns"), span("y").alias("rows"))
            .select(key, "parts", "columns", F.explode("rows").alias("ty"))
            .withColumn("parts", each_ring(F.col("parts"), lambda ring: F.filter(ring, level))))
    return rows.select(key, "parts", "ty", F.explode("columns").alias("tx")).withColumn("parts", each_ring(F.col("parts"), lambda ring: F.filter(ring, ahead)))


def sums_inside(shapes: DataFrame, points: DataFrame, key: str, kinds: list[str]) -> DataFrame:
    """Per shape with closed rings, the summed weight of the points (kind, x, y, weight) inside, a column per kind."""
    tile = lambda c: F.floor(F.col(c) / SHAPE_TILE)
    placed = points.groupBy("kind", "x", "y").agg(F.sum("weight").alias("weight")).withColumns({"tx": tile("x"), "ty": tile("y")})
    inside = shapes_on_tiles(shapes, key).join(placed, ["tx", "ty"]).where(_inside(F.col("parts"), F.col("x"), F.col("y")))
    return inside.groupBy(key).agg(*(F.sum(F.when(F.col("kind") == k, F.col("weight")).otherwise(0.0)).alias(k) for k in kinds))


def subbasin_water_report(shapes: DataFrame, segments: DataFrame, case_mart: DataFrame, grid: TransverseMercator) -> DataFrame:
    """Per sub-basin its area in km2, the km of rivers and of other streams inside, and the located cases.

    Everything is measured in the plane of the grid. Shapes that overlap each count in full; a shape without
    usable vertices has zeros.
    """
    keep = lambda df, name: publish(df, fresh_folder(shapes.sparkSession, name))
    areas = keep(shapes.select("subbasin_id", closed_rings(F.col("coords")).alias("coords")), "closed-shapes")
    kind = F.when(F.col("RIO") == 1, "rio").otherwise("quebrada")
    water = bits_between_borders(straight_pieces(segments.select(kind.alias("kind"), "coords"), "kind"), straight_pieces(areas, "subbasin_id"), "kind")
    x, y = lonlat_to_grid(F.col("longitud"), F.col("latitud"), grid)
    cases = case_mart.where("latitud is not null and longitud is not null").select(F.lit("casos").alias("kind"), x.alias("x"), y.alias("y"), F.lit(1.0).alias("weight"))
    sums = sums_inside(areas, water.unionByName(cases), "subbasin_id", ["rio", "quebrada", "casos"])
    filled = lambda c: F.coalesce(c, F.lit(0.0))
    return areas.join(sums, "subbasin_id", "left").select(
        "subbasin_id", filled(covered_area(F.col("coords")) / 1e6).alias("area_km2"), filled(F.col("rio") / 1000).alias("rio_km"),
        filled(F.col("quebrada") / 1000).alias("quebrada_km"), filled(F.col("casos")).cast("long").alias("casos"))
