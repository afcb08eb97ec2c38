"""Sites: chains of located cases that lie close to each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import TransverseMercator
from caseclock.functions.geo import lonlat_to_grid
from caseclock.operators.components import components
from caseclock.session import fresh_folder
from caseclock.sources.tables import publish

#: Steps to the square cells that may hold a near point, each pair of cells taken once.
STEPS = [(i, j) for i in range(3) for j in range(-2, 3) if (i > 0 or j > 0) and (i, abs(j)) != (2, 2)]


def _cell(i: Column, j: Column) -> Column:
    """One number for a cell's column and row."""
    return F.shiftleft(i.cast("long"), 32) + j.cast("long")


def linked_cells(points: DataFrame, reach: float) -> DataFrame:
    """Links (a, b) between cells of distinct points (i, j, cell, x, y) that join all cells with near points.

    Points of one cell are always near each other. Most neighbours are linked by their outermost points alone.
    Point by point, only cells are compared that no chain of such links joins yet.
    """
    keep = lambda df, name: publish(df, fresh_folder(points.sparkSession, name))
    close = lambda p, q: F.hypot(p["x"] - q["x"], p["y"] - q["y"]) <= reach
    by_x, by_y = F.struct("x", "y"), F.struct("y", "x")
    plain = lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))
    cells = keep(points.groupBy("i", "j", "cell").agg(
        F.array(*(plain(c) for c in (F.min(by_x), F.max(by_x), F.min(by_y), F.max(by_y)))).alias("outer")), "cells")
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in STEPS))
    around = cells.withColumn("s", F.explode(steps)).select(F.col("cell").alias("a"), F.col("outer").alias("outer_a"), _cell(F.col("i") + F.col("s.i"), F.col("j") + F.col("s.j")).alias("b"))
    near = F.exists("outer_a", lambda p: F.exists("outer_b", lambda q: close(p, q)))
    pairs = keep(around.join(cells.select(F.col("cell").alias("b"), F.col("outer").alias("outer_b")), "b").select("a", "b", near.alias("near")), "cell-pairs")
    links = pairs.where("near").select("a", "b")
    chain = keep(components(links), "cell-chains")
    of = lambda end: chain.select(F.col("id").alias(end), F.col("component").alias(f"chain_{end}"))
    apart = (pairs.where("not near").join(of("a"), "a", "left").join(of("b"), "b", "left")
             .where(F.coalesce("chain_a", "a") != F.coalesce("chain_b", "b")).select("a", "b"))
    ours = apart.join(points.select(F.col("cell").alias("a"), "x", "y"), "a")
    theirs = points.select(F.col("cell").alias("their_cell"), F.col("x").alias("their_x"), F.col("y").alias("their_y"))
    meets = (F.col("b") == F.col("their_cell")) & (F.hypot(F.col("x") - F.col("their_x"), F.col("y") - F.col("their_y")) <= reach)
    return links.union(ours.join(theirs, meets, "left_semi").select("a", "b").distinct())


def permit_sites(case_mart: DataFrame, grid: TransverseMercator, reach: float = 100.0) -> DataFrame:
    """Per located case its site, named by the site's least case id, and the site's number of cases and of open ones.

    Cases at most `reach` metres apart share a site, and so do cases linked by others between them.
    """
    x, y = lonlat_to_grid(F.col("longitud"), F.col("latitud"), grid)
    width = reach / math.sqrt(2)
    cases = (case_mart.where("latitud is not null and longitud is not null")
             .select("tramite_id", F.col("fecha_fin_tramite").isNull().alias("open"), x.alias("x"), y.alias("y"))
             .withColumns({"i": F.floor(F.col("x") / width), "j": F.floor(F.col("y") / width)}).withColumn("cell", _cell(F.col("i"), F.col("j"))))
    cases = publish(cases, fresh_folder(case_mart.sparkSession, "located-cases"))
    site_of = components(linked_cells(cases.select("i", "j", "cell", "x", "y").distinct(), reach)).withColumnRenamed("id", "cell")
    placed = (cases.join(site_of, "cell", "left")
              .select("tramite_id", "open", F.coalesce("component", "cell").alias("site")))
    sites = placed.groupBy("site").agg(F.min("tramite_id").alias("sitio"), F.count(F.lit(1)).alias("casos"), F.count_if("open").alias("abiertos"))
    return placed.join(sites, "site").select("tramite_id", "sitio", "casos", "abiertos")
