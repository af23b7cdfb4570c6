"""Hotspots: neighboring map cells with many complaints, joined into areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.components import connected_components
from civicdesk.session import staged


def complaint_hotspots(grid: DataFrame, times_mean: int = 2) -> DataFrame:
    """One row per hotspot of a density grid (`lat_cell`, `lon_cell`, `count`).

    A cell is dense if it has at least `times_mean` times the mean count of all
    cells. Dense cells that touch, corners included, belong to one hotspot. It
    is named by its busiest cell, ties going to the smaller `lat_cell`, then
    `lon_cell`. An empty grid gives no rows.
    """
    grid = staged(grid, "density-grid")
    cells, total = grid.agg(F.count("*"), F.sum("count")).first()
    dense = grid.where(F.col("count") * cells >= F.lit(times_mean) * F.lit(total))
    dense = dense.withColumn("node", F.struct("lat_cell", "lon_cell"))
    # Half of the eight directions will do, as every pair of cells is met from one side.
    steps = F.explode(F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in [(0, 1), (1, -1), (1, 0), (1, 1)])))
    beside = F.struct((F.col("lat_cell") + F.col("step.lat")).alias("lat_cell"), (F.col("lon_cell") + F.col("step.lon")).alias("lon_cell"))
    touching = dense.withColumn("step", steps).select(F.col("node").alias("a"), beside.alias("b"))
    links = touching.join(dense.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    areas = dense.join(connected_components(links), "node", "left").withColumn("area", F.coalesce("component", "node"))
    busiest = F.min(F.struct((-F.col("count")).alias("order"), "lat_cell", "lon_cell"))
    found = areas.groupBy("area").agg(
        busiest.alias("top"),
        F.count("*").alias("cells"),
        F.sum("count").alias("complaints"),
        *(f(cell).alias(f"{name}_{cell}") for cell in ("lat_cell", "lon_cell") for name, f in (("min", F.min), ("max", F.max))),
    )
    return found.select("top.lat_cell", "top.lon_cell", *found.columns[2:])
