"""Hotspots against a plain search over the same cells."""

from __future__ import annotations

import pytest

from civicdesk import jobs
from civicdesk.plans.hotspots import complaint_hotspots
from tests.conftest import folder

GRID = "lat_cell long, lon_cell long, count long"


def searched(cells: dict[tuple[int, int], int]) -> set[tuple]:
    """Hotspots found by walking from cell to cell."""
    dense = {cell for cell, n in cells.items() if n * len(cells) >= 2 * sum(cells.values())}
    found = set()
    while dense:
        area, edge = set(), [dense.pop()]
        while edge:
            lat, lon = edge.pop()
            area.add((lat, lon))
            near = {(lat + a, lon + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & dense
            dense -= near
            edge.extend(near)
        lats, lons = zip(*area)
        top = min(area, key=lambda cell: (-cells[cell], cell))
        found.add((*top, len(area), sum(cells[c] for c in area), min(lats), max(lats), min(lons), max(lons)))
    return found


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_hotspots_of_the_map(spark, where):
    grid = jobs.geo_density_grid(spark, folder(where)).collect()
    rows = jobs.complaint_hotspots(spark, folder(where)).collect()
    assert len(rows) == len({tuple(row) for row in rows})
    assert {tuple(row) for row in rows} == searched({(r[0], r[1]): r[2] for r in grid})


def test_long_chain_corners_and_ties(spark):
    chain = {(i, i if i % 2 else -i % 2): 50 for i in range(3)} | {(100 + i, -i): 60 for i in range(40)}
    cells = chain | {(1000 + 3 * i, 7): 1 for i in range(200)}
    rows = complaint_hotspots(spark.createDataFrame([(*k, n) for k, n in cells.items()], GRID)).collect()
    assert {tuple(row) for row in rows} == searched(cells)


def test_empty_grid(spark):
    assert complaint_hotspots(spark.createDataFrame([], GRID)).collect() == []
