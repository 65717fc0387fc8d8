"""A spatial tree over a city list: short lists of the cities that can be nearest, wherever a point lies.

The tree depends on the cities alone. The map is cut into cells of ten
degrees; a cell with more than ``MOST`` candidates is split into 4 x 4 parts,
whose candidates are among its own. So lists stay short where cities crowd,
and cells stay large where there are none.

A city is left out of a cell when the cell lies wholly on the other side of
the great circle that halves the way between that city and the one nearest to
the cell's centre.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT_DEG = 10.0
DEPTH = 6
MOST = 8
# City lists up to this length are planned on the driver; the tree's size follows from theirs.
MOST_CITIES = 20_000
# Cells are taken this much larger (in radians, about a metre) than they are, so that rounding loses no city.
MARGIN = 1e-7
NOWHERE = -1

FINEST = ROOT_DEG / 4**DEPTH
ROWS, COLUMNS = round(180 / FINEST), round(360 / FINEST)


def _vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def _caps(level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and angular radius of the cap around each cell."""
    size = ROOT_DEG / 4**level
    south, west = row * size - 90, column * size - 180
    centre = _vectors(south + size / 2, west + size / 2)
    corners = np.stack([_vectors(south, west), _vectors(south + size, west)])
    return centre, 2 * np.arcsin(np.linalg.norm(corners - centre, axis=-1).max(axis=0) / 2)


def _key(level, row, column):
    """One number for a cell, from its level, row and column; for numbers, arrays and Spark columns."""
    return (level * 2**25 + row) * 2**25 + column


def _kept(points: np.ndarray, centre: np.ndarray, radius: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which candidates (``points``, grouped by cell from ``starts``) can be nearest to a place in their cell."""
    sizes = np.diff(starts, append=len(points))
    closeness = np.einsum("ij,ij->i", points, np.repeat(centre, sizes, axis=0))
    best = np.repeat(np.maximum.reduceat(closeness, starts), sizes)
    at = np.flatnonzero(closeness == best)
    nearest = at[np.searchsorted(at, starts)]
    apart = points[np.repeat(nearest, sizes)] - points
    length = np.linalg.norm(apart, axis=1)
    side = np.einsum("ij,ij->i", apart, np.repeat(centre, sizes, axis=0))
    return (length == 0) | (side < length * np.repeat(np.sin(radius + MARGIN), sizes))


def leaves(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tree's leaf cells with their candidates, as two arrays of equal length (key, city index).

    Cities at one place, whatever its coordinates at a pole or the antimeridian, count as one candidate.
    """
    points = _vectors(lat, lon)
    _, chosen, place = np.unique(np.round(points, 12), axis=0, return_index=True, return_inverse=True)
    keys, places = _place_leaves(points[chosen])
    by_place = np.argsort(place, kind="stable")
    counts = np.bincount(place)
    first = np.cumsum(counts) - counts
    sizes = counts[places]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(keys, sizes), by_place[np.repeat(first[places], sizes) + within]


def _place_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found: list[tuple[np.ndarray, np.ndarray]] = []
    cells, cities = [], []
    grid = np.indices((round(180 / ROOT_DEG), round(360 / ROOT_DEG))).reshape(2, -1)
    for number, (row, column) in enumerate(grid.T):
        centre, radius = _caps(0, np.array([row]), np.array([column]))
        own = np.flatnonzero(_kept(points, centre, radius, np.array([0])))
        cells.append(np.full(len(own), number))
        cities.append(own)
    cell, city = np.concatenate(cells), np.concatenate(cities)
    row, column = grid[:, cell]
    for level in range(DEPTH + 1):
        key = _key(level, row, column)
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(starts, append=len(key))
        crowded = np.repeat((sizes > MOST) & (level < DEPTH), sizes)
        found.append((key[~crowded], city[~crowded]))
        if not crowded.any():
            break
        key, row, column, city = (a[crowded] for a in (key, row, column, city))
        parts = []
        for i in range(4):
            for j in range(4):
                down, right = 4 * row + i, 4 * column + j
                starts = np.flatnonzero(np.diff(key, prepend=-1))
                centre, radius = _caps(level + 1, down[starts], right[starts])
                kept = _kept(points[city], centre, radius, starts)
                parts.append((down[kept], right[kept], city[kept]))
        row, column, city = (np.concatenate(p) for p in zip(*parts))
    keys, members = zip(*found)
    return np.concatenate(keys), np.concatenate(members)


def city_lists(cities: DataFrame, most: int = MOST_CITIES) -> DataFrame | None:
    """Leaf cells (key, cands) of the tree over valid cities; None if there are none, or more than ``most``.

    The row of key ``NOWHERE`` has no candidates; rows without a point find it.
    """
    table = cities.limit(most + 1).toArrow()
    if not 0 < len(table) <= most:
        return None
    # Of cities with the same coordinates the one with the lowest city_ord always wins.
    table = table.sort_by("city_ord")
    _, lowest = np.unique(np.stack([table["lat"], table["lon"]]), axis=1, return_index=True)
    table = table.take(np.sort(lowest))
    keys, members = leaves(table["lat"].to_numpy(), table["lon"].to_numpy())
    order = np.argsort(keys, kind="stable")
    keys, members = keys[order], members[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    names = ["lat", "lon", "city_ord", "city", "country"]
    chosen = table.select(names).take(members).combine_chunks()
    rows = pa.StructArray.from_arrays([chosen[n].combine_chunks() for n in names], names)
    ends = pa.array([0, *starts, len(keys)], pa.int32())
    lists = pa.ListArray.from_arrays(ends, rows, mask=pa.array(np.arange(len(starts) + 1) == 0))
    leaf = pa.table({"key": np.append(NOWHERE, keys[starts]), "cands": lists})
    return cities.sparkSession.createDataFrame(leaf)


def cell_keys(lat: Column, lon: Column, known: Column) -> Column:
    """Keys of the cells that hold a point, one per level; exactly one of them is a leaf."""
    row = F.least(F.floor((lat + 90) / FINEST), F.lit(ROWS - 1))
    column = F.pmod(F.floor((lon + 180) / FINEST), F.lit(COLUMNS))
    keys = [_key(level, F.shiftright(row, 2 * (DEPTH - level)), F.shiftright(column, 2 * (DEPTH - level))) for level in range(DEPTH + 1)]
    return F.when(known, F.array(*keys)).otherwise(F.array(F.lit(NOWHERE).cast("bigint")))
