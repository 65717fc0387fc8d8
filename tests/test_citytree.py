"""The tree of candidate cities: one leaf for every place, short lists, and the nearest city always in them."""

import numpy as np
import pytest

from wanderlens.operators import citytree


def made_up_cities(name):
    rng = np.random.default_rng(4)
    return {
        "one": (np.array([10.0]), np.array([20.0])),
        "few": (rng.uniform(-89, 89, 40), rng.uniform(-180, 180, 40)),
        "metropolis": (rng.uniform(50, 50.5, 2000), rng.uniform(10, 10.7, 2000)),
        "same place": (np.repeat([1.0, 2.0], 30), np.repeat([3.0, 4.0], 30)),
        "borders": (np.array([90.0, -90.0, 0.0, 0.0, 45.0]), np.array([0.0, 50.0, 180.0, -180.0, -10.0])),
    }[name]


@pytest.mark.parametrize("name", ["one", "few", "metropolis", "same place", "borders"])
def test_every_place_finds_its_nearest_city(name):
    rng = np.random.default_rng(5)
    lat, lon = made_up_cities(name)
    keys, members = citytree.leaves(lat, lon)
    lists = {}
    for key, city in zip(keys.tolist(), members.tolist()):
        lists.setdefault(key, []).append(city)
    if name in ("few", "metropolis"):
        assert max(map(len, lists.values())) <= 2 * citytree.MOST
    near = rng.integers(0, len(lat), 500)
    places = np.concatenate([np.clip(lat[near] + rng.normal(0, 0.2, 500), -90, 90), rng.uniform(-90, 90, 500), [90, -90, 0, 0]])
    turns = np.concatenate([(lon[near] + rng.normal(0, 0.2, 500) + 180) % 360 - 180, rng.uniform(-180, 180, 500), [0, 0, 180, -180]])
    points = citytree._vectors(lat, lon)
    for a, b in zip(places, turns):
        row = min(int((a + 90) / citytree.FINEST), citytree.ROWS - 1)
        column = int((b + 180) / citytree.FINEST) % citytree.COLUMNS
        shifts = [2 * (citytree.DEPTH - level) for level in range(citytree.DEPTH + 1)]
        found = [k for level, s in enumerate(shifts) if (k := citytree._key(level, row >> s, column >> s)) in lists]
        assert len(found) == 1
        apart = np.linalg.norm(points - citytree._vectors(np.array(a), np.array(b)), axis=1)
        assert set(np.flatnonzero(apart <= apart.min() * (1 + 1e-12))) <= set(lists[found[0]])
