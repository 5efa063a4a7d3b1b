"""View lineage traversal matches a breadth-first search on graphs with long chains, cycles and missing inputs."""

import random
from functools import cache

import pytest

from tests.support import assert_same_rows, make_df
from tillhouse.model import LAYERS, OBJECT_SCHEMA
from tillhouse.operators import lineage


def make_view_chain(length: int, source: str, prefix: str = "link") -> list[tuple]:
    return [
        (f"{prefix}{n}", "serving", "view", [f"{prefix}{n - 1}" if n else source])
        for n in range(length)
    ]


def make_random_catalog() -> list[tuple]:
    rng = random.Random(5)

    def sample_inputs(index: int) -> list[str]:
        return [
            f"o{index + rng.choice([-1, 1, 2, 3, 5, 8])}"
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]

    return [
        (f"o{n}", rng.choice(LAYERS), "view" if n % 23 else "table", sample_inputs(n))
        for n in range(200)
    ]


TABLE = ("base", "staging", "table", None)
CATALOGS = {
    "a chain as long as the first check": [TABLE, *make_view_chain(16, "base")],
    "a longer chain": [TABLE, *make_view_chain(70, "base")],
    "a distant missing input": make_view_chain(40, "dropped"),
    "a long cycle with one way out": [
        TABLE,
        *make_view_chain(40, "gate"),
        ("gate", "core", "view", ["link39", "base"]),
    ],
    "a tangle": make_random_catalog(),
}


@pytest.mark.parametrize("objects", CATALOGS.values(), ids=CATALOGS)
def test_lineage_matches_breadth_first_search(spark, objects):
    layers = {name: layer for name, layer, _, _ in objects}
    view_inputs = {
        name: set(sources) for name, _, kind, sources in objects if kind == "view"
    }

    @cache
    def get_distances(name: str) -> dict[str, int]:
        distances, frontier, distance = {}, view_inputs.get(name, set()), 1
        while frontier:
            distances |= dict.fromkeys(frontier, distance)
            frontier, distance = {
                dep for node in frontier for dep in view_inputs.get(node, ())
            } - set(distances), distance + 1
        return distances

    @cache
    def get_depth(name: str) -> int:
        return max((get_depth(dep) + 1 for dep in view_inputs.get(name, ())), default=0)

    def get_read_requirements(name: str) -> tuple:
        required_objects = {name, *get_distances(name)}
        has_cycle = any(node in get_distances(node) for node in required_objects)
        status = (
            "missing_input"
            if required_objects - set(layers)
            else "cycle" if has_cycle else "ok"
        )
        required_layers = tuple(
            sorted({layers[node] for node in required_objects if node in layers})
        )
        return (
            name,
            required_layers,
            status,
            get_depth(name) if status == "ok" else None,
        )

    catalog_df = make_df(spark, objects, OBJECT_SCHEMA)
    assert_same_rows(
        lineage.resolve_read_requirements(catalog_df),
        [get_read_requirements(name) for name in layers],
    )
    expected_dependencies = [
        (name, *entry) for name in layers for entry in get_distances(name).items()
    ]
    assert_same_rows(
        lineage.get_transitive_dependencies(catalog_df), expected_dependencies
    )
