"""Test hierarchy resolution and connected components against pure-Python reference results."""

import random

from changeledger.operators.components import find_connected_components
from changeledger.operators.hierarchy import resolve_hierarchy
from tests.comparison import assert_same_rows


def test_hierarchy_with_long_chains_long_cycles_and_missing_parents(spark):
    rng = random.Random(0)
    names = [f"n{i:04d}" for i in rng.sample(range(9_999), 520)]
    chain = names[:150]
    cycle = names[150:250]
    tail = names[250:320]
    forest = names[320:]
    parents = {"self": "self", "a": "b", "b": "a", "stray": "nobody"}
    parents |= dict(zip(chain, [None, *chain]))
    parents |= dict(zip(cycle, [cycle[-1], *cycle]))
    parents |= dict(zip(tail, [cycle[40], *tail]))
    for name in forest:
        parents[name] = rng.choice(list(parents))
    weights = {name: rng.randrange(-5, 50) for name in parents}

    def get_ancestor_path(name):
        path = [name]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path

    paths = {name: get_ancestor_path(name) for name in parents}

    def build_expected_row(name):
        last_node = paths[name][-1]
        if parents[last_node] in parents:
            resolution = ("cycle", None, None)
        else:
            resolution = (
                "missing" if parents[last_node] else "top",
                last_node,
                len(paths[name]) - 1,
            )
        total = sum(weights[member] for member, path in paths.items() if name in path)
        return (
            name,
            parents[name],
            weights[name],
            *resolution,
            parents[last_node] == name,
            total,
        )

    rows = [(name, parent, weights[name]) for name, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "name string, parent string, weight bigint")
    assert_same_rows(
        resolve_hierarchy(nodes_df, "name", "parent", ["weight"]),
        map(build_expected_row, parents),
    )


def test_every_node_in_isolated_cycle_gets_cycle_total(spark):
    rows = [(i, (i + 1) % 37, 1) for i in range(37)]
    nodes_df = spark.createDataFrame(rows, "name int, parent int, weight bigint")
    totals_df = resolve_hierarchy(nodes_df, "name", "parent", ["weight"]).select(
        "total_weight"
    )
    assert_same_rows(totals_df, [(37,)] * 37)


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    rows = [
        (member, f"link{i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(member, "hub") for member in range(300, 500)]
    rows += [(rng.randrange(500, 800), f"v{rng.randrange(250)}") for _ in range(300)]
    rows += [(None, "hub"), (900, None), (901, None), (902, "own"), (902, "own")]

    components = {member: {member} for member, _ in rows}
    for value in {value for _, value in rows} - {None}:
        merged = set().union(
            *(components[m] for m, v in rows if v == value and m is not None)
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (member, min(c), len(c)) for member, c in components.items() if len(c) > 1
    ]

    df = spark.createDataFrame(rows, "member int, shared string")
    assert_same_rows(find_connected_components(df, "member", "shared"), expected)
