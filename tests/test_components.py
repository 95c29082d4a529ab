"""Connected components: chains of any length, several groups, lone vertices."""

import pytest

from tallyline.operators import graph
from tallyline.operators.graph import components


@pytest.mark.parametrize("length", [2, 100, 1000])
def test_a_chain_is_one_component(spark, length):
    order = [(i * 7919) % length for i in range(length)]
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])], "src long, dst long")
    labels = components(edges)
    assert labels.count() == length
    assert {r.label for r in labels.select("label").distinct().collect()} == {0}


def test_groups_loops_and_nulls(spark):
    edges = spark.createDataFrame(
        [("a", 3, 2), ("a", 2, 1), ("b", 3, 4), ("b", 9, 9), ("b", None, 5)], "g string, src long, dst long"
    )
    got = {tuple(r) for r in components(edges, "g").collect()}
    assert got == {("a", 1, 1), ("a", 2, 1), ("a", 3, 1), ("b", 3, 3), ("b", 4, 3), ("b", 9, 9)}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_neighbours_of_hubs_join_the_same_component(spark, monkeypatch):
    links = [(0, i) for i in range(1, 300)] + [(500 + i, 900) for i in range(200)] + [(299, 1000), (1000, 1001), (2000, 2001)]
    edges = spark.createDataFrame([(g, a, b) for g in "xy" for a, b in links], "g string, src long, dst long")
    want = {tuple(r) for r in components(edges, "g").collect()}
    monkeypatch.setattr(graph, "HUB_LINKS", 50)
    assert {tuple(r) for r in components(edges, "g").collect()} == want
    assert {label for _, vertex, label in want if vertex in (299, 1001)} == {0} and ("x", 900, 500) in want
