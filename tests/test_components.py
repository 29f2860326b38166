import random

from dockflow.operators.components import connected_components


def test_long_chains_and_stars_converge(spark):
    rng = random.Random(7)
    chain = list(range(300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (None, 6000), (1001, 1000)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(300), 0), **dict.fromkeys(range(1000, 1100), 1000)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
