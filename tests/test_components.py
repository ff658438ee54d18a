"""Connected components of graphs whose nodes are too many for one process."""

from ledgerlake.operators.graphs import connected_components, next_labels


def test_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 7), (8, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {5: 5} | {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 120)}


def test_labels_are_not_broadcast(spark):
    both = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "a long, b long").checkpoint()
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "node long, label long").checkpoint()
    step = next_labels(both, labels)
    assert sorted(map(tuple, step.collect())) == [(1, 1), (2, 1), (3, 1)]
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
