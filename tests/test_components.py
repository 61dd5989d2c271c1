import random

from pyspark.sql import functions as F

from arrears.operators import components
from arrears.operators.components import component_labels


def _brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    comp = {}
    for n in nodes:
        root = find(n)
        comp[n] = root
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[c] for n, c in comp.items()}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges = [(u, v) for u, v in edges if u != v]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in component_labels(df).collect()}
    assert got == _brute(edges)


def test_edges_of_a_hub_are_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    # Node 0 has a third of the edges; the others pair up.
    edges = spark.range(1, 90_000).selectExpr("if(id % 3 = 0, 0, id) AS u", "id + 100000 AS v").repartition(8)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        stars = components._large_star(edges)
        stars.collect()
        plan = stars._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    assert "skew=true" in plan


def test_links_give_every_booking_a_component(spark):
    from arrears.plans.links import payment_link_components
    from tests.ledgers import golden

    s, a, r = golden(spark)
    # made-up cross link: booking 8's stage paid from booking 7's receipt
    a2 = a.unionByName(a.limit(1).select(F.lit(99).cast("long").alias("id"), "against", "amount", F.lit(4).cast("long").alias("object_id"), "content_type_id", F.lit(101).cast("long").alias("receipt_id")))
    got = {x.booking_id: (x.component, x.size) for x in payment_link_components(s, a2, r).collect()}
    assert got == {7: (7, 2), 8: (7, 2)}
    alone = {x.booking_id: (x.component, x.size) for x in payment_link_components(s, a, r).collect()}
    assert alone == {7: (7, 1), 8: (8, 1)}
