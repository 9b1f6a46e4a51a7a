"""Entity components against union-find in plain Python."""

from tripleloom.operators.quality import entity_components


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_chain_star_and_cycle(spark):
    # Made-up triples: a long chain, a star, a cycle and a self loop; names repeat across classes.
    rows = [(f"n{i:03d}", "A", "rel", f"n{i + 1:03d}", "A") for i in range(40)]
    rows += [("hub", "B", "rel", f"leaf{i}", "C") for i in range(10)]
    rows += [("x", "A", "rel", "y", "A"), ("y", "A", "rel", "z", "A"), ("z", "A", "rel", "x", "A")]
    rows += [("solo", "D", "rel", "solo", "D"), ("n000", "B", "rel", "hub", "B")]
    df = spark.createDataFrame(rows, "subject string, subject_class string, predicate string, object string, "
                                     "object_class string")
    got = {(r.entity, r.entity_class): (r.component, r.size) for r in entity_components(df).collect()}
    want = union_find([((s, sc), (o, oc)) for s, sc, _, o, oc in rows])
    assert got == {k: (v[0][0], v[1]) for k, v in want.items()}
