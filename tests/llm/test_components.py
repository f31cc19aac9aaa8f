"""Connected components against a walk through the links."""

import random

from keyflow.llm.components import connected


def walked(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return set(out.items())


def test_components_equal_a_walk(spark):
    rng = random.Random(8)
    links = [(k, k + 1) for k in range(1000, 1060)]  # a chain in order
    links += [(2000, k) for k in range(2001, 2100)] + [(3099, k) for k in range(3000, 3099)]  # stars
    links += [(rng.randrange(4000, 4300), rng.randrange(4300, 4600)) for _ in range(250)]
    links += links[:20] + [(b, a) for a, b in links[50:90]]
    found = connected(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == walked(links) and found.count() == len(walked(links))


def test_no_links(spark):
    assert connected(spark.createDataFrame([(7, 7)], "a long, b long")).count() == 0
