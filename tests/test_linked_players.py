"""Groups of linked ids against a plain search. All values are made up for the test."""

import random

from strata.operators.components import linked_groups


def plain_groups(pairs):
    group = {i: {i} for i, _ in pairs}
    holders = {}
    for i, value in pairs:
        if value is not None:
            first = holders.setdefault(value, i)
            if group[first] is not group[i]:
                group[first] |= group[i]
                for j in group[i]:
                    group[j] = group[first]
    return {(i, min(g), len(g)) for i, g in group.items() if len(g) > 1}


def test_groups_over_many_links(spark):
    pick = random.Random(2)
    pairs = [(f"p{pick.randrange(300)}", f"v{pick.randrange(320)}") for _ in range(330)]
    pairs += [(f"chain{i}", f"link{i + k}") for i in range(60) for k in (0, 1)]
    pairs += [(f"common{i}", "one value for all") for i in range(500)] + [("p1", None), ("alone", "own"), ("7", "x"), ("7 ", "x")]
    rows = spark.createDataFrame([*pairs, *pairs[:50], (None, "v1")], "id string, value string")
    assert {tuple(r) for r in linked_groups(rows).collect()} == plain_groups(pairs)
    assert linked_groups(rows.limit(0)).count() == 0
