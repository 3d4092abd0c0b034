"""Association rules against a count of every combination."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np

from quarry.plans import rules


def test_rules_equal_a_count_of_all_combinations(spark):
    rng = np.random.default_rng(5)
    held = {u: {f"i{k}" for k in range(6) if rng.random() < 0.5} | {"é"} for u in range(40)}
    pairs = spark.createDataFrame([(u, i) for u, own in held.items() for i in own], "user_id int, interest string")
    support = {s: sum(set(s) <= own for own in held.values()) for k in range(1, 8) for s in combinations([*(f"i{k}" for k in range(6)), "é"], k)}
    want = {}
    for items, n in support.items():
        for last in items:
            given = tuple(i for i in items if i != last)
            if given and n >= 4 and 10 * n >= 3 * support[given]:
                want[given, last] = (n, round(n / support[given], 9), round(n / support[given] * 40 / support[last,], 9))
    found = rules.association_rules(pairs, Fraction(1, 10)).collect()
    assert {(tuple(r["antecedent"]), r["consequent"]): (r["n_users"], round(r["confidence"], 9), round(r["lift"], 9)) for r in found} == want
    assert len(found) == len(want) and rules.association_rules(pairs.limit(0)).count() == 0
