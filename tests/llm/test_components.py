"""Components of link tables against a plain search."""

from __future__ import annotations

import random

import pytest

from cohortflow.llm.components import connected_components


@pytest.mark.parametrize("links", [
    [],
    [(3, 3), (3, 3)],
    [(i, i + 1) for i in range(40)] + [(7, 7), (5, 4), (4, 5)],
    [(900, i) for i in range(100, 160)] + [(901, 900), (-5, 901)],
    [(random.Random(k).randrange(90), random.Random(-k - 1).randrange(90)) for k in range(70)],
])
def test_components(spark, links):
    expected = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in expected:
        for a, b in links:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    got = [tuple(r) for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()]
    assert sorted(got) == sorted(expected.items())
