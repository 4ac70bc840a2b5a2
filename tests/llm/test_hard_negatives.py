"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewatch.llm import hard_negatives
from farewatch.llm.queries import vector_hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, rank string"


def plain(rows, every):
    """The definition, pair by pair; vectors are filled with zeros."""
    width = max((len(r[1]) for r in rows), default=0)
    rows = [(k, v + [0] * (width - len(v)), label) for k, v, label in rows]
    found = set()
    for key, vector, label in rows:
        if key % every:
            continue
        scored = sorted((-int(np.dot(vector, v)), k, other) for k, v, other in rows if k != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found |= {(key, positive, i, s[1], -score, -s[0]) for i, s in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("step,candidates", [(1_024, 65_536), (7, 40)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, step, candidates):
    monkeypatch.setattr(hard_negatives, "STEP", step)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 50)
    monkeypatch.setattr(hard_negatives, "MEMBERS", 6)
    rng = np.random.default_rng(4)
    # Few directions and small numbers give many ties; one label holds half of the rows.
    centres = rng.integers(-9, 10, (6, 5))
    rows = [
        (i, (centres[i % 6] + rng.integers(-2, 3, 5)).tolist()[: 5 - (i % 11 == 0)], int(rng.choice([0, 0, 0, 1, 2, 3])))
        for i in range(400)
    ]
    odd = [(None, [1] * 5, 1), (1_000, None, 1), (1_001, [1, None, 1, 1, 1], 1), (1_002, [1] * 5, None)]
    data = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:30]], SCHEMA)
    found = hard_negatives.mine_hard_negatives(data, F.col("vec_id") % 4 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert {tuple(r) for r in found} == plain(rows, 4)


def test_no_rows_and_no_partners(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 4 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1, 2], 1, ""), (1, [], 1, ""), (3, [0, 0], 2, "")], SCHEMA)
    assert {tuple(r) for r in hard_negatives.mine_hard_negatives(alone, F.col("vec_id") % 4 == 0).collect()} == plain(
        [(0, [1, 2], 1), (1, [], 1), (3, [0, 0], 2)], 4
    )


def test_components_are_cut_to_steps(spark):
    rows = [(i, [float(x) for x in np.random.default_rng(i).normal(size=4)], i % 3) for i in range(120)]
    steps = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows]
    rows += [(200, [float("nan")] * 4, 1), (201, [float("inf"), 1.0, 1.0, 1.0], 1), (202, None, 1), (203, [1.0, None, 1.0, 1.0], 1)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {tuple(r) for r in vector_hard_negatives(data).collect()} == plain(steps, 50)
