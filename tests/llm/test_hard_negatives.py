"""Hard negatives against brute force, over vectors made up here."""

import numpy as np
import pytest

from lurekit.llm import hard_negatives


def expected(rows, anchors):
    for a in anchors:
        label, own = next((y, v) for i, y, v in rows if i == a)
        scores = sorted((-int(np.dot(own, v)), i, y) for i, y, v in rows if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            good = [(n, i) for n, i, y in scores if y != label and 30 * -p <= 100 * -n <= 90 * -p]
            yield from ((a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(good[:10]))


@pytest.mark.parametrize("block,remembered", [(4096, 20_000), (7, 3)])
def test_negatives_match_brute_force(spark, monkeypatch, block, remembered):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "REMEMBERED", remembered)
    r = np.random.default_rng(4)
    vectors = np.floor(r.normal(0, 40, (300, 12)) + r.normal(0, 60, (4, 12))[np.arange(300) % 4])
    vectors[40:80] = vectors[40]  # ties
    rows = [(i, int(r.integers(0, 4)) if i < 290 else i, v.tolist()) for i, v in enumerate(vectors)] + [(900, 1, [0.0] * 12), (901, 1, [5.0, 1.0])]
    odd = [(902, None, [9.0] * 12), (903, 1, None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(4)
    anchors = df.where("vec_id % 20 = 0 or vec_id > 898")
    found = hard_negatives.mine_negatives(df, anchors.union(anchors), "vec_id", "embedding", "label").collect()
    padded = [(i, y, np.pad(v, (0, 12 - len(v)))) for i, y, v in rows]
    assert sorted(map(tuple, found)) == sorted(expected(padded, [*range(0, 300, 20), 900, 901]))
    assert hard_negatives.mine_negatives(df.limit(0), df.limit(0), "vec_id", "embedding", "label").count() == 0


def test_scan_drops_most_candidates_early():
    """On clustered vectors few products are computed to the end, and none of the best is lost."""
    r = np.random.default_rng(5)
    columns = np.floor(r.normal(0, 10, (64, 2000)) + 100 * (r.random((64, 20)) < 0.1)[:, np.arange(2000) % 20])
    products = columns[:, 0] @ columns
    at, found = hard_negatives.scan(columns[:, 0], columns, np.stack([columns.min(1), columns.max(1)]), np.arange(2000), np.array([-np.inf]), np.array([np.inf]), 5)
    assert set(np.argsort(-products)[:5]) <= set(at) and (found == products[at]).all() and len(at) < 50
