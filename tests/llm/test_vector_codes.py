"""Vector codes against a plain calculation over all points and entries."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tallyline.llm.anchor_tree import AnchorTree
from tallyline.llm.vector_codes import compress


def plain(rows, parts, entries, rounds):
    """What `compress` returns, point by point. Rows are (key, vector, label)."""
    kept = sorted((k, [math.floor(1024 * x) for x in v], label) for k, v, label in rows)
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = defaultdict(list)
            for _, v, _ in kept:
                owned[nearest(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*owned[i])] if owned[i] else e for i, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {k: [nearest(cut(v, p), books[p]) for p in range(parts)] for k, v, _ in kept}
    sums = defaultdict(int)
    for k, _, label in kept:
        sums[label] += sum(e for e, _ in found[k])
    return {k: ("".join(f"{i:02x}" for _, i in found[k]), sum(e for e, _ in found[k]), sums[label], digest) for k, _, label in kept}


def test_codes_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + 0.1 * draw.normal(size=8)).tolist(), [None, 1, 2][i % 3]) for i in range(600)]
    rows += [(1000 + i, rows[0][1], 7) for i in range(40)]  # copies
    rows += [(2000, [3.0e4] * 8, 7)]
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 1), (-5, [], 1), (-6, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, code string")
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in compress(table, parts=2, entries=20, rounds=3).collect()}
    assert got == plain(rows, 2, 20, 3)
    assert compress(table.limit(0)).count() == 0
    assert compress(table.where("vec_id < 0 and vec_id > -6")).count() == 0


@pytest.mark.parametrize("spread", [0.0, 3.0, 1000.0])
def test_trees_find_the_nearest_entries(spread):
    draw = np.random.default_rng(5)
    points = np.floor(draw.normal(size=(3000, 4)) * spread + 4000 * draw.integers(0, 4, (3000, 1))).astype(np.int64)
    entries = np.concatenate([points[:30], points[:5]])  # some entries are equal
    away = ((points[:, None] - entries) ** 2).sum(axis=2)
    tree = AnchorTree(points)
    found, errors = tree.nearest(entries)
    assert (found == away.argmin(axis=1)).all() and (errors == away.min(axis=1)).all()
    counts, sums = tree.totals(entries)
    assert (counts == np.bincount(found, minlength=35)).all()
    assert all((sums[i] == points[found == i].sum(axis=0)).all() for i in range(35))
    if spread < 1000:  # points lie in tight groups, so whole balls belong to one entry
        assert any(total is not None for *_, total in tree.owned(entries))
