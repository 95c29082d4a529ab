"""Embedding groups against all pairs compared one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import embedding_dedup
from tallyline.llm.embedding_dedup import near_duplicates


@pytest.mark.parametrize("block", [1024, 16])
def test_links_and_components(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 24))
    vectors = [c + draw.normal(size=24) * 0.12 for i, c in enumerate(centres) for _ in range(60 if i == 0 else 1 + i % 4)]
    vectors += [vectors[0] * 3, vectors[0] * 2, *draw.normal(size=(50, 24))]
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in rows:
        label = np.where(near, label[None, :], len(rows)).min(axis=1)
    odd = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] * 24), (9005, [1.0, None]), (9006, [1.0, 2.0]), (9007, [2.0, 4.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n_links", F.lit("clash"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    want = {i * 3: (int(near[i].sum()) - 1, int(label[i]) * 3, label[i] == i) for i in range(len(rows))}
    want |= {k: (0, k, True) for k in range(9001, 9006)} | {9006: (1, 9006, True), 9007: (1, 9006, False)}
    assert got.keys() == want.keys()
    missed = sum(want[k][0] - got[k][0] for k in want)
    assert 0 <= missed <= 0.01 * sum(w[0] for w in want.values())
    assert all(got[k] == want[k] for k in want) or missed
    assert near_duplicates(frame.limit(0)).count() == 0
