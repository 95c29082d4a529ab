"""The factorisation machine against a sum over all pairs, and quality of held-out texts. All texts are made up for the test."""

import random
import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm.quality import BUCKETS, FactorisationMachine, score_documents

PARTS = ["ba", "ke", "li", "mo", "nu", "sha", "tor", "vin"]


def test_sum_of_squares_equals_all_pairs():
    draw = np.random.default_rng(2)
    machine = FactorisationMachine(np.zeros(2), np.ones(2), draw.normal(size=(BUCKETS + 3, 4)))
    statistics = np.array([[0.5, -1.0], [np.nan, 2.0]])
    row, bucket, value = np.array([0, 0, 0, 1]), np.array([3, 9, 77, 9]), np.array([0.2, 0.5, 0.3, 1.0])
    for text, score in enumerate(machine.scores(statistics, row, bucket, value)):
        own = list(zip(bucket[row == text], value[row == text])) + [
            (BUCKETS + i, x) for i, x in enumerate([*np.nan_to_num(statistics[text]), 1.0])]
        odds = sum(machine.factors[i, 0] * x for i, x in own) + sum(
            machine.factors[i, 1:] @ machine.factors[j, 1:] * x * y for (i, x), (j, y) in combinations(own, 2))
        assert np.isclose(score, 1 / (1 + np.exp(-odds)))


def test_junk_is_told_from_prose_in_held_out_rows(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 4)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(draw.choice([12, 60, 400]))]
        if i % 3 == 0:
            words = [[w + "!!" for w in words], words[:3] * (len(words) // 3), [x for w in words for x in (w, "|")]][i % 9 // 3]
        rows.append((i, " ".join(words), int(i % 3 != 0)))
    odd = [(5000, None, None), (5001, "", -1), (None, "ba ke", 5), (5002, "x" * 3_000_000, 3_000_000), (0, rows[0][1], 3)]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t, _ in rows] + odd, "doc_id long, text string, n_chars int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 0), (None, 1), (3, None)], "doc_id long, quality int")
    result = score_documents(documents.withColumn("score", F.lit(0)), labels).collect()
    assert len(result) == 905 and all(0 <= r.score <= 1 for r in result)
    got = {r.doc_id: r for r in result}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, _, _ in rows) and not got[None].held_out
    held = [got[i].predicted == y for i, _, y in rows if got[i].held_out]
    assert sum(held) >= 0.97 * len(held)
    assert {(r.score, r.predicted) for r in score_documents(documents, labels.where("quality = 1")).collect()} == {(0.5, 1)}
    assert score_documents(documents.limit(0), labels).count() == 0
