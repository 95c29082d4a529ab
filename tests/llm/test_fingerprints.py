"""MinHash fingerprints against plain sets of shingles."""

import hashlib

from pyspark.sql import functions as F

from tallyline.llm.fingerprints import edit_likeness, fingerprints, half_replaced, near_duplicates

WORDS = [f"w{i}" for i in range(400)]  # invented words
ROWS = [
    (1, " ".join(WORDS[:200])), (2, None), (3, ""), (4, "one"), (5, "One"), (6, " ".join(WORDS[200:])),
    (7, " ".join([*WORDS[:150], "changed", *WORDS[151:200]])), (8, "für é 漢字 " * 3000), (8, "für é 漢字 " * 3000), (None, "x y z"),
]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_match_a_plain_calculation(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("fingerprint", F.lit("clash")).repartition(3)
    got = edit_likeness(documents).collect()
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    want = {}
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        edited = half_replaced(text or "", after or "")
        want.setdefault(key, []).append((len(text or ""), hashlib.sha256(edited.encode()).hexdigest(), jaccard(text, edited), jaccard(text, after)))
    assert len(got) == len(ROWS)
    for row in got:
        near = [w for w in want[row.doc_id] if w[:2] == (row.n_chars, row.edited_sha256)]
        assert any(abs(row.near_edited - w[2]) < 0.15 and abs(row.near_next - w[3]) < 0.15 for w in near)


def test_no_rows_and_one_row(spark):
    assert edit_likeness(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = edit_likeness(spark.createDataFrame([(5, "a b c d")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(5, 1.0)]


def test_equal_texts_have_equal_fingerprints(spark):
    got = {r.doc_id: r.fingerprint for r in fingerprints(spark.createDataFrame(ROWS, "doc_id long, text string")).collect()}
    assert got[2] == got[3] and got[4] == got[5] and len(set(got.values())) == len(got) - 2


def test_near_duplicates_keep_the_smallest_key(spark):
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(ROWS, "doc_id long, text string")).collect()}
    assert got == {1: 1, 7: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 8: 8, None: None}
