"""Removed passages against counting all stretches of the given length."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyline.llm.suffix_dedup import removal_report, without_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_all_repeats_go_and_nothing_else(spark):
    draw = random.Random(8)
    some = lambda n: "".join(draw.choice("abcdeé fgh\n") for _ in range(n))
    shared, long = some(130), some(900)
    texts = [some(draw.randrange(0, 300)) for _ in range(20)]
    texts += [some(40) + shared[a:b] + some(60) for a, b in ((0, 130), (0, 99), (10, 115), (31, 130), (0, 101), (50, 130))]
    texts += [long, long, long[:450] + "!" + long[451:], long[:70] + long[200:310], None, "", "", "x" * 99, "x" * 350, "y" * 100, "y" * 101, "ab" * 300, "ab" * 60, "z" * 100, "z" * 100]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("of", F.lit("clash")).withColumn("n_bytes", F.lit(1)).repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removal_report(documents, length=100).collect()}
    want = plain(texts, 100)
    assert got == {i: (*w[:3], hashlib.sha256(w[3]).hexdigest()) for i, w in enumerate(want)}
    cleaned = without_repeats(documents, length=100)
    assert cleaned.columns == documents.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: w[3].decode("utf-8", "ignore") for i, w in enumerate(want)}
    assert removal_report(documents.limit(0)).count() == 0


def plain_words(texts, length):
    """White space stays, and so do words outside every passage of `length` words that recurs."""
    parts = [re.findall(r"[぀-鿿]|[^\s぀-鿿]+", t or "") for t in texts]
    seen = Counter(tuple(p[i : i + length]) for p in parts for i in range(len(p) - length + 1))
    out = []
    for text, p in zip(texts, parts):
        gone = {j for i in range(len(p) - length + 1) if seen[tuple(p[i : i + length])] > 1 for j in range(i, i + length)}
        out.append([w for j, w in enumerate(p) if j not in gone])
    return out


def test_passages_are_counted_in_words(spark):
    draw = random.Random(9)
    some = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 9))) for _ in range(n))
    shared, chinese = some(60).split(), "".join(chr(0x4E00 + draw.randrange(900)) for _ in range(40))
    texts = [some(draw.randrange(0, 60)) for _ in range(20)]
    texts += [f"{some(9)} {' '.join(shared[a:b])} {some(9)}" for a, b in ((0, 60), (0, 12), (48, 60), (20, 31), (25, 40))]
    texts += [some(9) + " x" + "\n".join(shared[:12]), some(5) + chinese + some(5), chinese[3:15] + some(7), "a " * 12, "b " * 13, "c " * 40, None, "", texts[3], texts[3]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: re.findall(r"[぀-鿿]|[^\s぀-鿿]+", r.text) for r in without_repeats(documents, length=12, in_words=True).collect()}
    assert got == dict(enumerate(plain_words(texts, 12)))
