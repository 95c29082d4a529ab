"""Source mixing: expected sizes, exact repetition, odd rows."""

import math

import pytest

from tallyline.llm.mixing import mix_sources


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(20_000)] + [(90_000 + i, None, None) for i in range(500)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_shares_follow_the_weights(documents):
    counts = {r.source: r["count"] for r in mix_sources(documents, weights={"big": 1, "small": 2, None: 1}, total_rows=40_000).groupBy("source").count().collect()}
    for source, want in {"big": 10_000, "small": 20_000, None: 10_000}.items():
        assert abs(counts[source] - want) < 6 * math.sqrt(want * 2)


def test_counts_are_poisson_and_repeatable(documents):
    mixed = mix_sources(documents, weights={"big": 1.0}, total_rows=18_000)
    seen = {r["count"]: r["n"] for r in mixed.groupBy("doc_id").count().groupBy("count").agg({"doc_id": "count"}).toDF("count", "n").collect()}
    for k in (1, 2, 3):
        want = 18_000 * math.exp(-1) / math.factorial(k)
        assert abs(seen[k] - want) < 6 * math.sqrt(want)
    assert mixed.exceptAll(mix_sources(documents, weights={"big": 1.0}, total_rows=18_000)).count() == 0


def test_high_rates_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "a", "s", 5)], "doc_id long, text string, source string, copies int")
    mixed = mix_sources(one, total_rows=1000)
    assert mixed.columns == one.columns and 800 < mixed.count() < 1200
    assert mix_sources(one.limit(0)).count() == 0
