"""SimHash groups against all pairs compared one by one."""

import random

import xxhash
from pyspark.sql import functions as F

from tallyline.llm.simhash import first_of_each_group, links, near_duplicates, simhash


def plain(text):
    words = (text or "").encode().lower().split()
    rows = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(keys, near):
    label = dict(zip(keys, keys))
    for _ in keys:
        for a in keys:
            for b in keys:
                if near(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_links_are_all_pairs_within_the_distance(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for flips in (1, 2, 3, 4):
            q = p
            for bit in draw.sample(range(64), flips):
                q ^= 1 << bit
            prints.add(q)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    for most in (0, 1, 2, 3, 5):
        want = {(max(a, b), min(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= most}
        assert {tuple(r) for r in links(frame, most).collect()} == want


def test_keys_of_segments_are_not_broadcast(spark, capsys):
    links(spark.range(4).withColumnRenamed("id", "print")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rows_get_the_smallest_reachable_key(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(900)]
    texts = {i: " ".join(base[:300]) for i in range(40, 60)} | {1: None, 2: "", 3: " \t\n", 4: "a B", 5: "A b", 6: "x", 7: "é Ü x " * 9000}
    for i in range(100, 130):
        texts[i] = " ".join([*base[: i * 5], f"other{i}", *base[i * 5 + 1 :]])
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("component_id", F.lit(0))).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == {k: plain(t) for k, t in texts.items()} == {k: simhash(t) for k, t in texts.items()}
    prints = {k: plain(t) for k, t in texts.items()}
    assert {r.doc_id: r.component_id for r in got} == groups(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A B c d"), (3, "other words here now"), (None, "a b c d")]
    got = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 1, 3]
    assert first_of_each_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_that_share_a_key_keep_a_row_each(spark):
    rows = [(5, "a b c d"), (5, "other words here now"), (5, "third text of this key"), (3, "third text of this key"), (6, "a b c d")]
    got = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(3, "third text of this key"), (5, "a b c d"), (5, "other words here now")]
