"""Toxicity on held-out documents, and URL verdicts. All texts and addresses are made up for the test."""

import pickle
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tallyline.llm.toxicity import learn, letter_sequences, score_documents, without_toxic
from tallyline.llm.url_filter import Rule, judge

PARTS = ["ba", "ke", "li", "mo", "nu", "sha", "tor", "vin"]
INSULTS = ["grobnik", "zwackel"]  # invented
RULES = [Rule("com", "/", True), Rule("bad.com", "/x/", False), Rule("net", "/", False)]


def test_toxic_documents_are_found_in_held_out_rows(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 4)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(draw.choice([12, 60, 400]))]
        if i % 6 == 0:
            for _ in range(1 + len(words) // 40):
                words[draw.randrange(len(words))] = draw.choice(INSULTS) + draw.choice(["", "en", "ski"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, ""), (None, "ba ke")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_documents(documents.withColumn("score", F.lit(0)), labels).collect()}
    assert len(got) == 903 and all(0 <= r.score <= 1 for r in got.values()) and not got[None].held_out
    held = [(got[i].predicted, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows)
    assert sum(p == y for p, y in held) >= 0.97 * len(held)
    assert set(without_toxic(documents, labels).toPandas()["doc_id"].dropna()) == {k for k, r in got.items() if k is not None and not r.predicted}
    unlabelled = score_documents(documents, labels.limit(0)).collect()
    assert {(r.score, r.predicted) for r in unlabelled} == {(0.5, 0)}


def test_the_model_is_sent_out_in_parts(spark):
    draw = random.Random(4)
    texts = [(i, " ".join("".join(draw.choice(PARTS) for _ in range(3)) for _ in range(40))) for i in range(60)]
    model = learn(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int"))
    sizes = [len(pickle.dumps(part.value)) for part in model.parts]
    whole = model.load()
    assert max(sizes) < sum(sizes) / 4 and len(whole.models.sequences) == len(whole.models.contexts) == 7 and len(whole.scoring) == 3


def test_shared_sequences_come_from_all_documents(spark):
    texts = ["Abba ab", None, "", "ab", "für  ba\tba", " "]
    got = {r["sequence"]: r.preceding for r in letter_sequences(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)).collect()}
    longer = set()
    for word in " ".join(t or "" for t in texts).lower().encode().split():
        marked = b"\x02" * 3 + word + b"\x03"
        longer |= {marked[i : i + 4] for i in range(len(marked) - 3)}
    assert got == Counter(int.from_bytes(s[1:], "big") for s in longer)


def test_rules_and_models_judge_urls(spark):
    good = [(i, f"https://news.site{i % 7}.com/story/{i}?q=://net/") for i in range(300)]
    spam = [(1000 + i, f"http://casino-{i}.win.net/pills/{i}#x") for i in range(300)]
    odd = [(1, None), (2, "no scheme.com/"), (3, "x://A.BAD.com/x/y"), (4, "x://notbad.com/x/"), (5, "x://bad.com"), (6, "://NET/"), (7, "x://casino-99.win.org/pills/7"), (8, "x://news.site3.org/story/12")]
    pages = spark.createDataFrame([*good, *spam, *[(5000 + i, u) for i, u in odd]], "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, RULES).collect()}
    assert got[0] == ("news.site0.com", "/story/0", "com/", "allow") and got[1000] == ("casino-0.win.net", "/pills/0", "net/", "block")
    assert got[5001][:3] == got[5002][:3] == ("", "", None)
    assert got[5003] == ("a.bad.com", "/x/y", "bad.com/x/", "block") and got[5004][2:] == ("com/", "allow")
    assert got[5005][:3] == ("bad.com", "", None) and got[5006] == ("net", "/", "net/", "block")
    assert got[5007][2:] == (None, "block") and got[5008][2:] == (None, "allow")
    assert judge(pages.limit(0), RULES).count() == 0
