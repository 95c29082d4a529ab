"""The pipeline over made-up documents: what has to go goes, what is clean stays."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice(["ba", "ke", "li", "mo", "nu", "sha", "tor"]) for _ in range(draw.randrange(2, 5)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(150)]
        if i % 8 == 0:
            words[10::20] = ["grobnik"] * len(words[10::20])  # an invented insult
        rows.append((i, " ".join(words), "en", f"s{i % 3}", 0))
    rows += [(1000, rows[1][1], "en", "s0", 0), (1001, None, None, None, None), (1002, "", "en", "s1", 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    documents, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents = spark.read.parquet(str(tmp_path / name))
        kept.append(documents)
    assert all(k.columns == ["doc_id", "text", "lang", "source", "n_chars"] for k in kept[:4])
    ids = [sorted(r.doc_id for r in k.select("doc_id").collect()) for k in kept]
    clean = [i for i in range(400) if i % 8]
    assert set(clean) <= set(ids[0]) and not {i for i in range(400) if i % 8 == 0} & set(ids[0])
    assert ids[1] == ids[2] == [*clean, 1001] and set(ids[3]) <= set(ids[2]) and ids[4] == ids[3]
    want = {r.doc_id: r.text for r in kept[3].collect()}
    assert all(r.text == want[r.doc_id] and len(r.ids) == 4 * r.n_tokens for r in kept[4].collect())


def test_passages_of_over_50_words_go_however_short_they_are(spark, tmp_path):
    words = [f"{chr(97 + i % 26)}{i}" for i in range(51)]  # 51 words in fewer than 200 bytes
    texts = ["one " + " ".join(words) + " two", "three " + " ".join(words) + " four", "five " + " ".join(w.upper() for w in words[1:]), "six " + " ".join(w.upper() for w in words[1:])]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r.text.split() for r in corpus_pipeline.drop_repeated_passages(spark, documents, str(tmp_path)).collect()}
    assert got == {0: ["one", "two"], 1: ["three", "four"], 2: texts[2].split(), 3: texts[3].split()}


def test_stages_take_odd_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    names = ["key", "content", "_content", "row", "_row", "of", "_of", "label", "print", "place", "copies", "n_tokens", "ids", "_text"]
    rows = [(1, "some words", "en", "a", 10), (1, "some words", "en", "a", 10), (2, None, None, None, None), (3, "", "en", "a", 0),
            (None, "more of them", "de", None, 12), (4, "x " * 200_000, "en", "a", 400_000)]
    documents = spark.createDataFrame([(*r, *names) for r in rows], "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    for kind, given in (("rows", documents), ("none", documents.limit(0))):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, given, str(tmp_path))
            if name != "tokens":
                assert result.columns == given.columns
                assert all(r[n] == n for r in result.collect() for n in names)
            folder = str(tmp_path / f"{kind} of {name}")
            result.write.parquet(folder)
            given = spark.read.parquet(folder)
            if name == "near copies" and given.count():
                assert sorted(r.doc_id or 0 for r in given.collect()) == [0, 1, 2, 4]
