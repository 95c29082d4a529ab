"""Encoding, decoding and token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tallyline.llm.byte_pairs import load
from tallyline.llm.encoding import decoded, encode_documents, frequent_words, round_trip
from tallyline.llm.lexicon import Lexicon, compile_words
from tallyline.llm.token_counts import PrefixCounts, at_every_prefix, longest_prefix, normal_form, token_count

import numpy as np
from pyspark.sql import functions as F

DRAW = random.Random(11)
ALPHABETS = ["abcdefghij klmno", "THE the and ing 'll 're", "éàüß ñç ", "漢字 仮名 ", "0123 4.,;:!?'-", "\t\n \r\x0b\x85\xa0 ", "ΣΑΣ İıŞ é \U0001f600 ᲉꟜ\U0002ebf1՘"]


def texts():
    """Random strings made up for the test."""
    for n in range(300):
        yield "".join(DRAW.choice(DRAW.choice(ALPHABETS[: 1 + n % len(ALPHABETS)])) for _ in range(DRAW.randrange(1, 90)))
    yield from ["", "<|endoftext|>", "a <|endoftext|>b<|startoftext|> <|endoftext|>", "it's we'll they're I'd've 'l 'r", "a" * 5000, "-" * 3000, " " * 700 + "x", "word " * 20_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t) for i, t in enumerate(texts())] + [(-1, None), (-2, "the"), (-2, "the")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clash")).repartition(3).cache()


def test_ids_equal_the_library(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in documents.collect()}
    encoded = encode_documents(documents, path)
    for r in encoded.withColumn("again", decoded(F.col("ids"), path)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] and r.n_tokens == len(want[r.doc_id])
        assert r.text == r.again == library.decode(want[r.doc_id], skip_special_tokens=False)
    assert round_trip(documents.limit(0), path).count() == 0


def test_frequent_words_are_all_that_reach_a_count(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = [(" ".join([w] * n),) for w, n in [("one", 9), ("two", 40), ("three", 3), ("four", 1)]]
    repeated = spark.createDataFrame(rows + [(None,)], "text string")
    assert sorted(frequent_words(repeated, path)) == [" one", " three", " two"]
    assert sorted(frequent_words(repeated, path, most=2)) == [" one", " two"]
    assert frequent_words(repeated, path, most=0) == frequent_words(repeated.limit(0), path) == []


def test_counts_equal_the_library(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in documents.select("text", token_count(F.col("text"), path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_every_prefix_equals_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, known = Tokenizer.from_file(path), PrefixCounts(load(path))
    for text in ["They'll understand internationalisation, won't they're? 12 34!!'s", "Straße naïve 漢字", "don't 're-entry"]:
        normal = normal_form(text)
        counts = at_every_prefix(text, known)
        assert counts == [len(library.encode(normal[:i], add_special_tokens=False).ids) for i in range(1, len(normal) + 1)]
        for budget in range(counts[-1] + 2):
            fits = longest_prefix(counts, budget)
            assert all(n > budget for n in counts[fits : fits + 1]) and (not fits or counts[fits - 1] <= budget)


def test_lexicon_finds_its_words_only():
    words = {("".join(DRAW.choice("abcé") for _ in range(DRAW.randrange(0, 7)))).encode() for _ in range(500)}
    kept = sorted(words)[::2]
    lexicon = Lexicon(compile_words((w, [len(w), i]) for i, w in enumerate(kept)))
    asked = sorted(words)
    places = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum([0, *map(len, asked)]))
    for word, place in zip(asked, places):
        assert (place >= 0) == (word in kept)
        if place >= 0:
            assert lexicon.ids[lexicon.starts[place] : lexicon.starts[place + 1]].tolist() == [len(word), kept.index(word)]
    assert len(lexicon.accepts) < sum(len(w) for w in kept)
