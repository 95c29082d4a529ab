"""Near words and spelling groups against plain comparisons of all words. Texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import combinations

from tallyline.llm.spelling_variants import near_words, variant_groups


def is_near(a: str, b: str) -> bool:
    """Whether one edit turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def damaged(word: str, draw: random.Random, letters: str) -> str:
    at = draw.randrange(len(word))
    return word[:at] + draw.choice(["", draw.choice(letters), word[at] * 2]) + word[at + 1 :]


def test_near_words_equal_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(7, 12))) for _ in range(500)}
    words |= {"a" * n for n in range(7, 40)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    got = Counter(tuple(sorted((r.word, r.near))) for r in near_words(table).collect())
    assert got == Counter(p for p in combinations(sorted(words), 2) if is_near(*p))


def test_groups_equal_a_plain_calculation(spark):
    draw = random.Random(5)
    letters = "abcdefgü"
    base = ["".join(draw.choice(letters) for _ in range(draw.randrange(7, 11))) for _ in range(30)]
    texts = []
    for word in base:
        texts += [word] * draw.choice([3, 150])
        for _ in range(20):
            variant = damaged(word, draw, letters)
            texts += [variant.upper() if draw.random() < 0.3 and variant.isascii() else variant] * draw.choice([1, 2, 12])
            texts += [damaged(variant, draw, letters)] * 2
    texts += ["langwort"] * 300 + ["langword"] * 25 + ["langwordd"] * 2
    draw.shuffle(texts)
    rows = [(i, " ".join(texts[i : i + 50]) + "; short") for i in range(0, len(texts), 50)] + [(-1, None), (-2, ""), (-3, "one 12345678")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(lower) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in variant_groups(documents).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts)  # some forms have a form themselves
    assert variant_groups(documents.limit(0)).count() == 0
