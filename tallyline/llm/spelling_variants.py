"""Groups of spelling variants: rare words that are one edit away from a much more frequent one.

Words that differ by one edit agree in all but a third of their letters, wherever the edit
is. So each word goes to one group for each third, by the letters outside it. In a task, the
thirds of all groups form one minimal automaton, each group with its own initial state.
Composing it with a machine for one edit and with itself spells out the near words, without
comparing all words of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.word_acceptor import Acceptor
from tallyline.session import work_dir

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times more frequent than a variant its form is, at least.
FREQUENCY_RATIO = 10
#: Parts of words that a task compiles together; a larger group is never cut.
BLOCK_ROWS = 100_000


def count_words(documents: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of letters in whole texts, A-Z in lower case, with their number of occurrences."""
    runs = documents.select(F.explode(F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{least_letters},}})"))).alias("run"))
    upper = "".join(map(chr, range(65, 91)))
    counts = runs.groupBy("run").count()  # before words are changed, as there are far fewer different ones
    return counts.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least)


def _third(word: Column, length: Column, third: int, extra: int) -> Column:
    """One third of a word, with `extra` letters more than if it had `length`, and the letters around it."""
    cut = F.floor(length / 3)
    start, end = [(F.lit(0), cut), (cut, length - cut), (length - cut, length)][third]
    around = F.concat_ws(":", length, F.lit(third), F.substr(word, F.lit(1), start), F.substr(word, end + extra + 1))
    return F.struct(around.alias("around"), F.lit(extra).alias("extra"), F.substr(word, start + 1, end - start + extra).alias("part"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by `around`, gathered to blocks that never cut a group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
            rows = pa.Table.from_batches(waiting)
            size = pc.index(rows["around"], rows["around"][-1]).as_py()
            yield rows.slice(0, size)
            waiting = rows.slice(size).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of near words, each once: the edit is in one third only, and at its end only if it is the last."""
    for rows in _whole_groups(batches):
        if not rows.num_rows:
            continue
        around = rows["around"].combine_chunks().dictionary_encode()
        group, extra = around.indices.to_numpy(), rows["extra"].to_numpy()
        data = np.frombuffer("".join(rows["part"].to_pylist()).encode("latin-1"), np.uint8)
        offsets = np.append(0, np.cumsum(pc.utf8_length(rows["part"]).to_numpy()))
        acceptor = Acceptor(data, offsets, group * 2 + extra)
        of_group, is_longer = group[acceptor.starts], extra[acceptor.starts] == 1
        both = np.flatnonzero((of_group[1:] == of_group[:-1]) & is_longer[1:])
        last = pc.match_substring_regex(around.dictionary, "^[0-9]+:2:").to_numpy(zero_copy_only=False)
        found = [*acceptor.replaced(np.flatnonzero(~is_longer)), *acceptor.inserted(both, both + 1, last[of_group[both]])]
        a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2
        for start in range(0, len(a), BLOCK_ROWS):
            one, other = (rows.select(["word", "n"]).take(x[start : start + BLOCK_ROWS]).combine_chunks() for x in (a, b))
            yield pa.RecordBatch.from_arrays(
                [c.combine_chunks() for c in (*one.columns, *other.columns)], names=["word", "n", "near", "near_n"])


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n, near, near_n): each pair of distinct words that one inserted, deleted or replaced letter sets apart, once.

    `words` has (word, n) without repeats; words hold letters up to U+00FF.
    """
    length = F.char_length("word")
    parts = [_third(F.col("word"), length - extra, third, extra) for extra in (0, 1) for third in range(3)]
    spread = words.select("word", "n", F.explode(F.array(*parts)).alias("p")).select("p.*", "word", "n")
    fitting = spread.where(length - F.col("extra") >= least_letters)
    return fitting.repartition("around").sortWithinPartitions("around", "extra", "part").mapInArrow(
        _near, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms followed to the last. Every round doubles the distance."""
    spark, links = forms.sparkSession, forms.select("word", F.col("form").alias("root"))
    while True:
        folder = work_dir(spark, "word-roots")
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(folder)
        after = spark.read.parquet(folder)
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            return links


def variant_groups(documents: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least: int = LEAST_COUNT,
                   ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with enough letters and occurrences.

    A word's form is its most frequent near word (ties: the first in order), if that occurs
    `ratio` times as often at least. `root` is where forms lead in the end, the word itself
    without one. Null and empty texts have no words. Repeated rows count as often as they occur.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "words")
    count_words(documents, text, least_letters, least).write.parquet(folder)
    words = spark.read.parquet(folder)
    pairs = near_words(words, least_letters)
    sides = F.array(F.struct("word", F.col("near").alias("other"), F.col("near_n").alias("other_n")),
                    F.struct(F.col("near").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    found = pairs.select(F.explode(sides).alias("s")).select("s.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top"))
    is_form = -F.col("top.less") >= ratio * F.col("n")
    folder = work_dir(spark, "word-forms")
    words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("top.other")).alias("form"),
        F.when(is_form, -F.col("top.less")).alias("form_n")).write.parquet(folder)
    formed = spark.read.parquet(folder)
    return formed.join(_roots(formed.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
