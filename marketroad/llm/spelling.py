"""Groups of spelling variants: rare words beside a much commoner word one letter away.

A word's letters, copies counted apart, form a binary vector. Changing one
letter changes two of its entries, and adding or dropping one changes one. The
letters are dealt into parts; leaving out two parts (or one) at a time gives
signatures of which two such words share at least one. Words meet in an
equi-join on signatures, and only pairs one edit apart stay.

An edit also leaves the first or the last half of the shorter word as it was.
That half is part of the signature, and the vector covers the letters beyond
it. So words that are only made of the same letters don't meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_columns, materialised

SHORTEST = 6
FEWEST = 5
#: How many times as common the right form of a word has to be.
COMMONER = 5
#: Parts that the letters are dealt into.
PARTS = 4
#: Different words that a task counts before it hands their numbers on.
HELD_WORDS = 500_000

# Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8.
_RUN = re.compile(rb"(?:[A-Za-z]++|(?:\xc3[\x80-\xbf])++)++")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``shortest`` letters that occur ``fewest`` times.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased.
    """

    def run(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        counts = Counter()
        for (texts,) in batches:
            for text in texts:
                counts.update(_RUN.findall(text.translate(_LOWER)))
                if len(counts) > HELD_WORDS:
                    yield [[word.decode() for word in counts], list(counts.values())]
                    counts.clear()
        yield [[word.decode() for word in counts], list(counts.values())]

    texts = docs.where(F.col(f"`{text_col}`").isNotNull()).select(F.encode(f"`{text_col}`", "UTF-8"))
    counts = map_columns(texts, run, "word string, n long").where(F.char_length("word") >= shortest)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _signatures(word: str) -> Iterator[tuple[str, str]]:
    """(role, signature) pairs: ``same`` for words as long, ``short`` and ``long`` for words that differ in length by one."""
    size = len(word)
    for role, half, changed in (("same", size // 2, 2), ("short", size // 2, 1), ("long", (size - 1) // 2, 1)):
        kind = f"{size - (role == 'long')}{'=' if role == 'same' else '+'}"
        for side, kept, rest in (("<", word[:half], word[half:]), (">", word[size - half :], word[: size - half])):
            parts = [""] * PARTS
            for letter in sorted(rest):
                parts[ord(letter) % PARTS] += letter
            for out in combinations(range(PARTS), changed):
                left = ",".join("*" if i in out else part for i, part in enumerate(parts))
                yield role, f"{kind}{side}{kept},{left}"


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``) one edit apart, both ways round."""

    def run(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        for column, counts in batches:
            for start in range(0, len(column), 5000):
                rows = [
                    (word, n, role, signature)
                    for word, n in zip(column[start : start + 5000], counts[start : start + 5000])
                    for role, signature in _signatures(word)
                ]
                yield list(map(list, zip(*rows)))

    signed = map_columns(words.select("word", "n"), run, "word string, n long, role string, signature string")
    signed = materialised(signed.withColumn("signature", F.xxhash64("signature")))
    a = signed.where("role != 'long'").select("signature", "role", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = signed.where("role != 'short'").select(
        "signature", F.when(F.col("role") == "long", "short").otherwise("same").alias("role"),
        F.col("word").alias("b"), F.col("n").alias("b_n"),
    )
    met = a.join(b, ["signature", "role"]).where("role = 'short' OR a < b")
    pairs = materialised(met.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct())
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each word of ``forms`` (``word``, ``form``), the last form it leads to.

    Each round doubles the steps taken. A form is commoner than its word, so no chain is a circle.
    """
    state = materialised(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = materialised(state.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if state.where("next IS NOT NULL").isEmpty():
            return state.select("word", "root")
        state = state.drop("next")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST, commoner: int = COMMONER
) -> DataFrame:
    """Every word that :func:`count_words` keeps, with the word it is a variant of.

    Returns ``word``, ``form`` (its commonest near word, the first in code-point
    order among equally common ones, if that is at least ``commoner`` times as
    common), ``root`` (the end of the chain of forms, or the word itself), ``n``,
    ``n_near`` (its near words) and ``form_n``. NULL and empty texts have no
    words, repeated rows count each time, and an empty table gives no rows.
    """
    words = materialised(count_words(docs, text_col, shortest, fewest))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("w"))).alias("best")
    )
    common = -F.col("best.n") >= commoner * F.col("n")
    found = materialised(
        words.join(best, "word", "left").select(
            "word", F.when(common, F.col("best.w")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
