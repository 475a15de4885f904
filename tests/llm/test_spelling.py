"""Spelling variants against edits tried one by one. The texts are made up for these tests."""

import random
import re
from collections import Counter

from marketroad.llm import spelling

LETTERS = "abcdeéü"


def edits(word):
    letters = set(LETTERS + "ÉÜ")
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
            if i < len(word):
                yield word[:i] + c + word[i + 1 :]
        if i < len(word):
            yield word[:i] + word[i + 1 :]


def direct(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = (w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    near = {w: {e for e in edits(w) if e in words and e != w} for w in words}
    best = {w: min(near[w], key=lambda e: (-words[e], e), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(spark, texts):
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string").repartition(3)
    rows = [tuple(row) for row in spelling.spelling_variants(docs).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equal_to_trying_every_edit(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(5, 8))) for _ in range(60)]
    words += [rng.choice(list(edits(w))) for w in words for _ in range(6)]
    weights = [rng.choice((1, 6, 40, 300)) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=400)).title() for _ in range(150)]
    texts += [None, "", "12 34", texts[0], "aaaaaa " * 300 + "aaaaab-" * 40 + "aaaabb;" * 6]
    expected = direct(texts)
    assert {row[1] is None for row in expected} == {True, False}
    assert any(row[1] != row[2] for row in expected if row[1])  # a form with a form of its own
    assert found(spark, texts) == expected


def test_letters_beyond_the_range_end_a_word(spark):
    assert found(spark, ["naïveté ŝabcdef ÀBCDEF×÷ abcdefž"] * 5) == direct(["naïveté ŝabcdef ÀBCDEF×÷ abcdefž"] * 5)


def test_empty_table(spark):
    assert found(spark, []) == set()
