"""Finding benchmark passages in a corpus by Wu-Manber search over words.

Each benchmark item is cut into windows of ten consecutive words. The search
looks at a document only every few words: a table tells for each block of two
words how far the next window that could contain it may end, so most positions
are skipped. Where a window could end, the block selects a bucket of windows
and a direct comparison decides.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import beside

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents. The tables of
#: one pass take about a hundred times as much memory; a larger benchmark
#: takes more passes.
PASS_BYTES = 2 << 20

#: For bytes: A-Z as a-z; digits, letters and all bytes above ASCII as they are; the rest as spaces.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def text_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORDS).split()


class WindowSearch:
    """Windows of one length with their skip table and buckets."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.skip: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[int]]] = {}

    def add(self, window: tuple[bytes, ...], item: int) -> None:
        block = self.block
        for end in range(block, self.length + 1):
            part = window[end - block : end]
            self.skip[part] = min(self.skip.get(part, self.length), self.length - end)
        self.buckets.setdefault(window[-block:], {}).setdefault(window, set()).add(item)

    def search(self, words: list[bytes], found: list[tuple[int, int]], items: set[int]) -> None:
        """Add the spans of all occurrences in ``words`` to ``found`` and their items to ``items``."""
        length, block, skip = self.length, self.block, self.skip
        end, furthest = length, length - block + 1
        while end <= len(words):
            part = tuple(words[end - block : end])
            ahead = skip.get(part, furthest)
            if ahead:
                end += ahead
                continue
            owners = self.buckets[part].get(tuple(words[end - length : end]))
            if owners:
                found.append((end - length, end))
                items |= owners
            end += 1


@lru_cache(maxsize=2)
def _searches(payload: str, window: int) -> tuple[list[str], list[WindowSearch]]:
    names, by_length = [], {}
    for number, (name, text) in enumerate(json.loads(payload)):
        names.append(name)
        words = text_words(text)
        length = min(window, len(words))
        if length:
            search = by_length.setdefault(length, WindowSearch(length))
            for at in range(len(words) - length + 1):
                search.add(tuple(words[at : at + length]), number)
    return names, list(by_length.values())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _passes(benchmark: DataFrame, item_col: str, text_col: str, limit: int):
    """The benchmark's items as JSON lists of at most ``limit`` characters, or one item."""
    items, size = [], 0
    for name, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if name is None or not text:
            continue
        if items and size + len(text) > limit:
            yield json.dumps(items)
            items, size = [], 0
        items.append((name, text))
        size += len(text)
    yield json.dumps(items)


def _searched(
    docs: DataFrame, benchmark: DataFrame, text_col: str, keep: Sequence[str], item_col: str, item_text_col: str,
    window: int, pass_bytes: int,
) -> DataFrame:
    """The columns ``keep`` as the struct ``row``, with ``n_words``, ``hits`` and ``items``."""
    spans = "array<struct<first:int,after:int>>"
    row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    none = [F.expr(f"cast(array() as {spans})").alias("hits"), F.expr("cast(array() as array<string>)").alias("items")]
    rows = docs.select(row, F.col(text_col).alias("text"), *none)
    payloads = list(_passes(benchmark, item_col, item_text_col, pass_bytes))
    for number, payload in enumerate(payloads, 1):
        shared = docs.sparkSession.sparkContext.broadcast(payload)

        def run(texts, earlier, known, shared=shared):
            names, searches = _searches(shared.value, window)
            sizes, hits, items = [], [], []
            for text, before, held in zip(texts, earlier, known, strict=True):
                words, found, owners = text_words(text), [(s["first"], s["after"]) for s in before], set()
                for search in searches:
                    search.search(words, found, owners)
                sizes.append(len(words))
                hits.append([{"first": a, "after": b} for a, b in merge_spans(found)])
                items.append(sorted({*held, *(names[i] for i in owners)}))
            return [sizes, hits, items]

        carried = ["row"] if number == len(payloads) else ["row", "text"]
        new = beside(rows, carried, ["text", "hits", "items"], run, f"n_words long, hits {spans}, items array<string>")
        rows = new.select("row.*", "n_words", "hits", "items")
    return rows


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Where benchmark windows occur in each document.

    Returns ``id_col``, ``n_words``, ``hits`` (merged word spans inside any
    occurrence, as structs ``first`` and ``after``) and ``items`` (the ids, as
    sorted strings, of the items with an occurring window). An item with fewer
    words than ``window`` is one window; items without words or without an id
    match nothing. A NULL text has no words. Repeated documents give repeated
    results, repeated items count once.
    """
    found = _searched(docs, benchmark, text_col, [id_col], item_col, item_text_col, window, pass_bytes)
    return found.select(f"row.{id_col}", "n_words", "hits", "items")


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark window occurs."""
    found = _searched(docs, benchmark, text_col, docs.columns, item_col, item_text_col, window, pass_bytes)
    return found.where(F.size("hits") == 0).select("row.*")
