"""Quality rules for documents: repetition inside a text, and lines shared across a host.

Menus, notices and templates recur from page to page of a host. Each line is
normalised and hashed, and the distinct documents that hold it are counted per
host. Lines above the limit are taken out, and a document that loses most of
its words that way is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_columns, materialised

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is shared if more than this share of its host's distinct documents have it, and at least a few,
SHARED_LINE_PART = 0.01
SHARED_LINE_LEAST = 5
#: or if more than this number have it, however large the host is.
SHARED_LINE_DOCS = 1000
#: Least part of a document's words that must be left without shared lines.
LEAST_LEFT = 0.3

_SPACES, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_DIGITS = re.compile(rb"[0-9]+")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a ``width``-word window that occurs at least twice, its first place included."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    if len(seen) == len(words):
        return 0
    code = ids[:count]
    for step in range(1, width):
        if len(seen) > 2_000_000:
            code = np.unique(code, return_inverse=True)[1]
        code = code * len(seen) + ids[step : step + count]
    order = np.argsort(code, kind="stable")
    equal = np.diff(code[order]) == 0
    again = np.zeros(count, bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for step in range(width):
        covered[step : step + count] |= again
    return int(covered.sum())


def normalised_line(line: bytes) -> bytes:
    """A line in lower case, with each number as 0 and one space between words."""
    return b" ".join(_DIGITS.sub(b"0", line.lower()).split())


def line_key(line: bytes) -> int:
    """A hash of the normalised line."""
    return xxhash.xxh3_64_intdigest(normalised_line(line)) - (1 << 63)


def line_keys(text: str | None) -> list[int]:
    """The distinct keys of a text's lines, without blank ones."""
    return list({line_key(line) for line in (text or "").encode().split(b"\n") if line.split()})


def without_lines(text: str | None, keys: list[int] | None) -> str | None:
    """``text`` without the lines that have one of ``keys``."""
    if not text or not keys:
        return text
    gone = set(keys)
    return b"\n".join(line for line in text.encode().split(b"\n") if not line.split() or line_key(line) not in gone).decode()


def _measures(text: str | None, shared: list[int] | None) -> tuple[int, int, int, int, int, int, str | None]:
    clean = without_lines(text, shared)
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen: set[bytes] = set()
    repeats = 0
    for line in raw.split(b"\n"):
        if line.split():
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        repeats,
        repeated_window_words(words),
        len(words) - len(clean.encode().split()) if shared and clean is not None else 0,
        clean,
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    shared_line_part: float = SHARED_LINE_PART,
    shared_line_least: int = SHARED_LINE_LEAST,
    shared_line_docs: int = SHARED_LINE_DOCS,
    least_left: float = LEAST_LEFT,
) -> DataFrame:
    """Measures and verdict for every row, and its text without the lines shared across its host.

    Returns ``id_col``; ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and
    ``n_repeat_words``; ``n_shared_words`` (words lost with the shared lines);
    ``clean_text`` (what is left); ``base_failed`` (under 50 words, or over half
    of them repeated) and ``kept``. A NULL text has no words and fails. NULL is a host like any
    other. Documents with equal texts count as one in the line frequencies, so
    being copied doesn't make a text's own lines shared ones.
    """
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shared_words")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col), F.col(text_col).alias("_text"), F.xxhash64(host_col).alias("_host"), F.xxhash64(text_col).alias("_key")
    )

    def split(batches):
        for hosts, keys, texts in batches:
            yield [hosts, keys, list(map(line_keys, texts))]

    def measure(batches):
        for ids, texts, shared in batches:
            yield [ids, *map(list, zip(*map(_measures, texts, shared), strict=True))]

    texts = materialised(map_columns(rows.select("_host", "_key", "_text"), split, "_host long, _key long, _lines array<long>"))
    lines = texts.select("_host", "_key", F.explode("_lines").alias("_line"))
    hosts = texts.groupBy("_host").agg(F.countDistinct("_key").alias("_all"))
    held = lines.groupBy("_host", "_line").agg(F.countDistinct("_key").alias("_docs")).where(F.col("_docs") >= shared_line_least)
    common = (F.col("_docs") > F.col("_all") * shared_line_part) | (F.col("_docs") > shared_line_docs)
    shared = materialised(held.join(hosts, "_host").where(common).select("_host", "_line"))
    lost = lines.join(shared, ["_host", "_line"], "left_semi").groupBy("_host", "_key").agg(F.collect_set("_line").alias("_shared"))
    measured = map_columns(
        rows.join(lost, ["_host", "_key"], "left").select(id_col, "_text", "_shared"),
        measure,
        f"`{id_col}` {id_type}, {', '.join(f'{f} long' for f in fields)}, clean_text string",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_shared_words")
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words"))
    )
