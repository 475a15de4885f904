"""Removing long byte strings that occur more than once, by hash-compared suffix sorting.

Every 200-byte window of a text has an anchor: the 41-byte string in it with
the smallest hash. Equal windows have equal anchors, and neighbouring windows
mostly share one, so the windows of a corpus fall into a few regions, each with
its anchor's hash. A region whose anchor occurs nowhere else holds no repeated
window. Regions with equal bytes repeat each other throughout. Where an anchor
has regions with different bytes, the suffixes that start at their windows are
sorted: prefix polynomial hashes and binary search find how far two suffixes
agree, and suffixes that agree on 200 bytes are compared byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_columns
from marketroad.session import remove_own_folder, run_dir

WINDOW = 200
ANCHOR = 41
#: Windows of one text that are hashed at a time.
BLOCK = 1 << 20
#: Bytes of region text that are sorted at a time, unless one anchor has more.
SORT_BYTES = 1 << 21
#: Different regions of one anchor that one task sorts. The windows of anchors
#: with more, as at the ends of a passage that very many texts quote, are
#: counted by their hashes over all tasks.
CROWD = 10_000

_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0 to at least ``count`` - 1, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(1 << max(16, (count - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the low bits of polynomial hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``text``; any substring's hash takes two of them."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE[text] * powers(_BASE, len(text)), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(_INVERSE, len(text) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


def regions(raw: bytes, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[list[int], list[int], list[int], list[int]]:
    """Anchor hash, hash of the bytes, first window and number of windows of each region of a text."""
    found: tuple[list[int], list[int], list[int], list[int]] = ([], [], [], [])
    reach = window - anchor + 1
    for at in range(0, len(raw) - window + 1, BLOCK):
        text = np.frombuffer(raw[at : at + BLOCK + window - 1], np.uint8)
        hashes = PrefixHashes(text)
        grams = len(text) - anchor + 1
        own = mixed((hashes.sums[anchor:] - hashes.sums[:grams]) * hashes.back[:grams])
        # The smallest hash of each window, the leftmost of equals: 40 bits of hash over 24 of position.
        least = (own & ~np.uint64((1 << 24) - 1)) | np.arange(grams, dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
        starts = np.append(0, np.flatnonzero(np.diff(least)) + 1)
        ends = np.append(starts[1:], len(least))
        place = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        body = mixed(hashes.of(starts, ends + (window - 1)) + (ends - starts).astype(np.uint64))
        for values, new in zip(found, (own[place].view(np.int64), body.view(np.int64), starts + at, ends - starts), strict=True):
            values += new.tolist()
    return found


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """Which of the suffixes at ``starts`` agree on ``length`` bytes with another one of their group.

    The suffixes are sorted by group and first eight bytes. Suffixes that tie
    are compared with the first of them: binary search over prefix hashes finds
    how many bytes both share, and that number, the side and the next byte give
    the order for the next round. Suffixes that share ``length`` bytes by their
    hashes are settled once the bytes themselves agree.
    """
    hashes = PrefixHashes(text)
    eight = np.zeros(len(starts), np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | text[starts + i]
    repeated = np.zeros(len(starts), bool)
    rows, keys = np.arange(len(starts)), (eight, groups)
    while len(rows):
        order = np.lexsort(keys)
        rows, keys = rows[order], [key[order] for key in keys]
        new = np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
        tie = np.cumsum(new) - 1
        size = np.bincount(tie)
        alone = size[tie] == 1
        first = rows[np.flatnonzero(new)][tie]
        rows, tie, first = rows[~alone], tie[~alone], first[~alone]
        a, b = starts[rows], starts[first]
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        equal = (low == length) & (rows != first)
        for at in range(0, int(equal.sum()), 1 << 14):
            some = np.flatnonzero(equal)[at : at + (1 << 14)]
            span = np.arange(length)
            true = (text[a[some, None] + span] == text[b[some, None] + span]).all(1)
            repeated[rows[some[true]]] = True
            repeated[first[some[true]]] = True
        rest = low < length
        rows, tie, low, a, b = rows[rest], tie[rest], low[rest], a[rest], b[rest]
        after, before = text[a + low].astype(np.int64), text[b + low]
        keys = (after, np.where(after > before, -low, low), after > before, tie)
    return repeated


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _sorted_regions(batches, window: int):
    """Runs of repeated windows in regions that come ordered by anchor."""

    def settle(rows: list[tuple]):
        anchors, ids, firsts, texts = zip(*rows, strict=True)
        counts = np.array([len(text) - window + 1 for text in texts])
        offsets = np.cumsum([0, *map(len, texts)])[:-1]
        owner = np.repeat(np.arange(len(rows)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        groups = np.array(anchors, np.int64)[owner]
        marks = repeated_suffixes(np.frombuffer(b"".join(texts), np.uint8), offsets[owner] + inside, groups, window)
        out = [
            (ids[i], firsts[i] + start, end - start)
            for i, own in enumerate(np.split(marks, np.cumsum(counts)[:-1])) for start, end in _runs(own)
        ]
        return list(map(list, zip(*out, strict=True))) if out else None

    held, size = [], 0
    for columns in batches:
        for row in zip(*columns, strict=True):
            if size >= SORT_BYTES and row[0] != held[-1][0]:
                if found := settle(held):
                    yield found
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held and (found := settle(held)):
        yield found


def _single_windows(texts: DataFrame, id_type: str, window: int) -> DataFrame:
    """Two 64-bit halves, ``a`` and ``b``, of the hash of every window of the regions, with its place."""

    def run(batches):
        for _, ids, firsts, regions_ in batches:
            for name, first, text in zip(ids, firsts, regions_, strict=True):
                count = len(text) - window + 1
                digests = b"".join(xxhash.xxh3_128_digest(text[i : i + window]) for i in range(count))
                halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
                yield [halves[:, 0].tolist(), halves[:, 1].tolist(), [name] * count, list(range(first, first + count))]

    return map_columns(texts, run, f"a long, b long, _id {id_type}, first int")


def covered_bytes(windows: list[tuple[int, int]], window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by runs of windows, each given by its start and number of windows."""
    merged: list[list[int]] = []
    for start, count in sorted(windows):
        end = start + count - 1 + window
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _with_windows(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``_id``, ``raw`` (the text's UTF-8 bytes) and ``windows``, runs of repeated windows, of every row."""
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    raw = docs.select(F.col(id_col).alias("_id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("raw"))

    def cut(batches):
        for ids, texts in batches:
            out: list[list] = [[], [], [], [], []]
            for name, text in zip(ids, texts, strict=True):
                if len(text) >= window:
                    found = regions(text, window)
                    out[0] += [name] * len(found[0])
                    for column, values in zip(out[1:], found, strict=True):
                        column += values
            yield out

    # Tables that take part in a join are stored first: Spark can then split the rows of a hot anchor.
    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.parquet(path)

    every = run_dir(spark, "regions")
    found = stored(map_columns(raw, cut, f"_id {id_type}, anchor long, body long, first int, n int"), every)
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("c"), F.min("body").alias("a"), F.max("body").alias("b"))
    again = stored(again.where("c > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")), run_dir(spark, "repeated-anchors"))
    shared = stored(found.join(again, "anchor"), run_dir(spark, "repeated-regions"))
    remove_own_folder(spark, every)
    # Regions with equal bytes stand for each other, so each body is sorted once.
    bodies = shared.where("mixed").groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("c"), F.min(F.struct("_id", "first", "n")).alias("one")
    )
    bodies = stored(bodies, run_dir(spark, "bodies"))
    whole = shared.where("not mixed").select("_id", "first", "n").unionByName(
        shared.where("mixed").join(bodies.where("c > 1").select("anchor", "body"), ["anchor", "body"], "left_semi")
        .select("_id", "first", "n")
    )
    wanted = bodies.groupBy(F.col("one._id").alias("_id")).agg(
        F.collect_list(F.struct("anchor", "one.first", "one.n")).alias("wanted")
    )

    def cut_out(batches):
        for ids, texts, lists in batches:
            rows = [
                (w["anchor"], name, w["first"], text[w["first"] : w["first"] + w["n"] + window - 1])
                for name, text, own in zip(ids, texts, lists, strict=True) for w in own
            ]
            if rows:
                yield list(map(list, zip(*rows, strict=True)))

    texts = map_columns(
        raw.join(wanted, "_id").select("_id", "raw", "wanted"), cut_out, f"anchor long, _id {id_type}, first int, text binary"
    )
    texts = stored(texts, run_dir(spark, "region-texts"))
    crowds = texts.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")
    crowds = stored(crowds, run_dir(spark, "crowded-anchors"))

    schema = f"_id {id_type}, first int, n int"
    compared = map_columns(
        texts.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor"),
        lambda batches: _sorted_regions(batches, window), schema,
    )
    if not crowds.isEmpty():
        single = stored(_single_windows(texts.join(crowds, "anchor", "left_semi"), id_type, window), run_dir(spark, "windows"))
        often = stored(single.groupBy("a", "b").count().where("count > 1").select("a", "b"), run_dir(spark, "repeated-windows"))
        compared = compared.unionByName(single.join(often, ["a", "b"], "left_semi").selectExpr("_id", "first", "1 as n"))
    windows = whole.unionByName(compared).groupBy("_id").agg(F.collect_list(F.struct("first", "n")).alias("windows"))

    return raw.join(windows, "_id", "left").select("_id", "raw", "windows")


def _spans(windows: list[dict] | None, window: int) -> list[tuple[int, int]]:
    return covered_bytes([(w["first"], w["n"]) for w in windows or ()], window)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every row's id with ``spans``, its byte runs covered by repeated windows, and ``kept``, the other bytes.

    A window is repeated if its ``window`` bytes also start anywhere else, in
    the same text or another; matches don't reach across texts. ``spans`` are
    structs of ``start`` and ``end``, in order. A NULL text is empty; texts
    shorter than the window have no spans. ids must be unique and not NULL for
    rows of at least ``window`` bytes.
    """

    def run(batches):
        for ids, texts, lists in batches:
            own = [_spans(windows, window) for windows in lists]
            kept = [without_spans(text, spans) for text, spans in zip(texts, own, strict=True)]
            yield [ids, [[{"start": a, "end": b} for a, b in spans] for spans in own], kept]

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, spans array<struct<start:int,end:int>>, kept binary"
    return map_columns(_with_windows(docs, id_col, text_col, window), run, schema)


def without_spans(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``raw`` without the bytes of ``spans``."""
    parts, at = [], 0
    for start, end in spans:
        parts.append(raw[at:start])
        at = end
    return b"".join([*parts, raw[at:]])


def removal_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """What taking the spans of :func:`repeated_spans` out of each text leaves, in figures.

    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes left.
    """

    def run(batches):
        for ids, texts, lists in batches:
            own = [_spans(windows, window) for windows in lists]
            kept = [without_spans(text, spans) for text, spans in zip(texts, own, strict=True)]
            yield [
                ids, list(map(len, texts)), [len(t) - len(k) for t, k in zip(texts, kept, strict=True)],
                list(map(len, own)), [hashlib.sha256(k).hexdigest() for k in kept],
            ]

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_columns(_with_windows(docs, id_col, text_col, window), run, schema)
