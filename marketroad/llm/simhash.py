"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most 4 of 64 bits agree on at least two of
six blocks of bits. Distinct fingerprints are therefore dealt to shards by the
value of each pair of blocks, and linked fingerprints meet in some shard. In a
shard a BK-tree finds the links: a node keeps its children by their Hamming
distance, and a search with radius r at distance d only follows the edges d - r
to d + r. Trees are built where the shuffle brings a shard together; they
aren't broadcast, as their size grows with the corpus.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import free_name, map_columns, materialised
from marketroad.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Widths of the blocks that a fingerprint is cut into, from the lowest bit.
BLOCKS = (11, 11, 11, 11, 10, 10)

_CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles.

    A-Z count as a-z, words are parted by ASCII white space, and repeated
    shingles count each time. A bit is set if more than half of the shingles'
    XXH64 hashes have it. A text with fewer words is one shingle; one without
    words has fingerprint 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(line, seed)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    first, last = starts[: len(parts) - words + 1].tolist(), ends[words - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), _CHUNK):
        spans = zip(first[at : at + _CHUNK], last[at : at + _CHUNK], strict=True)
        hashes = np.array([digest(line[i:j], seed) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, seed: int = SEED
) -> DataFrame:
    """``id_col`` and the ``fingerprint`` (as a signed long) of every row; a NULL text is empty."""

    def run(batches):
        for ids, texts in batches:
            bits = np.array([fingerprint(text, words, seed) for text in texts], np.uint64)
            yield [ids, bits.view(np.int64).tolist()]

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, fingerprint long")


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The representatives of the nodes ``at``; shortens their paths."""
    root = parent[at]
    while (up := parent[root]).tolist() != root.tolist():
        root = up
    parent[at] = root
    return root


def tree_components(values: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """For each distinct fingerprint of a shard the position of its component's first member.

    A BK-tree is built and searched in one pass: a node takes the searches
    that reach it and the members below it, links the searches within the
    radius, and passes both on to its children by distance. A branch whose
    searches and members are all in one component already has nothing to add,
    so large groups of near copies don't cost a step for each pair.
    """
    parent = np.arange(len(values))
    todo = [(np.arange(len(values)), np.arange(len(values)))]
    while todo:
        members, searches = todo.pop()
        known = _roots(parent, np.concatenate((members, searches)))
        if (known == known[0]).all():
            continue
        node, members = members[0], members[1:]
        away = np.bitwise_count(values[searches] ^ values[node]).astype(np.int64)
        linked = np.unique(_roots(parent, np.append(searches[away <= radius], node)))
        parent[linked] = linked[0]
        depth = np.bitwise_count(values[members] ^ values[node])
        for edge in np.unique(depth).tolist():
            todo.append((members[depth == edge], searches[np.abs(away - edge) <= radius]))
    return _roots(parent, np.arange(len(values)))


def _shard_links(batches, radius: int):
    """Links within each run of rows with the same shard; a shard may span batches."""

    def links(shard: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.flatnonzero(np.diff(shard)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(shard))
        pairs = starts[ends - starts == 2]  # a tree of one edge each
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
        found = [(values[pairs], values[pairs + 1])]
        for start, end in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist(), strict=True):
            own = values[start:end]
            root = tree_components(own, radius)
            far = root != np.arange(len(own))
            found.append((own[root[far]], own[far]))
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for shards, values in batches:
        shards, values = np.array(shards, np.int64), np.array(values, np.int64).view(np.uint64)
        held.append((shards, values))
        if shards[0] == shards[-1] == held[0][0][-1]:
            continue  # one shard so far, which may go on
        shards, values = (np.concatenate(side) for side in zip(*held, strict=True))
        cut = int(np.flatnonzero(shards != shards[-1])[-1]) + 1
        held = [(shards[cut:], values[cut:])]
        a, b = links(shards[:cut], values[:cut])
        yield [a.view(np.int64).tolist(), b.view(np.int64).tolist()]
    if held:
        a, b = links(*(np.concatenate(side) for side in zip(*held, strict=True)))
        yield [a.view(np.int64).tolist(), b.view(np.int64).tolist()]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, col: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of each other into components.

    Not every linked pair is listed: a shard's component comes as one link for
    each member to its first. ``distinct`` holds each fingerprint once; a task
    keeps one shard's distinct fingerprints, 16 bytes each, in memory.
    """
    if not 0 <= max_bits <= len(BLOCKS) - 2:
        raise ValueError(f"max_bits must be from 0 to {len(BLOCKS) - 2}")
    masks, low = [], 0
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << low)
        low += width
    signed = [(m1 | m2) - (((m1 | m2) >> 63) << 64) for m1, m2 in combinations(masks, 2)]
    value = F.col(col)
    shard = F.explode(F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed))))
    dealt = distinct.select(shard.alias("shard"), value).repartition("shard").sortWithinPartitions("shard")
    return map_columns(dealt, lambda batches: _shard_links(batches, max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (signed long) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits,
    and ``component_id`` is the smallest id that a row reaches over links, its
    own included. Texts without words, NULL among them, have fingerprint 0 and
    are linked like any other. Repeated rows stay, each with its component.
    """
    prints = materialised(fingerprints(docs, id_col, text_col, words))
    distinct = materialised(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    grouped = (
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root"))
    )
    grouped = materialised(grouped)
    smallest = grouped.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = materialised(grouped.join(smallest, "_root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one row of each group of :func:`near_duplicates`, all columns kept.

    Rows are told apart by id and text together, so rows without an id and rows
    that share one are judged like any other, and one of several whole copies stays.
    """
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    groups = near_duplicates(keyed, key, text_col, **settings)
    chosen = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).select(docs.columns)
