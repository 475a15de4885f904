"""Packing documents into training sequences of several lengths.

Each document goes to the shortest window that holds it; one longer than the
longest window is first cut into whole windows. Windows are filled from their
own documents, longest windows first, and their gaps take the longest piece of
a shorter kind that fits. Only if none fits is a document cut. Every task packs
the documents that it reads, keeps at most one batch of them in memory and
leaves at most one window unfilled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_batches
from marketroad.llm.token_ids import TextEncoder
from marketroad.session import run_dir

#: Lengths of the sequences, longest first; each is half the one before.
WINDOWS = (2048, 1024, 512, 256)
#: Tokens that one training step takes; its sequences all have one length.
STEP_TOKENS = 1 << 16
#: The id that ends every document.
END_ID = 1


class _Shelves:
    """Pieces of documents by length. A piece is (document, ids before it, its ids)."""

    def __init__(self):
        self.pieces: dict[int, list[tuple]] = {}
        self.lengths = 0  # bit n is set if there is a piece of n tokens
        self.tokens = 0

    def add(self, document: tuple, start: int, ids: np.ndarray) -> None:
        self.pieces.setdefault(len(ids), []).append((document, start, ids))
        self.lengths |= 1 << len(ids)
        self.tokens += len(ids)

    def _take(self, length: int) -> tuple:
        own = self.pieces[length]
        piece = own.pop()
        if not own:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def longest(self) -> int:
        return self.lengths.bit_length() - 1

    def fill(self, room: int) -> list[tuple]:
        """Pieces of ``room`` tokens together, of which at most the last is cut to fit."""
        found = []
        while room and self.tokens:
            fitting = (self.lengths & ((2 << room) - 1)).bit_length() - 1
            if fitting > 0:
                found.append(self._take(fitting))
            else:
                document, start, ids = self._take(self.longest())
                found.append((document, start, ids[:room]))
                self.add(document, start + room, ids[room:])
            room -= len(found[-1][2])
        return found


def _sequences(shelves: _Shelves, windows: Sequence[int]) -> Iterator[tuple[int, list[tuple]]]:
    """Full windows, until the shelves hold less than the shortest one."""
    for window in windows:
        least = window // 2 if window != windows[-1] else 0
        while shelves.tokens >= window and shelves.longest() > least:
            yield window, shelves.fill(window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    windows: Sequence[int] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """The pieces of all documents with their places in the sequences.

    A document is the ids of its whole text, without special tokens of the
    tokenizer's own, and then ``end_id``; each id lies in exactly one piece.
    Returns ``id_col``, ``start`` (ids of the document before the piece),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` (without gaps from 0), ``offset`` in the
    sequence, ``window`` (the sequence's length) and ``step``. A step groups
    sequences of one length with ``step_tokens`` tokens together, but for the
    last step of each length. Every sequence is full, except one of under
    ``windows[-1]`` tokens for each task, which is to be padded to ``windows[0]``.

    A NULL text counts as empty: its document is ``end_id`` alone. Rows with
    repeated or NULL ids are documents of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        payload = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encode, task = TextEncoder(payload.value), TaskContext.get().partitionId()
        shelves, counts = _Shelves(), dict.fromkeys(windows, 0)

        def placed(sequences: list[tuple[int, list[tuple]]]) -> list[list]:
            columns = [[] for _ in range(9)]
            for window, pieces in sequences:
                offset = 0
                for (doc, size), start, ids in pieces:
                    row = (doc, start, len(ids), ids.tobytes(), size, task, window, counts[window], offset)
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += len(ids)
                counts[window] += 1
            return columns

        for batch in batches:
            ids, ends = encode(batch.column(1))
            first = 0
            for doc, end in zip(batch.column(0).to_pylist(), ends.tolist()):
                own = np.append(ids[first:end], np.uint32(end_id))
                whole = len(own) - len(own) % windows[0]
                for start in range(0, whole, windows[0]):
                    shelves.add((doc, len(own)), start, own[start : start + windows[0]])
                if whole < len(own):
                    shelves.add((doc, len(own)), whole, own[whole:])
                first = end
            yield placed(list(_sequences(shelves, windows)))
        if shelves.tokens:
            yield placed([(windows[0], shelves.fill(shelves.tokens))])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, start long, length long, token_ids binary, doc_tokens long, "
        "_task int, window int, _nth long, offset long"
    )
    # Stored once: the places of all sequences follow from counts over the same packing.
    path = os.path.join(run_dir(spark, "packing"), "pieces")
    map_batches(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), run, schema).write.parquet(path)
    pieces = spark.read.schema(schema).parquet(path)
    # One row for each task and length, so small enough to broadcast.
    held = pieces.groupBy("window", "_task").agg((F.max("_nth") + 1).alias("_held"))
    before = Window.orderBy(F.desc("window"), "_task").rowsBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy("window").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    places = held.select(
        "window", "_task", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_held").over(alike), F.lit(0)).alias("_alike"),
    )
    per_step = F.lit(step_tokens) / F.col("window")
    step = F.floor((F.col("_alike") + F.col("_nth")) / F.greatest(per_step, F.lit(1)))
    return pieces.join(F.broadcast(places), ["window", "_task"]).select(
        f"`{id_col}`", "start", "length", "token_ids", "doc_tokens", (F.col("_before") + F.col("_nth")).alias("sequence_id"),
        "offset", "window", F.concat_ws("-", "window", step).alias("step"),
    )
