"""Token ids of whole texts, one array for a batch of texts.

A byte-level BPE starts afresh at every single space between two visible
characters. Texts are cut there and each different piece of a batch is encoded
once, many pieces in one call: where a piece ends follows from the bytes that
each token stands for. The ids of all texts are then laid end to end.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

from marketroad.llm.token_counts import restarts_at_spaces

#: Bytes of pieces encoded as one text.
CALL_BYTES = 1 << 14


def _visible(first: np.ndarray) -> np.ndarray:
    """Whether a character with this first UTF-8 byte is surely no white space.

    Some visible characters share their first byte with Unicode's wide and
    no-break spaces. They count as unsure; a piece is then longer, not wrong.
    """
    return ((first > 0x20) & (first < 0x7F)) | ((first >= 0xC3) & (first < 0xE0)) | (first >= 0xE4)


def _safe_spaces(data: np.ndarray) -> np.ndarray:
    """Places of single spaces in UTF-8 ``data`` between surely visible characters."""
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    before, earlier = data[at - 1], data[np.maximum(at - 2, 0)]
    ended = np.where(before < 0x80, _visible(before), (earlier >= 0xC3) & (earlier < 0xE0))
    return at[ended & _visible(data[at + 1])]


class TextEncoder:
    """Encodes texts with a ``.json`` file of the tokenizers library, given by its content."""

    def __init__(self, payload: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(payload.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = restarts_at_spaces(json.loads(payload))
        if self.cut:
            # In this vocabulary a character stands for a byte, but for tokens added as they are.
            sizes = {id: len(token) for token, id in self.tokenizer.get_vocab().items()}
            added = self.tokenizer.get_added_tokens_decoder()
            sizes.update((id, len(token.content.encode())) for id, token in added.items())
            self.token_bytes = np.zeros(max(sizes) + 1, np.int64)
            self.token_bytes[list(sizes)] = list(sizes.values())

    def _encode(self, data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
        texts = [data[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:])]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _pieces(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of ``data`` between ``edges``, end to end, and where each piece's ids end."""
        starts = edges[:-1]
        joins = (data[starts] == 0x20) & (np.diff(edges) > 1) & _visible(data[np.minimum(starts + 1, len(data) - 1)])
        alone = ~joins | (np.diff(starts // CALL_BYTES, prepend=-1) > 0)
        ids = np.concatenate(self._encode(data, np.append(starts[alone], len(data))))
        return ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), edges[1:], "right")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, end to end, and where each text's ids end. NULL is an empty text."""
        texts = texts.fill_null("").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if not self.cut or not len(data):
            ids = self._encode(data, bounds)
            return np.concatenate([np.array([], np.uint32), *ids]), np.cumsum([len(own) for own in ids])
        starts = np.zeros(len(data) + 1, bool)
        starts[bounds] = True
        starts[_safe_spaces(data)] = True
        edges = np.flatnonzero(starts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        which, distinct = pieces.indices.to_numpy(), pieces.dictionary
        own_edges = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        ids, stops = self._pieces(np.frombuffer(distinct.buffers()[2], np.uint8)[: own_edges[-1]], own_edges)
        firsts = np.append(0, stops[:-1])
        sizes = (stops - firsts)[which]
        ends = np.append(0, np.cumsum(sizes))
        places = np.repeat(firsts[which] - ends[:-1], sizes) + np.arange(ends[-1])
        return ids[places], ends[np.searchsorted(edges, bounds[1:])]
