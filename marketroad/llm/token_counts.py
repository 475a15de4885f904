"""Token counts of whole texts under a given tokenizer file.

Only lengths leave the Python workers. Texts are cut at boundaries where the
tokenizer starts afresh, so the pieces' counts add up to the text's count:
for a byte-level BPE that is a single space between two visible characters.
Pieces repeat heavily in a corpus, so each worker encodes a piece once and
remembers its length; unseen pieces go to the library in batches of about
equal bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.llm.arrow import map_columns

#: Bytes of text handed to the tokenizer in one call.
BATCH_BYTES = 1 << 18
#: Pieces whose length a worker remembers, and the longest that it remembers.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_CHARS = 48

_SPACE_RUNS = re.compile(r"\s\s|^\s|\s$")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def batches_by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in batches that close once they hold ``limit`` bytes."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text.encode())
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def split_safely(text: str) -> list[str]:
    """Cut ``text`` at single spaces between visible characters; the spaces go."""
    return _SAFE_SPACE.split(text) if _SPACE_RUNS.search(text) else text.split(" ")


def restarts_at_spaces(settings: dict) -> bool:
    """Whether a tokenizer's pieces never reach across a single space."""
    pre = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and settings.get("post_processor") is None
        and settings.get("truncation") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
            for t in settings.get("added_tokens", [])
        )
    )


class _PieceCounter:
    """Counts tokens piece by piece and remembers short pieces."""

    def __init__(self, encode: Callable[[list[str]], list[int]]):
        self.encode = encode
        self.after_space: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        known = self.after_space
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        cut = [split_safely(text) for text in texts]
        unseen = {piece for pieces in cut for piece in pieces[1:] if piece not in known}
        unseen = sorted(unseen)
        passing = {}
        for batch in batches_by_bytes(unseen):
            for piece, count in zip(batch, self.encode([" " + piece for piece in batch]), strict=True):
                (known if len(piece) <= REMEMBERED_CHARS else passing)[piece] = count
        heads = [n for batch in batches_by_bytes(pieces[0] for pieces in cut) for n in self.encode(batch)]
        if passing:
            known = {**known, **passing}
        return [head + sum(map(known.__getitem__, pieces[1:])) for head, pieces in zip(heads, cut, strict=True)]


@lru_cache(maxsize=2)
def _counter(kind: str, payload: bytes) -> Callable[[list[str]], list[int]]:
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=payload)
        return lambda texts: [
            len(ids) for batch in batches_by_bytes(texts) for ids in model.encode(batch, num_threads=1)
        ]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(payload.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if restarts_at_spaces(json.loads(payload)):
        return _PieceCounter(encode)
    return lambda texts: [n for batch in batches_by_bytes(texts) for n in encode(batch)]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece. It is read on the driver and sent to the
    workers (a vocabulary of a few megabytes). No begin, end or other special
    tokens are added, nothing is truncated. A NULL text counts as empty: no
    bytes, no tokens. Repeated rows give repeated results.
    """
    kind = os.path.splitext(tokenizer_file)[1]
    if kind not in (".json", ".model"):
        raise ValueError(f"expected a .json or .model tokenizer file, not {tokenizer_file!r}")
    with open(tokenizer_file, "rb") as file:
        payload = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        count = _counter(kind, payload.value)
        for ids, sizes, texts in batches:
            for start in range(0, len(ids), 500):
                part = slice(start, start + 500)
                yield [ids[part], sizes[part], count(texts[part])]

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long"), text)
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_columns(rows, run, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
