"""Packed sequences against the tokenizer's own ids. The texts are made up for these tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from marketroad.llm import packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(4)
    words = ["plain", "café", "two  spaces", "tab\there", "\n", " ", "漢字", "no break", "it's", "<|endoftext|>", "x" * 80, "“quoted”"]
    made = [" ".join(rng.choices(words, k=rng.choice((3, 40, 300)))) for _ in range(150)]
    return [None, "", " ", "long " * 9000, *made, *made[:20]]


def pack(spark, rows, file, parts=2, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string, length string, window int").repartition(parts)
    return packing.pack_documents(df, file, **options).collect()


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark, tokenizer_file):
    rows = [(i if i else None, text, "kept", 1) for i, text in enumerate(texts())]
    pieces = pack(spark, rows, tokenizer_file)
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted(by_doc[doc], key=lambda p: p.start)
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert len({(p.window, p.step) for p in own}) == 1
        short += sum(p.length for p in own) < own[0].window
    assert short <= 2  # one for each task
    assert {p.window for p in pieces} == set(packing.WINDOWS)


def test_steps_hold_equal_numbers_of_tokens(spark, tokenizer_file):
    rows = [(i, text, "", 0) for i, text in enumerate(texts())]
    steps = defaultdict(int)
    for p in pack(spark, rows, tokenizer_file, step_tokens=4096):
        steps[p.window, p.step] += p.length
    for window in packing.WINDOWS:
        sizes = sorted(size for (w, _), size in steps.items() if w == window)
        # Only the last step of a length, and those with a task's unfilled sequence, are smaller.
        assert sum(size != 4096 for size in sizes) <= (3 if window == packing.WINDOWS[0] else 1)


def test_repeated_ids_and_empty_tables(spark, tokenizer_file):
    twice = pack(spark, [(7, "one text", "", 0), (7, "one text", "", 0), (None, None, "", 0)], tokenizer_file, parts=1)
    assert sorted((p.doc_id or 0, p.start, p.length) for p in twice) == [(0, 0, 1), (7, 0, 3), (7, 0, 3)]
    assert pack(spark, [], tokenizer_file) == []


def test_few_documents_are_cut(spark, tokenizer_file):
    rng = random.Random(9)
    rows = [(i, "word " * rng.randint(1, 1500), "", 0) for i in range(400)]
    pieces = pack(spark, rows, tokenizer_file, parts=1)
    assert len(pieces) < 1.6 * len(rows)
