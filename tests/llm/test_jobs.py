"""The corpus jobs and the pipeline's stages over a small folder of tables, column by column.

All texts, pages, labels and benchmark items are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from marketroad.llm import jobs, mixing, simhash, toxicity

NOUNS = "river bridge market garden winter engine letter window forest harbour kitchen planet teacher violin copper".split()
VERBS = "crosses follows opens carries repairs paints sells measures forgets answers".split()
BENCHMARK = [
    ("b1", "Which of the seven old lighthouses on the northern coast was built first and why was it moved inland later"),
    ("b2", "name two rare metals"), ("b3", None), ("b2", "Which of the seven old lighthouses on the northern coast was"),
]


def prose(seed, sentences):
    rng = random.Random(seed)
    return " ".join(f"The {rng.choice(NOUNS)} {rng.choice(VERBS)} the {rng.choice(NOUNS)} {rng.randint(1, 9999)} times." for _ in range(sentences))


def documents():
    """doc_id: text, with copies, shared passages, benchmark passages and odd texts."""
    shared = prose("shared", 8)
    made = {i: prose(i, 12) for i in range(60)}
    made |= {60: made[3], 61: made[3] + " End", 62: prose(62, 9) + shared, 63: shared + prose(63, 9), 64: None, 65: "", 66: " \n\t "}
    made |= {70: f"{prose(70, 9)} {BENCHMARK[0][1].upper()}? {prose(71, 4)}", 71: prose(72, 9) + " Name two RARE metals, please."}
    return made | {72: "one line\none line\n\n# $ % again and again and again and again " * 9, 73: "é漢 " * 90, 74: "short text"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The folder, and the rows of each table."""
    root, docs = str(tmp_path_factory.mktemp("tables")), documents()
    same = "<main><p>" + prose("page", 40) + "</p></main>"
    pages = {1: same, 2: same, 3: "<p>short</p>", 4: "<p>short</p>", 5: None, 6: "<nav>Menu</nav><article><p>Caf&eacute;  au\nlait</p></article>", 9: same}
    rows = {
        "documents": ([(k, text, "en", f"s{k % 3}", len(text or "")) for k, text in docs.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(k % 5 == 0)) for k in range(60)], "doc_id long, quality int, toxic int"),
        "pages": ([(k, f"u{k}", html) for k, html in pages.items()], "page_id long, url string, html string"),
        "benchmark": (BENCHMARK, "item_id string, text string"),
    }
    for name, (own, schema) in rows.items():
        spark.createDataFrame(own, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root, docs, pages


def found(job, spark, tables, *columns):
    rows = job(spark, tables[0]).select(*columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def test_token_counts(spark, tables):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = {k: len(library.encode(text or "", add_special_tokens=False).ids) for k, text in tables[1].items()}
    expected = {k: (len((text or "").encode()), tokens[k], tokens[k] > 512) for k, text in tables[1].items()}
    assert found(jobs.document_token_counts, spark, tables, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_toxicity(spark, tables):
    rows = found(jobs.document_toxicity, spark, tables, "doc_id", "held_out", "score", "predicted")
    assert rows.keys() == tables[1].keys()
    for k, (held_out, score, predicted) in rows.items():
        assert held_out == (zlib.crc32(str(k).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_repeated_passages(spark, tables):
    raw = {k: (text or "").encode() for k, text in tables[1].items()}
    seen = Counter(text[i : i + 200] for text in raw.values() for i in range(len(text) - 199))
    expected = {}
    for k, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, away in zip(text, gone) if not away)
        expected[k] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert found(jobs.repeated_passages, spark, tables, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert expected[60][1] == expected[60][0] and expected[62][1] > 200


def test_page_archives(spark, tables):
    expected = {}
    for k, html in tables[2].items():
        payload = (html or "").encode()
        owner = max(other for other, own in tables[2].items() if own == html) if len(payload) >= 1000 else k
        expected[k] = (len(payload), hashlib.sha1(payload).hexdigest(), "response" if owner == k else "revisit", None if owner == k else owner)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found(jobs.page_archive_round_trip, spark, tables, *columns) == expected


def test_benchmark_overlap(spark, tables):
    def words(text):
        lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = [(item, own[i : i + 10]) for item, text in BENCHMARK for own in [words(text)] if own for i in range(max(1, len(own) - 9))]
    expected = {}
    for k, text in tables[1].items():
        own, hit, items = words(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    items.add(item)
        expected[k] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found(jobs.benchmark_overlap, spark, tables, *columns) == expected
    assert [k for k, row in expected.items() if row[-1]] == [70, 71]


def test_document_quality(spark, tables):
    expected = {}
    for k, text in tables[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[k] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found(jobs.document_quality, spark, tables, *columns) == expected
    kept = found(jobs.document_quality, spark, tables, "doc_id", "kept")
    assert all(kept[k] == (not row[-1],) for k, row in expected.items())  # no line is common enough to go


def test_near_duplicates(spark, tables):
    prints = {}
    for k, text in tables[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[k] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    expected = {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert found(jobs.document_near_duplicates, spark, tables, "doc_id", "fingerprint", "component_id") == expected
    assert group[60] == 3 and group[65] == 64


def test_document_shards(spark, tables):
    rows = found(jobs.document_shards, spark, tables, "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = {}
    for k, text in tables[1].items():
        size, checksum, law, shard, slot, grown = rows[k]
        raw = (text or "").encode()
        assert (size, checksum, law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert grown in (shard, jobs.SHARDS)
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and max(slots) < jobs.SHARDS


def test_mixed_documents(spark, tables):
    rows = found(jobs.mixed_documents, spark, tables, "doc_id", "source", "lang", "n_tokens", "probability", "sampled")
    for k, text in tables[1].items():
        source, lang, tokens, probability, _ = rows[k]
        assert (source, lang, tokens) == (f"s{k % 3}", "en", len((text or "").split()))
        assert 0 < probability <= 1
    assert 0 < sum(row[-1] for row in rows.values()) < len(rows)


def test_pipeline_stages_drop_what_they_should(spark, tables):
    """Each stage gets all documents, keeps all their columns and drops only the planted ones."""
    root, docs, _ = tables
    frame = spark.read.parquet(f"{root}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, frame, root) for name in ("near copies", "benchmark", "mixing", "sharding")}
    assert all(df.columns[: len(frame.columns)] == frame.columns for df in kept.values())
    ids = {name: Counter(row.doc_id for row in df.collect()) for name, df in kept.items()}
    gone = {name: docs.keys() - own.keys() for name, own in ids.items()}
    copies = ({3, 60, 61}, {64, 65, 66})
    assert all(len(group - gone["near copies"]) == 1 for group in copies) and gone["near copies"] <= set.union(*copies)
    assert gone["benchmark"] == {70, 71}
    assert 0 < len(gone["mixing"]) < len(docs) / 2
    assert not gone["sharding"] and set(ids["sharding"].values()) == {1}


def test_toxicity_stage(spark, tmp_path):
    insults = "you stupid worthless idiot shut up you pathetic moron"
    docs = [(i, f"{prose(i, 5)} {insults if i % 4 == 0 else ''} {prose(-i, 3)}") for i in range(600)]
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)["toxicity"]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id for r in stage(spark, frame, str(tmp_path)).collect()} == {i for i, _ in docs if i % 4}
    # Labels of one class only, or none at all, leave the known insults to judge by.
    for label in ("toxic = 0", "toxic = 2"):
        model = toxicity.fit_toxicity(frame, spark.read.parquet(f"{tmp_path}/labels.parquet").where(label))
        assert {r.doc_id for r in model.accepted(frame).collect()} == {i for i, _ in docs if i % 4}


def test_columns_named_like_the_operators_own_are_kept(spark):
    rows = [(i, prose(i % 6, 9), f"kept {i}", i, "x") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _key string, __KEY int, component_id string").withColumns(
        {"source": F.lit("s"), "lang": F.lit("en")}
    )
    chosen = simhash.one_of_each(frame)
    assert chosen.columns == frame.columns and chosen.count() == 6
    assert {(r.doc_id, r._key) for r in mixing.mixed(frame, part=1.0).collect()} == {(i, f"kept {i}") for i in range(12)}
