"""Each corpus operator against a direct computation over small hand-made rows.

The texts, pages and insults are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketroad.llm import (
    components,
    decontamination,
    line_quality,
    mixing,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    warc,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(WORDS)[:5] for _ in range(2)) for _ in range(n))


SHARED = prose(1, 60)
TEXTS = {
    1: prose(2, 80) + SHARED + prose(3, 40),
    2: SHARED + "\n" + prose(4, 90),
    3: prose(5, 120),
    4: prose(5, 120),  # a whole copy
    5: prose(5, 119) + " other",  # a near copy
    6: "ab" * 400,  # repeats itself
    7: None,
    8: "",
    9: "  \n\t ",
    10: "Short.",
    11: "Ünï cödé 漢字 " * 50,
    12: prose(6, 30_000),
    13: "x" * 5000,  # one long word
    14: "two  spaces \n and a line break <|endoftext|> it's",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with columns whose names the operators also use."""
    rows = [(k, v, "en" if k % 2 else None, f"s{k % 3}", "kept", k) for k, v in TEXTS.items()]
    names = "doc_id long, text string, lang string, source string, score string, n_words int"
    return spark.createDataFrame(rows, names).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(df):
    return {row[0]: row for row in df.collect()}


def test_token_counts_equal_the_librarys(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = tokenizers.Tokenizer.from_file(os.path.join(folder, name))
        found = by_id(token_counts.count_tokens(docs, os.path.join(folder, name)))
        for k, text in TEXTS.items():
            text = text or ""
            assert tuple(found[k]) == (k, len(text.encode()), len(own.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0


def test_cuts_are_made_only_where_a_tokenizer_starts_afresh():
    assert token_counts.split_safely("a b  c \nd e") == ["a", "b  c \nd", "e"]
    assert [len(b) for b in token_counts.batches_by_bytes(["aaaa"] * 5, 8)] == [2, 2, 1]


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 1])
def test_repeated_windows_equal_a_direct_count(docs, none, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    width = suffix_dedup.WINDOW
    raw = {k: (v or "").encode() for k, v in TEXTS.items() if k != 12}
    seen = Counter(t[i : i + width] for t in raw.values() for i in range(len(t) - width + 1))
    small = docs.where("doc_id != 12")
    spans = by_id(suffix_dedup.repeated_spans(small))
    figures = by_id(suffix_dedup.removal_digest(small))
    assert set(figures) == set(raw)
    for k, text in raw.items():
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if seen[text[i : i + width]] > 1:
                covered[i : i + width] = True
        kept = bytes(b for b, c in zip(text, covered, strict=False) if not c)
        assert bytes(spans[k].kept) == kept
        starts = int((np.diff(np.append(False, covered).astype(int)) == 1).sum())
        expected = (k, len(text), len(text) - len(kept), starts, hashlib.sha256(kept).hexdigest())
        assert tuple(figures[k]) == expected
    assert figures[4].n_removed == figures[4].n_bytes and figures[2].n_spans == 1
    assert suffix_dedup.removal_digest(none).count() == 0


def test_suffixes_are_grouped_before_they_are_compared():
    text = np.frombuffer(b"abcdefghijkl" * 40, np.uint8)
    starts = np.array([0, 12, 24, 5])
    found = suffix_dedup.repeated_suffixes(text, starts, np.array([1, 1, 2, 1]))
    assert found.tolist() == [True, True, False, False]


def test_near_copies_equal_all_pairs_of_fingerprints(docs, none):
    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = {k: slow(v) for k, v in TEXTS.items()}
    root = {k: k for k in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            root[a] = min(root[b] for b in TEXTS if (expected[a] ^ expected[b]).bit_count() <= 4)
    found = by_id(simhash.near_duplicates(docs))
    assert {k: (r.fingerprint % (1 << 64), r.component_id) for k, r in found.items()} == {
        k: (expected[k], root[k]) for k in TEXTS
    }
    assert found[4].component_id == 3 and found[9].component_id == 7
    kept = simhash.one_of_each(docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") != 10, F.col("doc_id"))))
    assert kept.count() == len(set(root.values())) and kept.columns == docs.columns
    assert kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(none).count() == 0


def test_a_tree_finds_the_components_of_a_shard():
    rng = np.random.default_rng(3)
    near = np.uint64(99) ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 60, (400, 4)).astype(np.uint64), axis=1)
    values = np.unique(np.concatenate([near, rng.integers(0, 1 << 62, 200, dtype=np.uint64)]))
    linked = np.bitwise_count(values[:, None] ^ values) <= 4
    root = np.arange(len(values))
    while (new := np.where(linked, root, len(values)).min(1)).tolist() != root.tolist():
        root = new
    found = simhash.tree_components(values)
    assert len(set(zip(found.tolist(), root.tolist(), strict=True))) == len(set(root.tolist())) == len(set(found.tolist()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 120), 100)}


def test_benchmark_windows_equal_a_direct_search(spark, docs, none):
    words = SHARED.split()
    items = [
        (1, " ".join(words[5:30])), (1, " ".join(words[5:30])), (20, "SHORT!"), (3, prose(77, 20)),
        (4, None), (None, SHARED), (5, "..."), (6, "漢字 Ünï"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(len(own) - min(10, len(own)) + 1):
            if own and item is not None:
                windows[tuple(own[i : i + 10])].add(str(item))
    for limit in (1 << 20, 50):  # in one pass and in several
        found = by_id(decontamination.find_benchmark(docs, benchmark, pass_bytes=limit))
        for k, text in TEXTS.items():
            own, hit, owners = split(text), set(), set()
            for length in {len(w) for w in windows}:
                for i in range(len(own) - length + 1):
                    if names := windows.get(tuple(own[i : i + length])):
                        hit |= set(range(i, i + length))
                        owners |= names
            assert (found[k].n_words, found[k]["items"]) == (len(own), sorted(owners))
            assert {i for s in found[k].hits for i in range(s.first, s.after)} == hit
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(TEXTS) - {1, 2, 10, 11}
    assert decontamination.find_benchmark(docs, benchmark.limit(0)).where(F.size("hits") > 0).count() == 0
    assert decontamination.find_benchmark(none, benchmark).count() == 0


def test_quality_measures_and_shared_lines(spark, docs, none):
    found = by_id(line_quality.judge_documents(docs))
    for k, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert (row.base_failed, row.kept) == (failed, not failed)
    menu = "\n".join(f"menu {prose(i, 30)}" for i in range(5))
    pages = [(i, f"{menu}\n{prose(i, 5)}", "a") for i in range(60)] + [(99, f"{menu}\n{prose(99, 300)}", "a"), (100, menu, "b")]
    pages += [(200 + i, prose(500, 90), "a") for i in range(70)]  # copies of one text aren't a template
    judged = by_id(line_quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert {k for k, r in judged.items() if not r.kept} == set(range(60))
    assert judged[99].n_shared_words == len(menu.split())
    assert judged[99].clean_text == prose(99, 300) and judged[100].clean_text == menu
    assert line_quality.judge_documents(none).count() == 0


def test_shared_lines_are_found_on_hosts_of_any_size(spark):
    menu, notice = "home news contact", "all rights reserved"
    pages = [(i, f"{menu}\n{prose(i, 60)}", "small") for i in range(20)]
    pages += [(100 + i, f"{notice}\n{prose(100 + i, 60)}" if i < 9 else prose(100 + i, 60), "large") for i in range(1000)]
    frame = spark.createDataFrame(pages, "doc_id long, text string, source string")
    for limit, found in ((1000, {menu: 20}), (8, {menu: 20, notice: 9})):
        judged = line_quality.judge_documents(frame, shared_line_docs=limit).where("n_shared_words > 0").collect()
        texts = {k: text for k, text, _ in pages}
        assert Counter(texts[r.doc_id].removesuffix("\n" + r.clean_text) for r in judged) == found


def test_toxicity_ranks_held_out_texts(spark, docs, none):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        words, toxic = prose(i + 1000, 40).split(), int(i % 4 == 0)
        for _ in range(3 * toxic):  # an invented insult with changing endings
            words[rng.randrange(40)] = "zorg" + rng.choice(("en", "ish", "o", "ata"))
        rows.append((i, " ".join(words), toxic))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(corpus, corpus.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = corpus.where("doc_id % 5 = 0").select("doc_id", "toxic").join(model.score(corpus), "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in scored)
    assert len(scored) == 300 and right >= 290 and all(0 <= r.score <= 1 for r in scored)
    assert by_id(model.score(docs)).keys() == TEXTS.keys()
    assert model.accepted(docs).columns == docs.columns and model.score(none).count() == 0
    flat = toxicity.fit_toxicity(corpus, corpus.where("toxic = 0").select("doc_id", "toxic"))
    assert flat.trees is None and {r.predicted for r in flat.score(docs).collect()} == {0}


def test_disguised_insults_count():
    plain, hidden = (toxicity.text_features(t, {"idio": 1.0}) for t in ("you idiot", "you id1ot"))
    assert plain[0] == hidden[0] == 1 and hidden[toxicity.FEATURES.index("disguised")] > 0
    assert plain[toxicity.FEATURES.index("insults_near_you")] > 0


def test_archives_give_back_every_page(spark, scratch):
    big = "<p>" + "é漢x" * 60_000
    pages = [(1, "u1", big), (2, None, big), (3, "u 3", "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", "\r\n\r\n0\r\n\r\n" * 300)]
    path = os.path.join(scratch, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame.unionByName(frame.where("page_id = 3")), path)
    rows = warc.read_archives(spark, path).collect()
    found = {int(r.record_id.split(":")[-1]): r for r in rows}
    assert len(rows) == 7 and found.keys() == {1, 2, 3, 4, 5, 6}
    assert (found[1].record_type, found[1].refers_to, found[1].payload) == ("revisit", "urn:page:2", None)
    for k, _, html in pages[1:]:
        assert found[k].record_type == "response" and found[k].payload.decode() == (html or "")
    empty = os.path.join(scratch, "none")
    warc.write_archives(frame.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_chunked_bodies_that_end_early_raise():
    body = warc.chunked(b"hello world", 4)
    assert warc.unchunked(body) == b"hello world"
    with pytest.raises(ValueError):
        warc.unchunked(body[:8])


def test_raking_meets_every_target(spark):
    cells = np.random.default_rng(2).uniform(1, 9, (3, 4, 2))
    targets = [np.array([0.2, 0.3, 0.5]), np.full(4, 0.25), np.array([0.9, 0.1])]
    dims = ["a", "b", "c"]
    sums = spark.createDataFrame(
        [(*map(str, at), float(t)) for at, t in np.ndenumerate(cells)], "a string, b string, c string, tokens double"
    )
    shares = {d: {str(i): float(v) for i, v in enumerate(target)} for d, target in zip(dims, targets, strict=True)}
    for part in (0.1, 0.6):
        rates = np.zeros(cells.shape)
        for *at, rate in mixing.drawing_rates(sums, dims, shares, 1.0, part, rounds=500, tolerance=1e-9).collect():
            rates[tuple(map(int, at))] = rate
        drawn = rates * cells
        assert rates.max() <= 1 and np.isclose(drawn.sum(), part * cells.sum())
        if part == 0.1:  # no value is wanted more than it has
            for axis, target in enumerate(targets):
                assert np.allclose(drawn.sum(tuple(i for i in range(3) if i != axis)) / drawn.sum(), target)


def test_every_value_has_a_target_of_its_own(spark):
    sums = spark.range(600).selectExpr("'h' || id % 300 as source", "if(id < 300, 'en', 'es') as lang", "double(10 + id % 300) as tokens")
    dims = ["source", "lang"]
    found = [
        by_id(mixing.drawing_rates(sums, dims, targets, 0.0, 0.02, **where).groupBy("source").agg(F.sum("probability").alias("p")))
        for targets in ({}, {"source": {f"h{i}": 1 / 300 for i in range(300)}})
        for where in ({}, {"local_rows": 0})
    ]
    share = 0.02 * 2 * sum(range(10, 310)) / 300
    for rates in found:
        assert np.allclose([r.p * (10 + int(k[1:])) for k, r in rates.items()], share)


def test_default_targets_are_reachable_and_met(spark):
    rows = spark.range(2000).selectExpr(
        "id as doc_id", "if(id % 7 = 0, 'law ', 'word ') || repeat('word ', 9) as text",
        "'s' || int(sqrt(id % 20)) as source", "if(id % 10 = 0, 'es', 'en') as lang",
    )
    found = mixing.mixing_probabilities(rows)
    for dim in ("source", "lang", "topic"):
        sums = found.groupBy(dim).agg(F.sum("n_tokens"), F.sum(F.col("n_tokens") * F.col("probability"))).collect()
        own, drawn = np.array([r[1:] for r in sums], float).T
        scales = np.linspace(0, 2 * (own / own**0.7).max(), 200_001)
        wanted = next(w for k in scales if (w := np.minimum(own, k * own**0.7)).sum() >= 0.8 * own.sum())
        assert np.allclose(drawn, wanted, rtol=0.01)


def test_mixing_draws_the_target_shares(spark, docs, none):
    rows = spark.range(20_000).selectExpr(
        "id as doc_id", "repeat('word ', 10) as text", "if(id % 10 < 9, 'big', 'small') as source", "if(id % 2 = 0, 'en', null) as lang"
    )
    found = mixing.mixing_probabilities(rows, {"source": {"big": 0.5, "small": 0.5}}, part=0.15).where("sampled")
    tokens = {r.source: r.t for r in found.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}
    assert abs(tokens["big"] / tokens["small"] - 1) < 0.1 and abs(sum(tokens.values()) / 200_000 - 0.15) < 0.01
    assert mixing.mixing_probabilities(docs).count() == len(TEXTS)
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixing_probabilities(none).count() == 0


def test_topics_go_to_the_most_frequent_words(spark):
    texts = [("The license and the court; price",), ("buy code software",), ("nothing",), (None,)]
    found = spark.createDataFrame(texts, "text string").select(mixing.topic_of(F.col("text"))).collect()
    assert [r[0] for r in found] == ["law", "technology", "general", "general"]


def test_shards_are_even_stable_and_gapless(spark, docs, none):
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    for shards in (1, 16, 60):
        dealt = sharding.assign_shards(ids, shards, grown="more").cache()
        assert dealt.where((F.col("more") != F.col("shard")) & (F.col("more") != shards)).count() == 0
        sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
        assert len(sizes) == shards and max(sizes) < 1.25 * 40_000 / shards
    placed = sharding.slots_in_shards(sharding.assign_shards(docs.unionByName(docs), 3), "doc_id", blocks=4)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and placed.count() == 2 * len(TEXTS)
    assert sharding.assign_shards(none, 4).count() == 0
