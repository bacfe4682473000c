"""Corpus operators against the tokenizer libraries, brute force and plain definitions."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from marketpanel.llm import (cutting_stock, jaccard_join, neighbours, order_minhash, packing, passage_attention, piece_codec,
                             repeated_passages, rule_ledger, secret_scan, token_counts, url_filter)


def test_piece_ids_and_decoded_text_equal_the_library(documents, texts, tokenizers):
    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in piece_codec.encode_and_decode(documents, file).collect():
        ids = model.encode(texts[row.doc_id], add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (" ".join(map(str, ids)), len(ids), model.decode(ids))


def test_token_counts_equal_the_library(documents, texts, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    for row in token_counts.count_tokens(documents, file, limit=512).collect():
        want = len(model.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (want, len(texts[row.doc_id].encode()), want > 512)


def test_packed_pieces_cover_every_token_once(documents, texts, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    rows = packing.pack_documents(documents, file).toPandas()
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*model.encode(texts[doc_id], add_special_tokens=False).ids, 1], dtype="<u4")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own["start"], own["length"])]
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    filled = rows.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 2048 and filled.sum() > 0.97 * 2048 * len(filled)


def test_patterns_meet_the_demand_exactly():
    rng = np.random.default_rng(3)
    sizes = np.unique(cutting_stock.class_of(rng.integers(1, 2049, 400)))
    demand = rng.integers(1, 500, len(sizes))
    plan = cutting_stock.solve(sizes, demand, 2048)
    assert (plan.counts @ plan.patterns == demand).all() and (plan.patterns @ sizes).max() <= 2048


def _shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(sets):
    found = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((found[i], found[j]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


@pytest.mark.parametrize("frequent", [24, 0])
def test_near_duplicates_equal_all_pairs(spark, documents, texts, monkeypatch, frequent):
    """With a threshold of 0, shared tokens are indexed in pairs, as licence lines are in a large corpus."""
    monkeypatch.setattr(jaccard_join, "FREQUENT_GROUPS", frequent)
    rng = np.random.default_rng(5)  # made-up texts: one line shared by all, and near copies of a few
    line = " ".join(f"licence{i}" for i in range(16))
    made = {20_000_000 + i: line + " " + " ".join(f"w{rng.integers(3)}" for _ in range(rng.integers(0, 9))) for i in range(60)}
    df = documents.union(spark.createDataFrame(list(made.items()), "doc_id long, text string"))
    sets = {i: _shingles(t) for i, t in (texts | made).items()}
    want = _components(sets)
    for row in jaccard_join.near_duplicates(df).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])


def test_texts_made_mostly_of_a_frequent_line_keep_their_links(spark, monkeypatch):
    """Two texts with the same frequent words may be unlike, and one of them linked to the other only through a third."""
    monkeypatch.setattr(jaccard_join, "FREQUENT_GROUPS", 1.5)
    rng = np.random.default_rng(7)
    texts = []
    for family in range(40):  # made-up licence lines, each with its own words, in random orders of ids
        line = [f"f{family}w{i}" for i in range(34)]
        # Words dropped at the start and at the end, and own words added; the last five only make the line frequent.
        cuts = [(0, 0, 8), (0, 0, 6), (0, 1, 0), (1, 0, 0), (1, 1, 0), (2, 0, 0), (0, 2, 0), (1, 2, 0), (2, 1, 0), (3, 0, 0), (0, 3, 2)] + [(0, 0, 60)] * 5
        texts += [" ".join(line[a : 34 - b] + [f"f{family}own{n}x{i}" for i in range(more)]) for n, (a, b, more) in enumerate(cuts)]
    made = dict(zip(rng.permutation(len(texts)).tolist(), texts))
    want = _components({i: _shingles(t) for i, t in made.items()})
    rows = jaccard_join.near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == want


def test_a_large_group_of_nearly_similar_texts_makes_few_pairs(spark, monkeypatch):
    """Made-up texts that share most shingles, but too few to be linked: their outlines tell them apart within the join."""
    rng, compared = np.random.default_rng(3), []
    monkeypatch.setattr(jaccard_join, "_similar", lambda pairs, *rest, real=jaccard_join._similar: compared.append(pairs.count()) or real(pairs, *rest))
    made = {}
    for i in range(120):
        words = [f"w{n}" for n in range(150)]
        for at in rng.choice(30, 3, replace=False) * 5:
            words[at] = f"own{i}x{at}"
        made[i] = " ".join(words)
    made[120] = made[0] + " end"
    rows = jaccard_join.near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components({i: _shingles(t) for i, t in made.items()})
    assert sum(compared) < 20 * len(made)


def test_passage_features_take_little_memory():
    """Executors run several workers side by side, so encoding a text must not take a hundred times its size."""
    text = "some made-up words " * 50_000
    passage_attention.passage_features([text[:1000]])
    tracemalloc.start()
    try:
        passage_attention.passage_features([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 64 * len(text)


def test_repeated_windows_equal_a_scan_in_order(documents, texts):
    seen, want = set(), {}
    for doc_id in sorted(texts):
        words = texts[doc_id].encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc_id] = [w for i, w in enumerate(words) if i not in gone], len(gone)
    rows = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: ((r.text or "").encode().split(), r.n_removed) for r in rows} == want


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_passages_shared_in_parts_equal_a_scan_in_order(spark, monkeypatch, crowded):
    """Made-up texts: shifted and edited quotes, repeats within a text, few different words, and a row without an id."""
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 5)
    draw = np.random.default_rng(4)
    source = [f"w{i}" for i in draw.integers(0, 500, 400)]
    texts = [["no"] * 21, ["no"] * 90, ["a", "b"] * 40, source[:150] + source[20:90], source]
    for _ in range(60):
        start, size = draw.integers(0, 340), draw.integers(15, 60)
        quote = source[start : start + size]
        if draw.random() < 0.5:
            quote[draw.integers(0, size) % len(quote)] = "edited"
        texts.append([f"o{i}" for i in draw.integers(0, 9, 12)] + quote + [f"o{i}" for i in draw.integers(0, 9, 30)])
    ids = [*draw.permutation(len(texts) - 1).tolist(), None]
    seen, want = set(), {}
    for doc_id, words in sorted(zip(ids, texts, strict=True), key=lambda row: (row[0] is None, row[0])):
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)
    df = spark.createDataFrame([(i, " ".join(t), "kept") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, n_words string")
    rows = repeated_passages.remove_repeated_passages(df.repartition(3), counts=("before", "removed")).collect()
    assert {r.doc_id: (r.text, r.removed) for r in rows} == want
    assert {r.n_words for r in rows} == {"kept"}


def test_secret_spans_equal_a_full_scan(spark):
    # Made-up credentials.
    texts = ["", "API_Key = 'abc123xyz' password:12345 Token:\"zz.zz/zz\"", "AKIA" + "A1" * 8 + " AKIAZZ " + "0af" * 9, "the " * 50,
             "ghp_" + "a1" * 18 + " xoxb-1234567890-ab", "ſecret: abcdefgh", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(df).collect():
        want = [(s, o, r.kind, e) for o, r in enumerate(secret_scan.RULES) for s, e in r.spans(texts[row.doc_id] or "")]
        assert [(s.start, s.kind, s.end) for s in row.spans] == [(s, k, e) for s, _, k, e in sorted(want)]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(df).collect()}
    assert clean[1] == "[secret]' password:12345 [secret]\"" and clean[3] == texts[3] and clean[6] is None


def test_rule_measurements_and_ablations(documents, texts):
    ledger = rule_ledger.record(rule_ledger.measure(documents)).cache()
    for row in ledger.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", texts[row.doc_id]))
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_symbols) == (len(words), sum(map(len, words)), len(inside), symbols)
    names = rule_ledger.POLICIES["v2"]
    for row in rule_ledger.ablations(ledger, names).collect():
        rest = [n for n in names if n != row.rule]
        assert row.n_failed == ledger.where(~rule_ledger.passes([row.rule])).count()
        assert row.n_only_this_rule == ledger.where(rule_ledger.passes(rest) & ~rule_ledger.passes([row.rule])).count()


def test_splices_and_likeness(documents, texts):
    order, rows = sorted(texts), {r.doc_id: r for r in neighbours.fingerprint_with_edit(documents).collect()}
    assert sorted(rows) == order
    import hashlib
    for doc_id, after in zip(order, order[1:] + order[:1]):
        edited = neighbours.splice(texts[doc_id], texts[after])
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    words = [f"w{i}" for i in range(400)]
    text, moved, other = " ".join(words), " ".join(words[200:] + words[:200]), " ".join(w + "x" for w in words)
    small_edit = " ".join(words[:390] + ["new"] * 10)
    sketches = order_minhash.sketch([text, small_edit, moved, other, text])
    like = lambda i: order_minhash.likeness(sketches[:1], sketches[i : i + 1])[0]
    assert like(4) == 1 > like(1) > like(2) > like(3) == 0


def test_held_out_quality(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    model = passage_attention.fit_quality(documents, labels.where("doc_id % 4 <> 0"))
    scored = passage_attention.score_quality(documents, model).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    good, bad = (scored[scored["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95


def test_url_rules_and_word_scores(spark):
    urls = ["http://A.example.net/en/1?x=/de/", "https://example.net/de/1", "ftp://x.org/fr/", "http://x.com", None, "no scheme",
            "http://cheap-pills.example.com/en/1", "http://cheappills.com/en/2", "http://notexample.com/de/1", "http://example.com/de/#a"]
    urls += [f"http://{w}.example.com/en/{i}" for i, w in enumerate(["garden", "music", "cheap-pills", "school"] * 10)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(df, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:6]] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/1", "net/"), ("x.org", "/fr/", "org/fr/"), ("x.com", "", None),
        ("", "", None), ("", "", None)]
    assert [r.verdict for r in rows[:10]] == ["allow", "block", "allow", "allow", "allow", "allow", "block", "block", "allow", "block"]


def test_empty_tables(nothing, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    results = [
        jaccard_join.near_duplicates(nothing), repeated_passages.remove_repeated_passages(nothing), packing.pack_documents(nothing, file),
        neighbours.fingerprint_with_edit(nothing), token_counts.count_tokens(nothing, file, 512), secret_scan.find_secrets(nothing),
        passage_attention.score_quality(nothing, passage_attention.fit_quality(nothing, nothing.withColumn("quality", F.lit(1)))),
        url_filter.judge_urls(nothing, ["net/"], [], "doc_id", "text"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_fingerprints_keep_rows_with_very_large_ids(spark):
    ids = [2**53 + 3 * i for i in range(300)] + [-(2**63), 2**63 - 1, 2**63 - 2]
    rows = spark.createDataFrame([(i, f"text number {i} of many words") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.edited_sha256 for r in neighbours.fingerprint_with_edit(rows).collect()}
    ordered = sorted(ids)
    texts = [f"text number {i} of many words" for i in ordered]
    assert found == {i: hashlib.sha256(neighbours.splice(a, b).encode()).hexdigest() for i, a, b in zip(ordered, texts, texts[1:] + texts[:1])}
