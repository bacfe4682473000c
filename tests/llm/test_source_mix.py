"""The mix of sources against a plain sharing-out and a walk through the documents in order of their hashes."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketpanel.llm import queries, source_mix


def plain_targets(sizes, weights, most=3):
    """Shares by weight; what is above a source's limit is shared out again among the others."""
    total, fixed = sum(sizes.values()), {}
    while True:
        open_ = {s: weights[s] for s in sizes if s not in fixed}
        left = total - sum(fixed.values())
        shares = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = {s: float(most * sizes[s]) for s in shares if shares[s] >= most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


def check(rows, sized):
    source = {(r.doc_id, r.size): r.source for r in sized}
    hashes = {(r.doc_id, r.size): r.hash for r in sized}
    own = defaultdict(list)
    for row in rows:
        own[source[row.doc_id, row.size]].append(row)
    sizes = {s: sum(r.size for r in own[s]) for s in own}
    ranked = sorted(own, key=lambda s: (s is None, (s or "").encode()))
    targets = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(ranked)})
    for s, docs in own.items():
        assert {(r.source_size, round(r.target, 6)) for r in docs} == {(sizes[s], round(targets[s], 6))}
        rounds = int(targets[s] // sizes[s]) if sizes[s] else 0
        taken, extra = rounds * sizes[s], []
        for r in sorted(docs, key=lambda r: hashes[r.doc_id, r.size]):
            if abs(taken + r.size - targets[s]) > abs(taken - targets[s]):
                break
            taken += r.size
            extra.append(r.doc_id)
        assert sum(r.taken for r in docs) == taken
        assert all(r.taken == r.size * (rounds + (r.doc_id in extra)) for r in docs if r.size)


@pytest.mark.parametrize("bits", [2, 10])
def test_each_source_takes_what_a_walk_by_hash_takes(spark, documents, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(source_mix, "BUCKET_BITS", bits)
    name = F.when(F.col("doc_id") % 11 == 3, None).when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 50 == 1, "tiny")
    name = name.when(F.col("doc_id") % 7 == 1, "é").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 5))
    silent = spark.createDataFrame([(30_000_000, None, "silent"), (30_000_001, " ", "silent")], "doc_id long, text string, source string")
    docs = documents.withColumn("source", name).union(silent).withColumn("hash", F.lit("clash")).withColumn("size", F.lit("clash"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.mix_document_sources(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and r.taken <= 3 * r.size for r in rows)
    check(rows, source_mix.measure(docs).collect())
    again = queries.mix_document_sources(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_sources_without_weight_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d", "y"), (None, "e f", "x")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 2.0), ("absent", 5.0)], "source string, weight double")
    rows = {r.doc_id: (r.target, r.taken) for r in source_mix.mix_sources(source_mix.measure(docs), weights).collect()}
    assert rows[2] == (0.0, 0) and rows[1][0] == 6.0 and rows[1][1] + rows[None][1] in (5, 7, 8)
    assert source_mix.mix_sources(source_mix.measure(docs.limit(0)), weights).collect() == []
