"""Runnable corpus jobs: each takes ``(spark, data_dir)``, reads whole tables and returns a digest per row.

The operators return texts, spans and ids; these jobs reduce them to counts and hashes
that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import jaccard_join, neighbours, packing, passage_attention, piece_codec, repeated_passages, rule_ledger, secret_scan, source_mix, token_alignment, token_counts, url_filter

BLOCKED_SITES = ("net/", "example.com/de/")
ALLOWED_SITES = ("example.net/en/", "org/fr/")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by its url: site rules first, then the words in host and path."""
    title = F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1)
    return url_filter.judge_urls(read(spark, data_dir, "pages"), BLOCKED_SITES, ALLOWED_SITES, text=title)


def record_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document with the verdict of the current policy."""
    ledger = rule_ledger.record(rule_ledger.measure(read(spark, data_dir, "documents")))
    base = ~rule_ledger.passes(rule_ledger.POLICIES["v1"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        rule_ledger.passes(rule_ledger.POLICIES["v2"]).alias("kept"), "failures",
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = piece_codec.encode_and_decode(read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds and all spans."""
    base = ("assign", "access", "hex")
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    own = F.filter("spans", lambda s: s.kind.isin(*base))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(_span_list(own), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of its splice with the next one."""
    return neighbours.fingerprint_with_edit(read(spark, data_dir, "documents"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from fitting."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = passage_attention.fit_quality(documents, labels.where(~held_out))
    scored = passage_attention.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, cut and packed into sequences of 2048 with little padding."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    return jaccard_join.near_duplicates(read(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and a digest of the words that stay."""
    cleaned = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3, 1, 2, ... over the sorted sources takes from each document."""
    sized = source_mix.measure(read(spark, data_dir, "documents"))
    ranked = sized.select("source").distinct().orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex()
    weights = spark.createDataFrame(ranked.map(lambda row: (row[0].source, row[1] % 3 + 1)), "source string, weight long")
    return source_mix.mix_sources(sized, weights)


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where two tokenizers cut every document at the same place, and how usual the tokens that meet there are."""
    aligned = token_alignment.align(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = token_alignment.rate_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
