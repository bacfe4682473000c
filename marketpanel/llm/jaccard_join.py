"""Near duplicates by Jaccard similarity of word shingles, found through token-combination prefixes.

Tokens (hashed shingles) fall into two classes.  Those that occur in many unlike documents,
such as licence lines, are frequent and come last in the global order.  Two similar sets
must then share a rare token in a short prefix, or, where a prefix reaches into the
frequent ones, a pair of them: the prefix is one token longer for that.  So rare tokens
are indexed alone and frequent ones only in pairs, which keeps groups small without
losing any pair of similar documents.

Documents that consist mostly of frequent tokens and share no rare one overlap only in their
frequent parts.  Of those with the same frequent part, the smallest is similar to whatever
any of them is similar to, so only it is indexed by pairs and the others are compared with it.
Those still apart from it are also compared with every such smallest document that it is
similar to, for which it meets them all, linked already or not.

Groups are first linked to a few of their members.  Only documents that are still apart
after that are compared across a group, so large groups of copies cost one comparison for
each member, not one for each pair.  Every link is verified on the full sets.

Defined results: a text without words has an empty set and no links.  A text with fewer
words than a shingle has one shingle, all its words.  Equal sets are linked, whatever the
texts' spacing.  Rows that repeat an id share a component.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketpanel.llm.components import connected_components
from marketpanel.llm.slot_filter import bit_table, bit_words, contains, filled_table, slot_of
from marketpanel.llm.words import hash_runs, hash_words, mix, slices
from marketpanel.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# A token is frequent if it occurs in more than about this many unlike groups of documents.  At most
# FREQUENT_TOKENS of them, the most frequent, are sent to the tasks; the class of a token
# changes only how it is indexed, never which documents are found.
FREQUENT_GROUPS = 24
FREQUENT_TOKENS = 1 << 20

# Bits of each set's outline, which rules out most unlike pairs before their sets are fetched.
OUTLINE_BITS = 2048

# Words of 64 bits of the small outline that goes with each index entry, so that most unlike
# documents of short texts are never paired.
SKETCH = ("w0", "w1", "w2", "w3")

# Bits of the filter that spares documents without candidates; more documents only weaken it.
FILTER_BITS = 1 << 23

# Bits of the filter that keeps tokens of a single document out of the index, and the frequent tokens
# told apart for each 64 of them.
TOKEN_BITS = 1 << 25
FREQUENT_IN_WORD = 4


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, stop in slices(texts):
        words, firsts = hash_words(texts[start:stop], lower=True)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            yield np.unique(hash_runs(words[a:b], min(SHINGLE_WORDS, b - a))) if b > a else words[:0]


def missing_allowed(size: int) -> int:
    """How many tokens of a set of this size a similar set may lack."""
    return size - -(-SIMILARITY_PERCENT * size // 100)


def split_classes(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rare and the frequent tokens of a set; ``frequent`` is sorted."""
    at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
    common = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), dtype=bool)
    return tokens[~common], tokens[common]


def signatures(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of a sorted set: single rare tokens, and pairs of frequent ones if those do not suffice.

    The last array tells how many tokens come before each key's first one in the global order.
    """
    prefix = missing_allowed(len(tokens)) + 1
    rare, common = split_classes(tokens, frequent)
    shared = common[: max(prefix + 1 - len(rare), 0)] if len(rare) < prefix else common[:0]
    first, second = np.triu_indices(len(shared), 1)
    before = np.concatenate([np.arange(min(len(rare), prefix)), len(rare) + first])
    return rare[:prefix], mix(shared[first] * np.uint64(3) + mix(shared[second])), before


def frequent_part(tokens: np.ndarray, frequent: np.ndarray) -> int:
    """A hash of the frequent tokens of a set that is indexed by pairs; else 0."""
    rare, common = split_classes(tokens, frequent)
    return _key(common, 3) if len(rare) <= missing_allowed(len(tokens)) and len(common) else 0


def _key(tokens: np.ndarray, salt: int) -> int:
    return int(mix(tokens ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) if len(tokens) else 0


def _map_sets(documents: DataFrame, schema: str, build) -> DataFrame:
    """Run ``build(ids, sets)`` over slices of documents; it yields column tuples for ``schema``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in slices(texts, 1 << 22):
                yield pd.DataFrame(dict(zip(names, build(ids[start:stop], list(shingle_sets(texts[start:stop]))), strict=True)))

    return documents.mapInPandas(run, schema)


def outline(tokens: np.ndarray) -> bytes:
    """A bit for each residue that a token of the set has."""
    bits = np.zeros(OUTLINE_BITS, dtype=np.uint8)
    bits[tokens % np.uint64(OUTLINE_BITS)] = 1
    return np.packbits(bits).tobytes()


def sketch(outlines: list[bytes]) -> np.ndarray:
    """Outlines folded to one column of 64 bits for each name in ``SKETCH``."""
    bits = np.frombuffer(b"".join(outlines), dtype=np.int64).reshape(len(outlines), -1, len(SKETCH))
    return np.bitwise_or.reduce(bits, axis=1).T


def _outlines_allow(n: pd.Series, m: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sets can be similar: each bit that only one has is a token that the other lacks."""
    first, second = (np.frombuffer(b"".join(x), dtype=np.uint64).reshape(-1, OUTLINE_BITS // 64) for x in (a, b))
    shared = np.minimum(n - np.bitwise_count(first & ~second).sum(axis=1), m - np.bitwise_count(second & ~first).sum(axis=1))
    return shared * 100 >= (n + m - shared) * SIMILARITY_PERCENT


def counted_tokens(size: int) -> int:
    """How many tokens of a set of this size are counted: a third more than its prefix, and 128 at least.

    Prefixes grow by the frequent tokens they pass over, and short texts may consist of little else.
    """
    return max(missing_allowed(size) * 4 // 3 + 8, 128)


def _group_tokens(ids: np.ndarray, sets: list[np.ndarray]) -> tuple:
    """Counted tokens, each with one of 64 bits set: similar documents mostly share it, as it is drawn from their smallest hash."""
    kept = [s[: counted_tokens(len(s))] for s in sets if len(s)]
    if not kept:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    near = np.array([np.uint64(1) << (mix(s[:1])[0] >> np.uint64(58)) for s in kept], dtype=np.uint64)
    return np.concatenate(kept).view(np.int64), np.repeat(near, [len(s) for s in kept]).view(np.int64)


def count_tokens(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the tokens in the prefixes of many unlike documents, and a bit table of those counted twice or more.

    Groups are estimated by the bits they set, so one small state for each token is shuffled once.
    """
    counts = _map_sets(documents, "token long, near long", _group_tokens).groupBy("token").agg(
        F.bit_count(F.bit_or("near")).alias("groups"), F.count("*").alias("documents"))
    bits = 64 * (1 - (63 / 64) ** FREQUENT_GROUPS)  # expected of that many groups
    top = F.collect_list(F.when(F.col("groups") > bits, F.struct("groups", "documents", "token")))
    filled = bit_words(counts.where("documents > 1").withColumn("slot", F.pmod("token", F.lit(TOKEN_BITS))),
                       F.slice(F.sort_array(top, asc=False), 1, FREQUENT_IN_WORD).alias("top")).toArrow()
    frequent = pd.DataFrame(filled["top"].combine_chunks().flatten().to_pylist(), columns=["groups", "documents", "token"], dtype="int64")
    frequent = frequent.sort_values(["groups", "documents", "token"], ascending=[False, False, True])["token"].head(FREQUENT_TOKENS)
    return np.sort(frequent.to_numpy(dtype=np.int64).view(np.uint64)), filled_table(filled.select(["word", "bits"]).to_pandas(), TOKEN_BITS)


def uncounted(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Single tokens under which a set is indexed although they were not counted in it."""
    most = counted_tokens(len(tokens))
    rare = signatures(tokens, frequent)[0] if len(tokens) > most else tokens[:0]
    return rare[rare > tokens[most - 1]] if len(rare) else rare


def _maybe_in(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without most of those whose ``doc_id`` is not in ``ids``."""
    shared = ids.sparkSession.sparkContext.broadcast(bit_table(ids.select(slot_of("doc_id", FILTER_BITS).alias("slot")), FILTER_BITS))

    @F.pandas_udf("boolean")
    def wanted(slot: pd.Series) -> pd.Series:
        return pd.Series(contains(shared.value, slot.to_numpy(dtype=np.int64)))

    return documents.where(wanted(slot_of("doc_id", FILTER_BITS)))


def _similar(pairs: DataFrame, documents: DataFrame, outlines: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    allow = F.pandas_udf(_outlines_allow, "boolean")
    of = lambda c, n: outlines.select(F.col("doc_id").alias(c), F.col("n").alias(n), F.col("outline").alias(f"{c}_outline"))
    pairs = pairs.join(of("a", "n"), "a").join(of("b", "m"), "b").where(allow("n", "m", "a_outline", "b_outline")).select("a", "b").checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = _map_sets(_maybe_in(documents, ids), "doc_id long, tokens array<long>",
                     lambda ids, found: (ids, [s.view(np.int64) for s in found])).dropDuplicates(["doc_id"])
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("tokens").alias(f"{c}_tokens")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size("a_tokens").alias("n"), F.size("b_tokens").alias("m"),
                                                        F.size(F.array_intersect("a_tokens", "b_tokens")).alias("shared"))
    return both.where(F.col("shared") * 100 >= (F.col("n") + F.col("m") - F.col("shared")) * SIMILARITY_PERCENT).select("a", "b")


def _may_match(one: str, other: str, before: Column | None = None, other_before: Column | None = None) -> Column:
    """Whether two sets can be similar by their sizes and small outlines (structs of ``n`` and ``SKETCH``).

    With the numbers of tokens before a shared key, only pairs pass that can be similar if it holds
    their first shared token.  Similar sets meet in that key too, so none is lost.
    """
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")

    def alone(a: str, b: str) -> Column:
        return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseAND(F.bitwise_not(F.col(f"{b}.{w}")))) for w in SKETCH), F.lit(0))

    most = [n - alone(one, other), m - alone(other, one)]
    if before is not None:
        most += [n - before, m - other_before]
    shared = F.least(*most)
    return shared * 100 >= (n + m - shared) * SIMILARITY_PERCENT


@F.pandas_udf(StructType([StructField(f"b{i}", LongType()) for i in range(OUTLINE_BITS // 64)]))
def _outline_words(outlines: pd.Series) -> pd.DataFrame:
    """Outlines as columns of 64 bits, which a join condition can compare."""
    words = np.frombuffer(b"".join(outlines), dtype=np.int64).reshape(-1, OUTLINE_BITS // 64)
    return pd.DataFrame(words, columns=[f"b{i}" for i in range(words.shape[1])])


def _outlines_near(one: str, other: str, n: Column, m: Column) -> Column:
    """Whether two sets of ``n`` and ``m`` tokens can be similar by their ``_outline_words``: each bit that differs is a token that one lacks."""
    apart = sum((F.bit_count(F.col(f"{one}.b{i}").bitwiseXOR(F.col(f"{other}.b{i}"))) for i in range(OUTLINE_BITS // 64)), F.lit(0))
    return (n + m - apart) * (100 + SIMILARITY_PERCENT) >= (n + m) * 2 * SIMILARITY_PERCENT


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``df``.

    ``component_id`` is the smallest id reachable over links between similar documents.
    """
    ensure_checkpoint_dir(df.sparkSession)
    documents = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    common, repeated = count_tokens(documents)
    frequent = df.sparkSession.sparkContext.broadcast(common)

    def describe(ids: np.ndarray, sets: list[np.ndarray]) -> tuple:
        parts = [frequent_part(s, frequent.value) for s in sets]
        outlines = [outline(s) for s in sets]
        return ids, [len(s) for s in sets], [_key(s, 1) for s in sets], [_key(s, 2) for s in sets], parts, outlines, [uncounted(s, frequent.value).view(np.int64) for s in sets], *sketch(outlines)

    columns = "doc_id long, n long, key long, key2 long, part long, outline binary, uncounted array<long>, " + ", ".join(f"{w} long" for w in SKETCH)
    described = _map_sets(documents, columns, describe).withColumn("set", F.struct("n", *SKETCH)).drop(*SKETCH).checkpoint()
    # Equal sets: only the smallest id of each goes on.
    filled = described.where("n > 0")
    equal = filled.groupBy("key", "key2", "n").agg(F.min("doc_id").alias("first"))
    first = filled.join(equal, ["key", "key2", "n"]).select("doc_id", "first", "n", "part", "outline", "set").dropDuplicates(["doc_id", "first"]).checkpoint()
    outlines = first.where("doc_id = first").dropDuplicates(["doc_id"]).select("doc_id", "n", "outline")
    copies = first.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    # Tokens of a single document link nothing, so they stay out of the index; so do copies.
    more = described.select(F.explode("uncounted").alias("token")).select(F.pmod("token", F.lit(TOKEN_BITS)).alias("slot"))
    shared = df.sparkSession.sparkContext.broadcast(repeated | bit_table(more, TOKEN_BITS))

    parts = first.where("doc_id = first and part <> 0").dropDuplicates(["doc_id"]).select("part", "doc_id", "set")
    smallest = parts.groupBy("part").agg(F.min_by(F.struct("doc_id", "set"), F.struct("set.n", "doc_id")).alias("smallest"))
    parts = parts.join(smallest, "part").checkpoint()
    stands_for_part = parts.where("doc_id = smallest.doc_id").select("doc_id", F.lit(True).alias("stands"))

    def index(ids: np.ndarray, sets: list[np.ndarray]) -> tuple:
        keys = []
        for rare, pairs, before in (signatures(s, frequent.value) for s in sets):
            kept = contains(shared.value, rare.view(np.int64) % TOKEN_BITS)
            keys.append((rare[kept], pairs, np.concatenate([before[: len(rare)][kept], before[len(rare) :]])))
        sizes = [(len(rare), len(pairs)) for rare, pairs, _ in keys]
        return (np.concatenate([k for rare, pairs, _ in keys for k in (rare, pairs)]).view(np.int64), np.repeat(ids, [a + b for a, b in sizes]),
                np.repeat(np.tile([False, True], len(sizes)), np.ravel(sizes)), np.concatenate([before for *_, before in keys]))

    together = Window.partitionBy("signature")
    groups = (
        _map_sets(_maybe_in(documents, first.where("doc_id = first").select("doc_id")), "signature long, doc_id long, paired boolean, before int", index)
        .withColumn("least", F.min("doc_id").over(together)).withColumn("most", F.max("doc_id").over(together)).where("least <> most")
        .join(first.where("doc_id = first").select("doc_id", "set").distinct(), "doc_id").join(stands_for_part, "doc_id", "left")
        .where("not paired or stands").select("signature", "doc_id", "before", "set").distinct().checkpoint()
    )
    # Four members that have nothing in common serve as centres, so few similar documents miss them all.
    member, mixed = F.struct("doc_id", "before", "set"), F.xxhash64("doc_id")
    heads = groups.groupBy("signature").agg(
        F.count("*").alias("size"),
        F.array(F.min_by(member, "doc_id"), F.max_by(member, "doc_id"), F.min_by(member, mixed), F.max_by(member, mixed)).alias("heads"))
    stars = (
        groups.join(heads.where("size > 1").select("signature", F.explode(F.array_distinct("heads")).alias("head")), "signature")
        .where(F.col("doc_id") != F.col("head.doc_id")).where(_may_match("set", "head.set", F.col("before"), F.col("head.before"))).select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b"))
        .union(parts.where(F.col("doc_id") != F.col("smallest.doc_id")).where(_may_match("set", "smallest.set")).select("doc_id", "smallest.doc_id"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    links = _similar(stars, documents, outlines).checkpoint()
    joined = connected_components(links)

    # Documents that are not yet in the component of the smallest one of their frequent part, ``a``.
    component_of = lambda c: joined.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
    strays = (
        parts.where(F.col("doc_id") != F.col("smallest.doc_id")).select("doc_id", "set", F.col("smallest.doc_id").alias("a"))
        .join(component_of("doc_id"), "doc_id", "left").join(component_of("a"), "a", "left")
        .where(F.coalesce("doc_id_component", "doc_id") != F.coalesce("a_component", "a")).select("doc_id", "set", "a").checkpoint()
    )

    placed = groups.join(joined, groups.doc_id == joined.node, "left").select(
        "signature", "doc_id", "before", "set", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("signature").agg(F.min_by("component", F.struct("doc_id")).alias("main"), F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("low <> high").select("signature", "main")
    words = outlines.select("doc_id", _outline_words("outline").alias("bits"))
    placed = placed.join(split, "signature").join(words, "doc_id").checkpoint()
    # A member outside the head's component meets all others that are apart from it, each pair once.
    # Members of a large group are often nearly similar, so the join itself compares their outlines.
    other = placed.select("signature", F.col("doc_id").alias("b"), F.col("set").alias("other"), F.col("before").alias("other_before"), F.col("component").alias("apart"), F.col("bits").alias("other_bits"))
    across = (
        placed.where("component <> main").join(other, "signature")
        .where((F.col("component") != F.col("apart")) & ((F.col("apart") == F.col("main")) | (F.col("doc_id") > F.col("b"))))
        .where(_may_match("set", "other", F.col("before"), F.col("other_before")) & _outlines_near("bits", "other_bits", F.col("set.n"), F.col("other.n")))
        .select("doc_id", "b")
    )
    # The smallest document of a part with others apart from it meets those of all parts, also within its component.
    others = groups.select("signature", F.col("doc_id").alias("b"), F.col("set").alias("other"), F.col("before").alias("other_before"))
    around = (
        groups.join(strays.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi").join(others, "signature").where("doc_id <> b")
        .where(_may_match("set", "other", F.col("before"), F.col("other_before"))).select("doc_id", "b").distinct()
        .join(stands_for_part.select(F.col("doc_id").alias("b")), "b", "left_semi").select("doc_id", "b")
    )
    met = across.union(around).select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct().join(
        stars, ["a", "b"], "left_anti").checkpoint()
    links = links.union(_similar(met, documents, outlines)).checkpoint()
    # What is similar to the smallest document of a frequent part may be similar to others with that part.
    both_ways = links.union(links.select("b", "a"))
    stands = parts.where(F.col("doc_id") == F.col("smallest.doc_id")).select(F.col("doc_id").alias("b"), F.col("set").alias("other"))
    near = strays.join(both_ways, "a").join(stands, "b").where(_may_match("set", "other")).select(
        F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct().join(links, ["a", "b"], "left_anti").checkpoint()
    links = links.union(_similar(near, documents, outlines)).union(copies)
    found = connected_components(links)
    return described.join(found, described.doc_id == found.node, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
