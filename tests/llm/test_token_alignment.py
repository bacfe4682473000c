"""Token groups and links against both libraries run on whole texts."""

import os
from bisect import bisect_right as bisect
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from marketpanel.llm import queries, token_alignment


def plain_alignment(texts, folder):
    """Groups and links of each text, with both tokenizers run over the whole text."""
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()
    assert decoders.ByteLevel().decode(["Ġ", "é"[:1]]) == " �"  # the alphabet's reading of a space and a lone byte
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
        b_pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, b_pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            yield [], [], [], []
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        a_at, b_at = dict(zip(a_ends, a)), dict(zip(b_ends, b))
        links = [(a_at[end], b_at[end]) for end in a_ends if end in b_at]
        groups, start = [], 0
        for end in sorted(a_at.keys() & b_at.keys()):
            own = [map(str, ids[bisect(ends, start) : bisect(ends, end)]) for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(map(",".join, own)))
            start = end
        yield a, b, groups, links


# Texts made up to hold every kind of gap and character that the tokenizers treat apart.
ODD = ["a  b", " lead", "trail ", "\n\nx\n y\t z \n", "tab\t\tb", "x\x1cy !\x1c", "no\xa0break \u3000wide \u2009thin\u2003 em", "a▁b", "▁", "<|endoftext|> <s></s>", "don't we'll",
       "\x00", "  x", "日本語 テキスト。", "👩‍👩‍👧 é́", "....\n\n\n....", "x" * 5000, "  ", "\r\nwin\r\n", "});\r\n\r x\r  y\r", "\x85next", "<0x41> 1 234,5"]


@pytest.fixture(scope="module")
def everything(documents, texts, spark):
    made = spark.createDataFrame([(20_000_000 + i, text) for i, text in enumerate(ODD)], "doc_id long, text string")
    return documents.union(made), texts | {20_000_000 + i: text for i, text in enumerate(ODD)}


def test_every_column_equals_the_libraries(spark, everything, tokenizers, tmp_path):
    rows, texts = everything
    rows.selectExpr("*", "'clash' as links", "'clash' as groups").write.parquet(f"{tmp_path}/documents.parquet")
    plain = dict(zip(texts, plain_alignment(texts.values(), tokenizers)))
    counts = Counter(link for *_, links in plain.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    found = queries.align_tokenizers(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for row in found:
        a, b, groups, links = plain[row.doc_id]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want = (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        assert tuple(row)[1:] == want, texts[row.doc_id][:80]


def test_an_empty_table_gives_an_empty_result(spark, nothing, tmp_path):
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.align_tokenizers(spark, str(tmp_path)).collect() == []
