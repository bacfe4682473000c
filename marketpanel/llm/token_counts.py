"""Token counts per document, from counts per distinct pre-token.

Every task splits its documents into pre-tokens, counts how often each occurs in each
document, finds the number of pieces once per distinct pre-token and adds up frequency
times pieces.  No list of ids exists for any document, and nothing is shuffled.

Defined results: a NULL or empty text has 0 bytes and 0 tokens.  Repeated rows each get
their own row.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.bytelevel import load_encoder
from marketpanel.llm.words import slices


def count_tokens(df: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; ``over_limit`` marks more than ``limit`` tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer.value)
        for batch in batches:
            texts = batch["text"].tolist()
            counts = [n for start, stop in slices(texts) for n in encoder.count_batch(texts[start:stop])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = df.select(F.col(id_col).alias("doc_id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInPandas(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
