import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, sf001):
    """A few hundred documents of the smallest tables and rows made up for the tests."""
    odd = [None, "", "   ", "\n\n", "one", "a b\tc", "same words " * 300, "no" * 5000, "é́ 日本 👩‍👩‍👧", "<|endoftext|> x", "same words " * 300]
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").limit(300)
    made = spark.createDataFrame([(10_000_000 + i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    return rows.union(made).cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")
