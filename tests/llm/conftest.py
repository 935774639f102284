import os

import pytest

from touchline.llm.tokens import tokenizer_path


@pytest.fixture(scope="session", autouse=True)
def library_on_worker_path():
    """Python workers import the library from where the tests do."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(library_on_worker_path, spark):
    """Made-up documents with nulls, repeated rows and ids, odd spacing and a clashing column."""
    long_text = " ".join(f"word{i % 977} tail{i % 613}" for i in range(20_000))
    rows = [(1, "the cat sat on the mat"), (1, "the cat sat on the mat"), (2, None), (3, ""), (None, "no id here"),
            (4, "  two  spaces\n\n and more \n"), (5, long_text), (6, "ÀÉ ß it's <|endoftext|> 12"), (6, "other text")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
