import os

import pytest


@pytest.fixture(scope="session")
def bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Short made-up texts with what real ones hold at their edges."""
    return [None, "", " ", "  ", "a  b", " a b ", "a\n b\n\nc  \n", "x<|endoftext|>y", "it's we'll don't", "漢字かな テスト", "🙂👍🏽 é",
            "\x1c a\x85b c", "a" * 3000, "1234 567½", "ſK   z", "word " * 5000, "word " * 5000, "The same text twice.", "The same text twice."]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with ids and with columns named like those that operators make."""
    rows = [(i, t, "en" if i % 2 else None, float(i), "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, id double, fingerprint string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
