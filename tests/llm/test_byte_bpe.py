"""Token ids against an installed tokenizer library, and back to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marquee.llm import byte_bpe
from marquee.sources.tables import read_source


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(tokenizer):
    library = tiktoken.Encoding("expected", pat_str=byte_bpe.SPLIT, mergeable_ranks=tokenizer.ranks, special_tokens={})
    return lambda text: library.encode_ordinary(text or "")


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_every_token_has_its_own_slot(tokenizer):
    slots = {tokenizer.whole.slot(token) for token in tokenizer.ranks}
    assert slots == set(range(len(tokenizer.ranks)))


def test_ids_of_random_and_very_long_texts(tokenizer, expected):
    # Made-up strings of awkward characters.
    draw = random.Random(3)
    texts = ["".join(draw.choice("aaab \n\t'sé漢🙂12#-_　\x1c") for _ in range(draw.randrange(50))) for _ in range(3000)]
    texts += ["a" * 50000, " " * 70000, "ab" * 30000, "<|endoftext|>", "word " * 250000, None, ""]
    assert list(map(ids, tokenizer.encode(texts))) == list(map(expected, texts))


def test_documents_round_trip(spark, sf001, tokenizer, expected):
    docs = read_source(spark, sf001, "documents")
    out = byte_bpe.decode(byte_bpe.encode(docs.repartition(3), tokenizer), tokenizer)
    assert out.columns == [*docs.columns, "tokens", "decoded"]
    rows = out.select("text", "tokens", F.decode("decoded", "UTF-8").alias("decoded")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert ids(r.tokens) == expected(r.text) and r.decoded == (r.text or "")


def test_nulls_repeats_clashing_names_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([(1, None, "old"), (None, "", "old"), (2, "a b", None), (2, "a b", None)], "doc_id long, text string, Tokens string")
    out = byte_bpe.encode(docs, tokenizer)
    assert out.columns == ["doc_id", "text", "tokens"]
    assert sorted(len(r.tokens) for r in out.collect()) == [0, 0, 8, 8]
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), tokenizer), tokenizer).collect() == []


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.Tokenizer({b"a": 0})
