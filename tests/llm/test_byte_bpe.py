import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, TokenBytes, decode_ids, encode_texts


@pytest.fixture(scope="module")
def ranks_path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as f:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return BytePairEncoder(ranks)


def odd_texts():
    rng = random.Random(4)
    yield from ["", " ", "\n\n  x", "It's we'll DON'T", "naïve Straße ñandú 東京 🙂🙂", "a" * 3000, "ab" * 900, "\x00\x7f", "<|endoftext|>"]
    for n in (1, 5, 40, 127, 128, 129, 400, 2000):
        yield "".join(rng.choice("theandiongr") for _ in range(n))
        yield "".join(rng.choice("=-+/*") for _ in range(n))


def test_ids_equal_the_library_and_decode_to_the_text(encoder, ranks, library):
    texts = list(odd_texts())
    ids, bounds = encoder.encode(texts)
    data, cuts = TokenBytes(ranks).decode(ids, bounds)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode_ordinary(text)
        assert data[cuts[i] : cuts[i + 1]].tobytes() == text.encode()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=8))
def test_any_text_equals_the_library(encoder, library, texts):
    ids, bounds = encoder.encode(texts)
    assert [ids[bounds[i] : bounds[i + 1]].tolist() for i in range(len(texts))] == [library.encode_ordinary(t) for t in texts]


def test_columns_nulls_and_clashes(spark, ranks_path, library):
    rows = [(1, None, "a", 7), (2, "", None, 8), (2, "Hello hello", "b", 9), (None, "x" * 50_000, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, extra int")
    out = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    assert out.columns == ["doc_id", "text", "extra", "token_ids", "decoded"]
    got = out.collect()
    assert [r.token_ids for r in got] == [library.encode_ordinary(r[1] or "") for r in rows]
    assert [bytes(r.decoded) for r in got] == [(r[1] or "").encode() for r in rows]
    assert [r.extra for r in got] == [7, 8, 9, None]
    assert encode_texts(docs.limit(0), ranks_path).collect() == []


def test_ids_without_token_are_refused(ranks):
    with pytest.raises((ValueError, IndexError)):
        TokenBytes(ranks).decode(np.array([10**6]), np.array([0, 1]))
