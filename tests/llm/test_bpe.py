import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def coder():
    return bpe.ByteBpe(bpe.read_ranks())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def test_matches_the_library_on_mixed_text(coder, library):
    random.seed(1)
    letters = " '\n\tabstmdlrve019!?.é  \x00\x1c\u3000中😀½\x85"
    texts = ["".join(random.choices(letters, k=random.randrange(60))) for _ in range(3000)]
    texts += ["", " " * 70_000, "a" * 3000 + "' 's" * 500, "The end isn't here; we'll see 12 34!"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids).decode() == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_matches_the_library_on_any_text(coder, library, texts):
    assert list(coder.encode(texts)) == [library.encode_ordinary(t) for t in texts]


def test_columns_round_trip(spark, odd_docs, coder):
    rows = bpe.encode_documents(odd_docs)
    assert set(rows.columns) == set(odd_docs.columns) - {"text"} | {"token_ids", "token_offsets"}
    back = rows.select("doc_id", "token_ids", "token_offsets", bpe.decode_column(rows.token_ids, bpe.read_ranks()).alias("raw")).collect()
    texts = sorted((r.text or "").encode() for r in odd_docs.collect())
    assert sorted(bytes(r.raw) for r in back) == texts
    for r in back:
        for at, token in zip(r.token_offsets, r.token_ids):
            assert bytes(r.raw)[at : at + len(coder.tokens[token])] == coder.tokens[token]


def test_digests(odd_docs, library):
    found = odd_docs.select("text", bpe.digest_column(odd_docs.text, bpe.read_ranks()).alias("d")).collect()
    for r in found:
        ids = library.encode_ordinary(r.text or "")
        assert r.d.n_tokens == len(ids)
        assert r.d.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
