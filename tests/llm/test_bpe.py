import base64
import os
import random
import struct
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotworth.llm import jobs
from lotworth.llm.bpe import (
    DEFAULT_RANK_FILE,
    ByteBpe,
    Decoder,
    Encoder,
    encode_documents,
)
from lotworth.llm.pre_tokens import SPLIT_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_clashing_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def rank_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tiktoken_encoder(name: str = DEFAULT_RANK_FILE):
    lines = map(bytes.split, Path(rank_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.fixture(
    scope="module", params=[DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    tokenizer = ByteBpe.from_rank_file(rank_file(request.param))
    return Encoder(tokenizer), Decoder(tokenizer), tiktoken_encoder(request.param)


ENCODABLE = st.characters(exclude_categories=["Cs"])
TRICKY = st.sampled_from([*" \n\t\x1c\x85 ▁a1.", "'s", "'LL", "<unk>", "<|endoftext|>"])


@settings(max_examples=300, deadline=None)
@given(text=st.lists(ENCODABLE | TRICKY).map("".join))
def test_encoding_matches_tiktoken_and_round_trips(codecs, text):
    encode, decode, reference_encode = codecs
    ids = encode(pa.array([text]))
    assert ids.to_pylist() == [reference_encode(text)]
    assert decode(ids).to_pylist() == [text.encode()]


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    """A contraction is one pre-token after a letter or digit; symbols absorb its apostrophe."""
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    blocks = (
        code_points[start : start + 4096] for start in range(0, len(code_points), 4096)
    )
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in block) for block in blocks
    ]
    actual = Encoder(ByteBpe.from_rank_file())(pa.array(texts))
    reference_encode = tiktoken_encoder()
    assert [
        text[0]
        for text, ids in zip(texts, actual)
        if ids.as_py() != reference_encode(text)
    ] == []


def test_merges_lowest_rank_first_and_prefers_whole_pre_token_matches():
    encode = Encoder(ByteBpe([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"]))
    actual = encode(pa.array(["abc", "aaa", "xyz", "xyzx"])).to_pylist()
    assert actual == [[97, 256], [258, 97], [259], [*b"xyzx"]]


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        random_text(random.Random(1), 100_000),
        "ab" * 10_000,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts], 2)
    )
    tokenizer = ByteBpe.from_rank_file()
    reference_encode = tiktoken_encoder()
    encoded_df = docs.select("text", tokenizer.encode("text").alias("ids"))
    nullable_ids = F.when(F.isnotnull("text"), F.col("ids"))
    rows = encoded_df.withColumn("data", tokenizer.decode(nullable_ids)).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == reference_encode(text or "")
        assert decoded == (text or "").encode()
    actual = encode_documents(docs, tokenizer).collect()
    assert sorted(actual) == sorted((None, len(ids), ids, True) for _, ids, _ in rows)


def test_empty_input(spark):
    assert (
        create_documents_df(spark, [])
        .select(ByteBpe(SINGLE_BYTES).encode("text"))
        .collect()
        == []
    )


def test_rejects_incomplete_vocabularies_and_unknown_ids():
    with pytest.raises(ValueError, match="lacks 1 of"):
        ByteBpe(SINGLE_BYTES[1:])
    with pytest.raises(IndexError):
        Decoder(ByteBpe(SINGLE_BYTES))(pa.array([[256]]))


def test_job_matches_tiktoken(spark, sample):
    reference_encode = tiktoken_encoder()
    expected = set()
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = reference_encode(text := doc["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.add(
            (doc["doc_id"], len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert set(jobs.encode_and_decode(spark, sample).collect()) == expected
