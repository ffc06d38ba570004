"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose piece has the highest score, while byte-level BPE
merges the pair whose token has the lowest rank. They are equivalent if each byte maps to one
character, each piece's score is its negated rank, and normalisation is off. No training is needed.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotworth.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from lotworth.llm.words import chunk_batches, iter_chunk_slices, to_utf8_bytes

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Map byte b to the character U+0100 + b, because SentencePiece treats spaces and NUL specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}
# Each distinct pre-token is encoded once per chunk of this many bytes of text.
_CHUNK_BYTES = 4 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class ByteBpe:
    """Byte-level BPE tokenizer. Token ids are indexes into ``tokens``, which must cover every byte.

    Each row is encoded independently and in full, without a shuffle. There are no special tokens,
    so ``<|endoftext|>`` is encoded as ordinary text. Tasks receive the serialised ``model`` and
    ``split``, the pre-tokenizer built from ``pattern``.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        if missing := {bytes([byte]) for byte in range(256)}.difference(tokens):
            raise ValueError(
                f"The vocabulary lacks {len(missing)} of the 256 single bytes"
            )
        self.model = _serialise_model(tokens)
        self.split = PreTokenizer(pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Load a local file of ``<base64 token> <rank>`` lines, by default in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(lines))):
            raise ValueError(f"The ranks in {path} do not count up from 0")
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids. Null or empty text yields an empty array."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Encoder(self), batches)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; an unknown id is an error.

        The result is binary because a slice of token ids may end inside a multi-byte character.
        """

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Decoder(self), batches)

        return bpe_decode(ids)


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trips``.

    ``round_trips`` is true if decoding reproduces the text. Document ids may be null or duplicated,
    and other columns are ignored. Null text is treated as empty and has no tokens. Text is never
    truncated, and empty input yields no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        decode = Decoder(tokenizer)
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            ids = encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "token_ids": ids,
                    "round_trips": pc.equal(
                        decode(ids), pa.array(to_utf8_bytes(chunk["text"]))
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches,
        "doc_id long, n_tokens long, token_ids array<int>, round_trips boolean",
    )


class Encoder:
    """Encodes batches of texts in a task."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._processor = SentencePieceProcessor(model_proto=tokenizer.model)
        self._split = tokenizer.split

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            self._encode_texts(texts[chunk])
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        ]
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded])

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        split_texts = (self._split(text.as_py() or "") for text in texts)
        pre_tokens = pa.concat_arrays(
            [pa.array([row], pa.list_(pa.binary())) for row in split_texts]
        )
        dict_array = pre_tokens.values.dictionary_encode()
        ids = self._encode_pre_tokens(dict_array.dictionary.to_pylist()).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> pa.ListArray:
        """Encode pre-tokens. A vocabulary entry becomes one token even if no merges produce it."""
        processor = self._processor
        strings = [_bytes_to_chars(data) for data in pre_tokens]
        merged_ids = processor.encode(strings, num_threads=1)
        unk_id = processor.unk_id()
        pairs = zip(map(processor.piece_to_id, strings), merged_ids)
        return pa.array(
            [ids if piece_id == unk_id else [piece_id] for piece_id, ids in pairs],
            _TOKEN_IDS_TYPE,
        )


class Decoder:
    """Decodes batches of id lists in a task, by mapping the model's pieces back to bytes."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        processor = SentencePieceProcessor(model_proto=tokenizer.model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        self._tokens = pa.array(tokens, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        return pa.array([self.bytes_of(ids.values) for ids in id_lists], pa.binary())

    def bytes_of(self, ids: pa.Array | None) -> bytes:
        if not ids:
            return b""
        # Arrow stores the selected tokens contiguously, so the data buffer is the decoded text.
        _, offsets, data = self._tokens.take(ids).buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece ``ModelProto``. The unknown piece is last so ids equal ranks."""
    # Field numbers: piece 1, score 2, type 3 (2 is UNKNOWN).
    pieces = [
        _encode_protobuf_message({1: _bytes_to_chars(t), 2: -float(rank)})
        for rank, t in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_message({1: "<unk>", 2: 0.0, 3: 2}))
    # model_type 3 (2 is BPE), vocab_size 4, unk_id 40.
    trainer = _encode_protobuf_message({3: 2, 4: len(pieces), 40: len(tokens)})
    # name 1, add_dummy_prefix 3, remove_extra_whitespaces 4, escape_whitespaces 5.
    normaliser = _encode_protobuf_message({1: "identity", 3: False, 4: False, 5: False})
    # pieces 1, trainer_spec 2, normalizer_spec 3.
    return b"".join(
        _encode_protobuf_message({1: p}) for p in pieces
    ) + _encode_protobuf_message({2: trainer, 3: normaliser})


def _encode_protobuf_message(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Encode values keyed by field number in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes([value])
    return bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
