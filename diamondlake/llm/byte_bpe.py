"""Byte-level BPE encoding and decoding with a sentencepiece model.

The vocabulary is a rank file: one ``base64(bytes) rank`` pair per line, lower ranks merge
first. It is written out as a sentencepiece BPE model whose pieces are the same byte
strings, each byte shown as one character, scored by negative rank and with identity
normalisation, so the best-scored merge is the lowest-ranked one. Texts are cut into
pre-tokens by a split pattern and each pre-token is encoded on its own.

Token ids travel as packed binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.llm.text import Memo, releasing

# The split pattern that byte-level vocabularies of this kind are used with.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# One character per byte, none of which sentencepiece treats specially, and one that is no byte.
ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
BETWEEN = chr(0x200)


def _field(number: int, value) -> bytes:
    """One protocol buffer field: text or bytes, float, or a small whole number."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    data = value.encode() if isinstance(value, str) else value
    size, length = len(data), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + data


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The byte strings of a rank file with their ranks."""
    pairs = map(bytes.split, rank_file.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def sentencepiece_model(pieces: list[bytes], ranks: list[int]) -> bytes:
    """A serialised sentencepiece BPE model with these byte strings as its pieces.

    Piece i is ``pieces[i]``; one more piece, for unknown characters, ends the list and is
    never produced, since every byte is a piece of its own.
    """
    normal, unknown, bpe = 1, 2, 2
    model = b"".join(
        _field(1, _field(1, piece.decode("latin-1").translate(ALPHABET)) + _field(2, -float(rank))
               + _field(3, normal))
        for piece, rank in zip(pieces, ranks, strict=True)
    )
    model += _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, unknown))
    model += _field(2, _field(3, bpe))
    # Identity normalisation: no dummy prefix, no white space removed or escaped.
    return model + _field(3, _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))


class ByteBpe:
    """Encodes text to packed token ids and decodes them to bytes."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(rank_file)
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        # The last entry stands for unknown characters.
        self.ids = np.array([*ranks.values(), 0], "<u4")
        self.processor = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(list(ranks), list(ranks.values()))
        )
        self.split = regex.compile(pattern).findall
        self.known = Memo(self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[bytes]:
        """Encode pre-tokens in one call, parted by a character that nothing merges with."""
        shown = BETWEEN.join([
            pre_token.encode("utf-8", "replace").decode("latin-1").translate(ALPHABET)
            for pre_token in pre_tokens
        ])
        pieces = np.array(self.processor.encode(shown))
        ids, size = self.ids[pieces].tobytes(), self.ids.itemsize
        cuts = np.flatnonzero(pieces == len(self.ids) - 1) * size
        return [ids[a:b] for a, b in zip([0, *(cuts + size).tolist()], [*cuts.tolist(), len(ids)], strict=True)]

    def encode(self, text: str | None) -> bytes:
        return b"".join(self.known.of(self.split(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def _apply(df: DataFrame, rank_path: str, pattern: str, method: str, source: str) -> F.Column:
    """A column that applies a codec method; the vocabulary is shipped once to every executor."""
    with open(rank_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    @releasing
    def convert(values: pa.Array) -> pa.Array:
        function = getattr(_codec(ranks.value, pattern), method)
        return pa.array((function(value.as_py()) for value in values), pa.binary())

    return F.arrow_udf(convert, "binary")(F.col(source))


def encode(
    df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the packed token ids of every whole text as binary column ``ids``.

    Null and empty texts have no tokens (empty binary, never null). Strings that look like
    special tokens are ordinary text. An existing column named ``ids`` is replaced; all
    other columns and all rows, repeated ones included, pass through.
    """
    return df.withColumn(ids, _apply(df, rank_path, pattern, "encode", text))


def decode(df: DataFrame, rank_path: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """Add the bytes that packed token ids stand for as binary column ``data``.

    Null or empty ids give empty bytes. An id outside the vocabulary is an error.
    """
    return df.withColumn(data, _apply(df, rank_path, SPLIT_PATTERN, "decode", ids))
