"""Byte-level BPE using tiktoken and a local rank file. Neither encoding nor decoding requires a shuffle."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from playlake.llm.batches import (
    Columns,
    append_batch_columns,
    list_column,
    broadcast_model,
)
from playlake.llm.corpus import select_columns, texts

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that always start a new `SPLIT_PATTERN` match, regardless of context: punctuation or a space
# after a letter or digit, and whitespace after a visible character.
_SAFE_SPLIT_BOUNDARY = re.compile(
    r"(?<=[^\W_])[\x00-/:-@\[-`{-\x7f、。，]|(?<=[!-~])[ \t\r\n]"
)


class Tokenizer:
    """BPE tokenizer backed by the rank file at `path`, which defaults to `RANK_FILE` under $TOKENIZER_DIR.

    Only the driver reads the file. Long texts are encoded in chunks of about `chunk_chars` characters, which
    does not affect the token ids.
    """

    def __init__(self, path: str | None = None, chunk_chars: int = 20_000):
        self.chunk_chars = chunk_chars
        self._rank_lines = Path(
            path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        ).read_bytes()
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __getstate__(self) -> dict:
        return {**vars(self), "_encodings": {}}

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids, treating special tokens as ordinary text."""
        return np.concatenate(
            [
                np.array(self._encode_chunk(chunk), np.int32)
                for chunk in self._chunks(text)
            ]
        )

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode `ids` to bytes, or return None if any id is out of vocabulary."""
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_SPLIT_BOUNDARY.search(text, start + self.chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 4 * self.chunk_chars:
            return self._encoding(SPLIT_PATTERN).encode_ordinary(chunk)
        # tiktoken's regex engine overflows its stack on very long matches, so pre-tokenize here and encode each match.
        no_split_encoding = self._encoding(r"(?s).+")
        return [
            rank
            for match in regex.finditer(SPLIT_PATTERN, chunk)
            for rank in no_split_encoding.encode_ordinary(match[0])
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            fields = self._rank_lines.split()
            ranks = dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            )
            encoding = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


def encode_documents(documents_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document without truncation, returning its `doc_id` and token `ids`.

    Null or empty text yields an empty list. Null doc_ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = broadcast_model(documents_df.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = [
            broadcast_tokenizer.value.encode(text) for text in batch["text"].to_pylist()
        ]
        return {"ids": list_column(np.concatenate(ids), list(map(len, ids)))}

    return append_batch_columns(
        texts(documents_df), ["doc_id"], encode_batch, "ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and the raw bytes as `decoded`.

    The bytes may not be valid UTF-8, since a token sequence can end mid-character. A null list is treated as empty;
    a list containing a null or unknown id decodes to null. Other columns are ignored.
    """
    broadcast_tokenizer = broadcast_model(encoded_df.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(pc.list_value_length(batch["ids"]).fill_null(0))
        return {
            "decoded": [
                broadcast_tokenizer.value.decode(token_ids.tolist())
                for token_ids in np.split(ids, ends[:-1])
            ]
        }

    return append_batch_columns(
        select_columns(encoded_df, "doc_id", "ids"),
        ["doc_id", "ids"],
        decode_batch,
        "decoded binary",
    )
