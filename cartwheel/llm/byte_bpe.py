"""Byte-level BPE encoding and decoding with the tiktoken library.

The vocabulary is a local rank file (a base64 token and its rank per line).  The
driver reads it and broadcasts its bytes, which are about a megabyte, so that
executors need no copy.  Long texts are encoded piece by piece: a piece ends
where white space follows another character, which no match of the split pattern
can span, so the ids are those of the whole text.

Decoding returns raw bytes, as a token may end inside a character.

Defined results for odd input: a null text encodes as an empty one, to no ids;
null ids decode to empty bytes; strings of special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.common import table, text_slices

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that the rank file was made with.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECE_CHARS = 50_000
# A blank after a character that is white space by no definition.
BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f\x85\xa0])(?=\x20)")


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut ``text`` at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    return np.concatenate([encoding.encode_to_numpy(piece, disallowed_special=())
                           for piece in pieces(text or "")]).astype(np.int32)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32),
                                    np.concatenate([np.empty(0, np.int32), *ids]))


def rank_bytes(spark: SparkSession, rank_path: str) -> Broadcast[bytes]:
    with open(rank_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, rank_path: str) -> DataFrame:
    """One row per document with its token ids."""
    ranks = rank_bytes(docs.sparkSession, rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in text_slices(batches):
            ids = [_encode(encoding, text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decoded(tokens: DataFrame, rank_path: str) -> DataFrame:
    """The raw bytes of every row's ``ids``."""
    ranks = rank_bytes(tokens.sparkSession, rank_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            data = [encoding.decode_bytes(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, decoded binary")


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document, its token count and digests of its ids and of the bytes they decode to.

    Encodes and decodes in one pass, so that the ids don't cross between
    processes in between.
    """
    ranks = rank_bytes(docs.sparkSession, rank_path)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in text_slices(batches):
            counts, digests, data = [], [], []
            for text in batch.column("text").to_pylist():
                ids = _encode(encoding, text).tolist()
                counts.append(len(ids))
                digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                data.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(data, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        both, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    folder = os.environ["TOKENIZER_DIR"]
    return round_trip(table(spark, root, "documents"), os.path.join(folder, RANKS))
