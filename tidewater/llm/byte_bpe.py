"""Byte-level BPE encoding and decoding of whole texts.

Token ids are kept as one binary value per row, little-endian unsigned 32-bit integers:
a compact column that needs no per-token objects on either side.

A null text is encoded like an empty one, to no ids. A text of any length is encoded in
pieces, cut only where no match of the split pattern can reach across, so the ids are those
of the text in one piece. Rows are independent: repeated rows, empty tables and further
columns of any name pass through.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, where the text has a safe boundary.
PIECE_CHARS = 1 << 16

# Unicode white space, as the split pattern's \s sees it. No match runs from other
# characters into white space, and a run of it always leaves its last one to the next match.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[{_SPACE}])(?=[{_SPACE}][^{_SPACE}])")


# The library's pattern search gives up on white space of about a million characters.
_LONG_SPACE = re.compile(f"[{_SPACE}]{{{PIECE_CHARS},}}")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=4)
def _token_bytes(ranks: bytes, pattern: str) -> list[bytes]:
    encoding = _encoding(ranks, pattern)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Packed ids. Long white space is one match of the split pattern, without its last character if text follows."""
    text, start, ids = text or "", 0, []
    for space in _LONG_SPACE.finditer(text) if len(text) >= PIECE_CHARS else ():
        end = space.end() - (space.end() < len(text))
        ids += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text[start:space.start()])]
        ids.append(np.array(encoding._encode_single_piece(text[space.start():end]), np.uint32))
        start = end
    ids += [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text[start:])]
    return np.concatenate(ids).astype("<u4").tobytes()


def read_ranks(rank_file: str) -> bytes:
    """The rank file's content, about a megabyte, which travels to the tasks with the function."""
    with open(rank_file, "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column, without special tokens."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks, pattern)
        return pa.array((encode_text(encoding, t.as_py()) for t in texts), pa.binary())

    return encoded(text)


def decode(ids: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed token ids stand for; null stays null.

    A token may end inside a character, so the result is bytes, not text.
    """
    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        table = _token_bytes(ranks, pattern)
        return pa.array((None if p is None else b"".join(map(table.__getitem__, np.frombuffer(p, "<u4").tolist()))
                         for p in (x.as_py() for x in packed)), pa.binary())

    return decoded(ids)


def token_round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document its text, packed ids, number of tokens and digests of the ids and of the decoded bytes."""
    packed = docs.select("doc_id", "text", encode(F.col("text"), ranks).alias("ids"))
    return packed.select("doc_id", "text", "ids", decode(F.col("ids"), ranks).alias("decoded")).select(
        "doc_id", "text", "ids",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and report counts and digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    return token_round_trip(docs, read_ranks(os.path.join(folder, RANK_FILE))).drop("text", "ids")
