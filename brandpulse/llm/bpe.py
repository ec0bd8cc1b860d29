"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the tokenizer's split pattern and each piece is encoded on
its own. A piece is encoded as a tree reduction: its halves are encoded
separately, then joined by encoding anew a window of tokens around the seam.
The window grows until the token pairs at its edges are ones that the merge
rules leave alone; a token sequence all of whose neighbouring pairs are such
is the encoding of its bytes, so nothing outside the window can change.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import slices
from brandpulse.session import releasing, ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pieces up to this many bytes are merged directly.
LEAF_BYTES = 24
# Pieces whose encoding a worker remembers.
REMEMBERED = 300_000


# The tokenizer's split pattern.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def latin_split() -> re.Pattern:
    """The same pattern for texts of characters below 256, which runs twice as fast."""
    latin = "".join(map(chr, range(256)))
    letter, number, space = ("".join(map(re.escape, regex.findall(p, latin))) for p in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)"
        f"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def split_text(text: str, latin: re.Pattern) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return latin.findall(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 bytes and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Encoder:
    """Encodes pieces of text by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.stable: dict[tuple[bytes, bytes], bool] = {}

    def merge(self, text: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, the leftmost first, until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        rank = self.ranks.get
        costs = [rank(text[i : i + 2], 1 << 30) for i in range(len(text) - 1)]
        while costs and (best := min(costs)) < 1 << 30:
            i = costs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], 1 << 30)
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], 1 << 30)
        return parts

    def keeps(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        pair = (left, right)
        if pair not in self.stable:
            if len(self.stable) >= REMEMBERED:
                self.stable.clear()
            self.stable[pair] = self.merge(left + right) == [left, right]
        return self.stable[pair]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of the concatenated bytes of two encoded neighbours."""
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            middle = self.merge(b"".join(left[len(left) - before :] + right[:after]))
            starts = before == len(left) or self.keeps(left[-before - 1], middle[0])
            ends = after == len(right) or self.keeps(middle[-1], right[after])
            if starts and ends:
                return left[: len(left) - before] + middle + right[after:]
            before *= 1 if starts else 2
            after *= 1 if ends else 2

    def encode(self, text: bytes) -> list[bytes]:
        """Tokens of one piece: halves are encoded, then neighbours joined, level by level."""
        if len(text) <= LEAF_BYTES:
            return [text] if text in self.ranks else self.merge(text)
        level = [self.merge(text[i : i + LEAF_BYTES]) for i in range(0, len(text), LEAF_BYTES)]
        while len(level) > 1:
            pairs = [self.join(a, b) for a, b in zip(level[::2], level[1::2])]
            level = pairs + level[len(pairs) * 2 :]
        return level[0]


class Pieces(dict):
    """Packed ids of each piece seen lately."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ranks = self.encoder.ranks
        packed = np.array([ranks[t] for t in self.encoder.encode(piece.encode())], "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


def _encode(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    pieces, latin = Pieces(Encoder(ranks)), latin_split()
    for part in slices(batches):
        texts = part.column("text").fill_null("").to_pylist()
        ids = [b"".join(map(pieces.__getitem__, split_text(text, latin))) for text in texts]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "token_ids"])


def _decode(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in ranks.items()}
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            ids = np.frombuffer(part.column("token_ids")[0].as_py() or b"", "<u4").tolist()
            text = pa.array([b"".join(map(tokens.__getitem__, ids))], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "decoded"])


def _ranks(frame: DataFrame, folder: str | None):
    ship_package(frame.sparkSession)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return frame.sparkSession.sparkContext.broadcast(read_ranks(path))


def encode_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with `token_ids` added: ids as little-endian unsigned 32-bit integers.

    Every `text` is encoded whole, without special tokens; null and empty
    texts have no ids. A column already named `token_ids` is replaced. The
    rank file is read on the driver from `tokenizer_dir`, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = _ranks(documents, tokenizer_dir)
    documents = documents.drop("token_ids")
    schema = documents.withColumn("token_ids", F.lit(b"")).schema
    return documents.mapInArrow(releasing(lambda batches: _encode(batches, ranks.value)), schema)


def decode_texts(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows with `decoded` added: the bytes that `token_ids` stand for; null has none."""
    ranks = _ranks(encoded, tokenizer_dir)
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit(b"")).schema
    return encoded.mapInArrow(releasing(lambda batches: _decode(batches, ranks.value)), schema)


def digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of the ids and the decoded bytes of each document."""
    ids = encode_texts(documents.select("doc_id", "text"), tokenizer_dir).drop("text")
    return decode_texts(ids, tokenizer_dir).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, and of the text decoded from its ids."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"))
