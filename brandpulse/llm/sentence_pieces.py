"""SentencePiece (BPE) encoding and decoding of whole texts.

Every prefix of a text has one encoding, so it has one last token. An
automaton finds all pieces that end at a position; the one that may stand
behind the last token of the prefix before it is the last token here. Two
tokens may be neighbours if encoding both together leaves them as they are,
and a sequence all of whose neighbours may is the encoding of its text. The
ids are then read from the end of the text backwards.

Spaces only begin a piece. A text is therefore cut before spaces, and around
characters that no longer piece holds, into chunks that are encoded on their
own; frequent ones are remembered.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import slices
from brandpulse.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Chunks and neighbouring tokens that a worker remembers, and the longest such chunk.
REMEMBERED = 600_000
REMEMBERED_CHARS = 48

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class Vocabulary:
    """Pieces of a BPE model with byte fallback: their scores, ids and the ids of single bytes."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        train, norm = model.trainer_spec, model.normalizer_spec
        plain = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        kinds = {piece.type for piece in model.pieces}
        if train.model_type != train.BPE or not train.byte_fallback or not plain or norm.precompiled_charsmap or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path}: only BPE models with byte fallback that leave texts as they are can be used")
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError(f"{path}: a piece has a space behind another character")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.values = {i: b for b, i in self.bytes.items()}
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.begin, self.end = train.bos_id, train.eos_id
        self.chunks: Chunks | None = None
        # What each id stands for; an unknown one shows as the model's mark.
        self.shown = [
            {NORMAL: p.piece.replace(SPACE, " "), UNKNOWN: train.unk_surface, CONTROL: ""}.get(p.type) for p in model.pieces
        ]


class Neighbours(dict):
    """Whether two tokens stay as they are next to each other; an empty one is the start of the text."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def merge(self, text: str) -> list[str]:
        """Join the neighbours of highest score, the leftmost first, until none can be joined."""
        parts, score = list(text), self.scores.get
        none = -float("inf")
        gains = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > none:
            i = gains.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], none)
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], none)
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = kept = self.merge("".join(pair)) == [token for token in pair if token]
        return kept


class Encoder:
    """Encodes chunks of text by their prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.byte_ids = vocabulary.ids, vocabulary.bytes
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.neighbours = Neighbours(vocabulary.scores)

    def last_tokens(self, text: str) -> array:
        """Length of the last token of each prefix of the text, the empty one first."""
        # A character that no piece ends with is a token by itself.
        lengths = array("i", [1]) * (len(text) + 1)
        lengths[0] = settled = 0
        neighbours = self.neighbours
        for end, piece in self.pieces.iter(text):
            if end >= settled:
                start = end + 1 - len(piece)
                if neighbours[text[start - lengths[start] : start], piece]:
                    lengths[end + 1] = len(piece)
                    settled = end + 1
        return lengths

    def encode(self, text: str) -> list[int]:
        """Ids of one chunk, found from its end backwards."""
        if text in self.ids and self.neighbours["", text]:
            return [self.ids[text]]
        lengths, at, found = self.last_tokens(text), len(text), []
        while at:
            start = at - lengths[at]
            token = text[start:at]
            if token in self.ids:
                found.append(self.ids[token])
            else:
                found.extend(self.byte_ids[b] for b in reversed(token.encode()))
            at = start
        return found[::-1]


class Chunks(dict):
    """Packed ids of each chunk seen lately."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.encoder = Encoder(vocabulary)

    def __missing__(self, chunk: str) -> bytes:
        packed = struct.pack(f"<{len(ids := self.encoder.encode(chunk))}I", *ids)
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = packed
        return packed


def chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Spaces and the characters behind them that pieces can join: runs of one alphabet, or a single character."""
    alphabet: dict[str, set[str]] = {}
    for letters in (set(p) - {SPACE} for p in pieces if len(p.lstrip(SPACE)) > 1):
        joined = set(letters).union(*(alphabet.get(c, ()) for c in letters))
        if len({id(alphabet.get(c)) for c in letters} - {id(None)}) != 1 or not letters <= alphabet.keys():
            alphabet |= dict.fromkeys(joined, joined)
    groups = sorted({id(x): x for x in alphabet.values()}.values(), key=len, reverse=True)
    runs = "|".join(f"[{''.join(map(re.escape, sorted(group)))}]+" for group in groups)
    return re.compile(f"{SPACE}*(?:{runs}|.)" if runs else f"{SPACE}*.", re.DOTALL)


def _encode(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    # Later tasks of a worker find the chunks of earlier ones.
    chunks = vocabulary.chunks = vocabulary.chunks or Chunks(vocabulary)
    cut = chunk_pattern(vocabulary.ids).findall
    first, last = (np.array([x], "<u4").tobytes() for x in (vocabulary.begin, vocabulary.end))
    for part in slices(batches):
        ids = []
        for text in part.column("text").fill_null("").to_pylist():
            text = SPACE + text.replace(" ", SPACE) if text else ""
            ids.append(b"".join([first, *map(chunks.__getitem__, cut(text)), last]))
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "piece_ids"])


# Each byte that is no part of a character becomes one replacement mark.
codecs.register_error("mark-bytes", lambda e: ("�" * (e.end - e.start), e.end))


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that ids stand for, without the space that encoding puts in front."""
    shown, parts, held = vocabulary.shown, [], bytearray()
    for i in ids:
        piece = shown[i]
        if piece is None:
            held.append(vocabulary.values[i])
            continue
        if held:
            parts.append(held.decode(errors="mark-bytes"))
            held.clear()
        parts.append(piece)
    parts.append(held.decode(errors="mark-bytes"))
    text = "".join(parts)
    first = next((i for i in ids if shown[i] != ""), None)
    return text[1:] if first in vocabulary.spaced else text


def _decode(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            ids = np.frombuffer(part.column("piece_ids")[0].as_py() or b"", "<u4").tolist()
            text = pa.array([decode(ids, vocabulary)], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "decoded"])


def _vocabulary(frame: DataFrame, folder: str | None):
    ship_package(frame.sparkSession)
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return frame.sparkSession.sparkContext.broadcast(Vocabulary(path))


def encode_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with `piece_ids` added: ids as little-endian unsigned 32-bit integers.

    Every `text` is encoded whole, between the ids that mark begin and end;
    null and empty texts have only those two. A column already named
    `piece_ids` is replaced. The model file is read on the driver from
    `tokenizer_dir`, by default the folder that the environment variable
    TOKENIZER_DIR names.
    """
    vocabulary = _vocabulary(documents, tokenizer_dir)
    documents = documents.drop("piece_ids")
    schema = documents.withColumn("piece_ids", F.lit(b"")).schema
    return documents.mapInArrow(lambda batches: _encode(batches, vocabulary.value), schema)


def decode_pieces(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows with `decoded` added: the text that `piece_ids` stand for; null has none."""
    vocabulary = _vocabulary(encoded, tokenizer_dir)
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit("")).schema
    return encoded.mapInArrow(lambda batches: _decode(batches, vocabulary.value), schema)


def pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_pieces(encode_pieces(documents).drop("text")).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
