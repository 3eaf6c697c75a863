"""Encoding and decoding with SentencePiece vocabularies: best-scoring segmentation of each distinct word, once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ecomlens.llm import hashing

MARK = "▁"
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Shorter words, which also end after letters; for vocabularies without pieces that go on after a letter.
OTHER = r"\d_¹²³¼½¾"
LETTER_WORDS = re.compile(rf"(?!\Z){MARK}*(?:[^\w{MARK}]|[{OTHER}])*[^\W{OTHER}]*")
PAST_LETTERS = re.compile(rf"[^\W{OTHER}][\W{OTHER}]")
UNKNOWN_PENALTY = 10.0
BATCH_TEXTS = 4096
KNOWN_WORDS = 300_000


class SubwordVocabulary:
    """Pieces and scores of a SentencePiece model file with byte pieces and no text normalisation."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.texts: list[bytes] = []
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.bytes[int(piece[3:-1], 16)] = number
                self.texts.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(number) or model.is_unknown(number):
                self.texts.append(b"")
            else:
                self.pieces[piece] = (number, model.get_score(number))
                self.texts.append(piece.replace(MARK, " ").encode())
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no byte pieces")
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError(f"{path} has pieces that span words")
        self.unknown = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        self.words = WORDS if any(map(PAST_LETTERS.search, self.pieces)) else LETTER_WORDS
        self.tails: dict[str, tuple[float, bytes] | None] = {}
        for piece, (number, score) in self.pieces.items():
            for start in range(1, len(piece)):
                self.tails.setdefault(piece[start:], None)
            self.tails[piece] = score, np.int32(number).tobytes()
        self.known: dict[str, bytes] = {}

    def spelled(self, character: str) -> tuple[float, bytes]:
        """Score and ids of a character that is no piece: one id for each of its bytes."""
        return self.unknown, np.array([self.bytes[b] for b in character.encode()], np.int32).tobytes()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, as 32-bit numbers.

        In sorted order, words follow each other as in a depth-first walk through their trie. The best
        score up to a position depends only on the prefix, so what a word shares with the one before is kept.
        Each position holds its last piece and where that starts, so memory grows with the length of a word.
        """
        find, none = self.tails.get, (None,)
        scores, origins, pieces = [0.0], [0], [b""]
        found, before = {}, ""
        for word in sorted(words):
            shared = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del scores[shared + 1:], origins[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                last = find(word[end - 1]) or self.spelled(word[end - 1])
                best, origin, ids = scores[end - 1] + last[0], end - 1, last[1]
                for start in range(end - 2, -1, -1):
                    piece = find(word[start:end], none)
                    if piece is none:
                        break
                    if piece and scores[start] + piece[0] >= best:
                        best, origin, ids = scores[start] + piece[0], start, piece[1]
                scores.append(best)
                origins.append(origin)
                pieces.append(ids)
            path, end = [], len(word)
            while end:
                path.append(pieces[end])
                end = origins[end]
            found[word] = b"".join(reversed(path))
            before = word
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.words.findall((MARK + text).replace(" ", MARK)) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(self.encode_words(set(chain.from_iterable(split)) - self.known.keys()))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        data = b"".join(map(self.texts.__getitem__, ids))
        return data.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> SubwordVocabulary:
    return SubwordVocabulary(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids``, the segmentation of ``text`` into pieces with the highest total score.

    Characters that no piece covers become byte pieces. Null and empty texts have no ids. Other columns
    pass unchanged, but for an own ``ids``.
    """
    hashing.small_batches(docs)
    docs = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(low, BATCH_TEXTS)
                ids = vocabulary(model_path).encode([text or "" for text in part["text"].to_pylist()])
                cuts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *ids])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat))],
                    [*part.schema.names, "ids"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode, f"{columns}, ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` stand for; a ``▁`` in the original comes back as a space."""
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = vocabulary(model_path)
            for low in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(low, BATCH_TEXTS)
                texts = [words.decode(ids.values.tolist()) if ids.is_valid else "" for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its ids, how many there are, and whether decoding them gives the text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    read_back = decode_texts(encode_texts(docs, path), path)
    text = F.coalesce(F.replace("text", F.lit(MARK), F.lit(" ")), F.lit(""))
    return read_back.select("doc_id", "ids", F.size("ids").alias("n_ids"), (F.col("decoded") == text).alias("round_trip"))
