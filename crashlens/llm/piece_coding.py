"""Encoding texts into the pieces of a SentencePiece model, and back.

The segmentation with the highest total piece score is found in one pass: an Aho-Corasick
automaton over all pieces reports, at each position, every piece that ends there, and each
of them may improve the best score up to that position. Characters that no piece covers
become byte pieces, so every text comes back exactly.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crashlens.llm.texts import blocks, documents

SPACE = "▁"
NOWHERE = "￿"
BYTE_PENALTY = 10.0


class PieceCoder:
    """Encodes with given pieces, their scores and the ids of the 256 byte pieces.

    Pieces have a mark for a space at their beginning only, so the best segmentation of a text
    is that of its words, each with the spaces before it. Characters that no longer piece holds,
    such as line ends, stand alone and part words too. No more than ``max_words`` are remembered.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], byte_ids: Sequence[int], max_words: int = 300_000):
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("a piece has a space after its first letter")
        shared = re.escape("".join(sorted({c for piece in scores if len(piece) > 1 for c in piece} - {SPACE})))
        self.words = re.compile(f" *[{shared}]+| +|." if shared else " +|.", re.DOTALL)
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in scores.items():
            self.automaton.add_word(piece, (len(piece), number, score))
        self.automaton.make_automaton()
        self.byte_ids, self.byte_score = list(byte_ids), min((s for _, s in scores.values()), default=0.0) - BYTE_PENALTY
        self.bytes_of = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in scores.items()}
        self.bytes_of |= {number: bytes([b]) for b, number in enumerate(byte_ids)}
        self.max_words, self.known = max_words, {}

    @staticmethod
    @cache
    def of(model_file: str) -> PieceCoder:
        """The coder for a model file, loaded once in each Python process."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in usable}
        if all(float(score).is_integer() for _, score in scores.values()):
            # Merge-based models store ranks; by Zipf's law, these stand for log-probabilities.
            scores = {piece: (i, -math.log(100 - rank)) for piece, (i, rank) in scores.items()}
        return PieceCoder(scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def best_ids(self, word: str) -> list[int]:
        """Ids of the best segmentation of a text whose spaces all come first."""
        marked = word.replace(SPACE, NOWHERE).replace(" ", SPACE)
        best, last = [0.0], [(1, -1)]
        for place, (size, number, score) in self.automaton.iter(marked) if len(self.automaton) else ():
            while len(best) < place + 2:
                best.append(best[-1] + self.byte_score)
                last.append((1, -1))
            if best[place + 1 - size] + score > best[-1]:
                best[-1], last[-1] = best[place + 1 - size] + score, (size, number)
        last += [(1, -1)] * (len(word) + 1 - len(last))
        ids, end = [], len(word)
        while end:
            size, number = last[end]
            ids += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
            end -= size
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; a space is put before the text, as the models expect."""
        words = self.words.findall(" " + text) if text else []
        if len(self.known) > self.max_words:
            self.known.clear()
        for word in words:
            if word not in self.known:
                ids = self.best_ids(word)
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode()[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, ids_crc32, restored, ids) for every row; a null text is empty and has no pieces.

    ``restored`` says whether decoding the ids gives back the text.
    """
    kinds = {"n_pieces": T.LongType(), "ids_crc32": T.LongType(), "restored": T.BooleanType(), "ids": T.ArrayType(T.IntegerType())}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, k) for n, k in kinds.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder.of(model_file)
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                decoded = [t.decode() for t in texts]
                ids = [coder.encode(t) for t in decoded]
                columns = [
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                    pa.array([coder.decode(i) == t for i, t in zip(ids, decoded, strict=True)], pa.bool_()),
                    pa.array([np.frombuffer(i, dtype="<i4") for i in ids], pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_pieces(spark, data_dir: str) -> DataFrame:
    """Encode every document with the model in the folder that TOKENIZER_DIR names."""
    return encode_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
