"""SentencePiece encoding and decoding for models of the merge (BPE) type.

A merge model joins, again and again, the two neighbouring pieces whose union has
the best score.  The outcome is the only segmentation in which every two adjacent
pieces stay apart when their own text is merged anew.  So the encoder need not
replay the merges of a whole text: an Aho-Corasick automaton lists the pieces that
start at each character, the longest is tried first, and each adjacent pair is
checked by merging it once.  If nothing fits at a position, that position is marked
in a bitfield, the last piece is taken back and its next shorter rival is tried.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_batches import text_blocks, texts_of

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text, finest first; usable if no piece reaches across a cut.
CUTS = (f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
#: Encodings that a task remembers, and the longest part of a text that is remembered.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 40


def model_path(folder: str | None = None) -> str:
    """Path of the model in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Join neighbours by best score, the leftmost of equals first, until no union is a piece."""
    parts = list(text)
    gains = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
    while True:
        best, at = None, -1
        for i, gain in enumerate(gains):
            if gain is not None and (best is None or gain > best):
                best, at = gain, i
        if best is None:
            return parts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del gains[at]
        if at:
            gains[at - 1] = scores.get(parts[at - 1] + parts[at])
        if at < len(gains):
            gains[at] = scores.get(parts[at] + parts[at + 1])


@dataclass(frozen=True)
class PieceModel:
    """What encoding and decoding need of a model file; small enough to send to every task."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    bos: int
    eos: int
    cut: str

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a merge model with byte fallback, a dummy prefix and no text normalisation."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        plain = {model.id_to_piece(i): i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        scores = {piece: model.get_score(i) for piece, i in plain.items()}
        surfaces = [b""] * len(numbers)
        for piece, i in plain.items():
            surfaces[i] = piece.replace(SPACE, " ").encode()
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(byte_ids):
            surfaces[i] = bytes([b])
        # A piece that merging never forms can't stand in an encoding.
        formed = {piece: i for piece, i in plain.items() if merged(piece, scores) == [piece]}
        cut = next(c for c in CUTS if all(map(re.compile(c).fullmatch, plain)))
        return cls(formed, scores, byte_ids, surfaces, model.bos_id(), model.eos_id(), cut)


class _Compatible(dict):
    """Whether two adjacent pieces stay apart when their text is merged anew."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        answer = self[pair] = merged(pair[0] + pair[1], self.scores) == list(pair)
        return answer


class _Ids(dict):
    """Ids of pieces as little-endian 32-bit numbers; a character outside the model is spelt in bytes."""

    def __init__(self, model: PieceModel):
        super().__init__((piece, i.to_bytes(4, "little")) for piece, i in model.ids.items())
        self.byte_ids = model.byte_ids

    def __missing__(self, character: str) -> bytes:
        return b"".join(self.byte_ids[b].to_bytes(4, "little") for b in character.encode())


class Encoder(dict):
    """Encodings of parts of texts as little-endian 32-bit ids; filled on demand."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.parts = re.compile(model.cut).findall
        self.compatible = _Compatible(model.scores)
        self.ids = _Ids(model)
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for piece in model.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            if len(piece) > 1:
                self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in model.ids), piece[0])
        self.automaton.make_automaton()
        self.ends = [i.to_bytes(4, "little") for i in (model.bos, model.eos)]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text with begin and end ids."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([self.ends[0], *map(self.__getitem__, parts), self.ends[1]])

    def __missing__(self, part: str) -> bytes:
        encoded = self.ids[part] if part in self.ids else b"".join(map(self.ids.__getitem__, self.segment(part)))
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = encoded
        return encoded

    def segment(self, part: str) -> list[str]:
        """The pieces that merging would leave; characters outside the model stand alone."""
        longest = list(part)
        for end, (before, piece) in self.automaton.iter(part):
            longest[end - before] = piece  # a longer piece from the same start ends later
        compatible, shorter, size = self.compatible, self.shorter, len(part)
        failed, at, piece = bytearray(size + 1), 0, longest[0]
        taken: list[str] = []
        while True:
            end = at + len(piece)
            if not failed[end] and (not taken or compatible[taken[-1], piece]):
                taken.append(piece)
                if end == size:
                    return taken
                at, piece = end, longest[end]
                continue
            piece = shorter.get(piece)
            while piece is None:
                failed[at] = 1
                last = taken.pop()
                at -= len(last)
                piece = shorter.get(last)


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode(ids: bytes, surfaces: list[bytes]) -> str:
    """Text of little-endian 32-bit ids, less the dummy prefix; each stray byte becomes U+FFFD."""
    codecs.register_error("each-byte", _each_byte)
    text = b"".join(map(surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "each-byte")
    return text[1:] if text.startswith(" ") else text


def round_trip(documents: DataFrame, model: PieceModel, keep: dict[str, Column], text: str = "text", with_values: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns the ``keep`` columns with ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``, and if ``with_values`` the ``ids`` and the ``decoded`` text.
    A null text counts as an empty one, which has only begin and end ids.
    """
    source = documents.select(F.struct(*(c.alias(name) for name, c in keep.items())).alias("kept"), F.col(text).alias("text"))
    values = ", ids array<int>, decoded string" if with_values else ""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for block in text_blocks(batches, "text"):
            ids = [encoder.encode(t) for t in texts_of(block, "text")]
            decoded = [decode(i, model.surfaces) for i in ids]
            columns = {
                "kept": block.column("kept"),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string()),
            }
            if with_values:
                columns["ids"] = pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32()))
                columns["decoded"] = pa.array(decoded, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = source.schema["kept"].dataType.simpleString()
    found = source.mapInArrow(convert, f"kept {kept}, n_tokens bigint, ids_sha256 string, decoded_sha256 string{values}")
    return found.select("kept.*", *found.columns[1:])
