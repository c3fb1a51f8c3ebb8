"""Encode texts to SentencePiece ids by a streaming Viterbi search, and decode them exactly.

The search walks a text once.  It keeps scores only as far back as the longest piece reaches, and gives
out ids as soon as all surviving paths run through one boundary, so memory doesn't grow with the text.

Piece scores are the model's log-probabilities.  A model trained by merging pairs stores merge ranks
instead; their log-probabilities are then taken to fall with the rank as word frequencies do.  The
segmentation is the likeliest one, which for such a model can differ from the one that merging finds.

Characters without a piece, the visible space mark U+2581 among them, are written as UTF-8 byte pieces,
so decoding returns every text as it was.  Null texts have null ids; an empty text has no ids.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.session import ship_package

#: Encoded stretches that a worker remembers before it starts afresh.
REMEMBERED = 1 << 19


# Ways to cut a text where no piece can reach across, finest first; a vocabulary takes the first one
# that leaves all its pieces whole.
_STRETCHES = [re.compile(r" *[A-Za-zÀ-ɏ]+| *[^ \nA-Za-zÀ-ɏ]+| +|\n"), re.compile(r" *[^ \n]+| +|\n"), re.compile(r"(?s).+")]


@dataclass
class Pieces:
    """A vocabulary with plain spaces in place of space marks."""

    scores: dict[str, tuple[float, int]]  # piece -> score and id
    bytes_of: list[bytes]                 # what each id stands for
    byte_ids: list[int] | None            # id of each single byte, if the model has them
    unknown_id: int
    longest: int = 0
    unknown_score: float = 0.0
    table: dict[str, tuple[float, int] | None] = field(default_factory=dict)  # also has the beginnings of pieces
    stretch: re.Pattern = _STRETCHES[-1]
    remembered: Remembered | None = None

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.scores), default=1)
        self.unknown_score = min((s for s, _ in self.scores.values()), default=0.0) - 10
        self.table = {p[:n]: None for p in self.scores for n in range(1, len(p))} | self.scores
        for pattern in _STRETCHES:
            if all(pattern.fullmatch(p) for p in self.scores):
                self.stretch = pattern
                break


def load_pieces(model: str | None = None) -> Pieces:
    """Read a model file; by default the 32,000-piece one in the folder named by TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return pieces_of(SentencePieceProcessor(model_proto=f.read()))


def pieces_of(processor) -> Pieces:
    scores, bytes_of, byte_ids = {}, [], {}
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            bytes_of.append(bytes([int(piece[3:5], 16)]))
        elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
            bytes_of.append("�".encode() if processor.is_unknown(i) else b"")
        else:
            piece = piece.replace("▁", " ")
            scores[piece] = processor.get_score(i), i
            bytes_of.append(piece.encode())
    if all(s == int(s) for s, _ in scores.values()):  # merge ranks
        order = sorted(scores, key=lambda p: (-scores[p][0], scores[p][1]))
        total = math.log(sum(1 / (rank + 2.7) for rank in range(len(order))))
        scores = {p: (-math.log(rank + 2.7) - total, scores[p][1]) for rank, p in enumerate(order)}
    return Pieces(scores, bytes_of, [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else None, processor.unk_id())


def viterbi(text: str, pieces: Pieces) -> Iterator[int]:
    """Ids of the likeliest segmentation, given out as soon as they are certain."""
    table, longest, unknown = pieces.table, pieces.longest, pieces.unknown_score
    best = {0: (0.0, 0, -1)}  # end -> score, start of the last piece, its id (-1: unknown character)
    done = reach = 0

    def path(end: int) -> list[int]:
        ids: list[int] = []
        while end > done:
            _, start, i = best[end]
            if i >= 0:
                ids.append(i)
            elif pieces.byte_ids:
                ids += [pieces.byte_ids[b] for b in reversed(text[start:end].encode())]
            elif not ids or ids[-1] != pieces.unknown_id:
                ids.append(pieces.unknown_id)
            end = start
        return ids[::-1]

    for at in range(len(text)):
        if at == reach and at > done:  # no piece reaches over this boundary
            yield from path(at)
            best, done = {at: best[at]}, at
        elif at - done >= 4 * longest and at % longest == 0:
            ends = {end for end in best if end >= at}
            while len(ends) > 1 and (last := max(ends)) > done:  # follow the paths back until they meet
                ends = ends - {last} | {best[last][1]}
            if (met := max(ends)) > done:
                yield from path(met)
                best, done = {end: b for end, b in best.items() if end >= met}, met
        if at not in best:
            continue
        score, end = best[at][0], at
        single = False
        while (found := table.get(text[at:(end := end + 1)], 0)) != 0:
            if found:
                total = score + found[0]
                if end not in best or total > best[end][0]:
                    best[end] = total, at, found[1]
                if end > reach:
                    reach = end
                single = single or end == at + 1
            if end == len(text):
                break
        if not single:
            end = at + 1
            if end not in best or score + unknown > best[end][0]:
                best[end] = score + unknown, at, -1
            reach = max(reach, end)
    yield from path(len(text))


class Remembered(dict):
    """Stretches and the bytes of their ids, which are searched for when a stretch is first asked for."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, stretch: str) -> bytes:
        ids = np.fromiter(viterbi(stretch, self.pieces), np.int32).tobytes()
        if len(stretch) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids


def encode(text: str, pieces: Pieces) -> np.ndarray:
    """All ids of one text."""
    if pieces.remembered is None:
        pieces.remembered = Remembered(pieces)
    return np.frombuffer(b"".join(map(pieces.remembered.__getitem__, pieces.stretch.findall(" " + text if text else ""))), np.int32)


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of ids that :func:`encode` made."""
    return b"".join(map(pieces.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def decode_all(lists: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The text of every list of ids, as by :func:`decode`, or null for a null list."""
    ids = pa.array(pieces.bytes_of, pa.binary()).take(lists.flatten())
    ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]
    _, starts, data = ids.buffers()
    starts = np.frombuffer(starts, np.int32)[ids.offset:][ends] if len(ids) else np.zeros(len(ends), np.int32)
    joined = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts), data or pa.py_buffer(b"")])
    try:
        texts = pc.binary_slice(joined, 1).cast(pa.string())
    except pa.ArrowInvalid:  # some bytes are no characters
        texts = pa.array([t[1:].decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
    return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))


def codec(docs: DataFrame, model: str | None = None):
    """Two functions from column to column: text to ids, and ids to text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model))  # one vocabulary

    @F.arrow_udf("array<int>")
    def to_ids(column: pa.Array) -> pa.Array:
        ids = [None if not t.is_valid else encode(t.as_py(), shared.value) for t in column]
        return pa.array(ids, pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def to_text(column: pa.Array) -> pa.Array:
        return decode_all(column, shared.value)

    return to_ids, to_text


def tokenize(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None) -> DataFrame:
    """Per row: its key, ``ids``, ``n_ids``, and whether decoding gives the text back (``restored``)."""
    to_ids, to_text = codec(docs, model)
    encoded = docs.select(F.col(key), F.col(text).alias("_text"), to_ids(F.col(text)).alias("ids"))
    back: Column = to_text(F.col("ids"))
    return encoded.select(key, "ids", F.size("ids").alias("n_ids"), back.eqNullSafe(F.col("_text")).alias("restored"))
