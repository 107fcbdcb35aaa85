"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model's normaliser, its pieces and the byte fallback are compiled into one transducer
from characters to piece ids. Composed with a text it gives a lattice of pieces; the result
is the path of least weight, weights being added along a path and compared by minimum.

- In a unigram model a piece weighs its negative log probability.
- In a byte-pair (BPE) model a path is either the outcome of the merges or not, so legal steps
  weigh nothing and all others infinitely much. A step is legal if merging the two pieces'
  characters afresh gives back just these two: a sequence that is stable pair by pair is the
  outcome of the merges as a whole.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import packed, prepare_workers
from welldeck.llm.words import release_memory

SPACE = "▁"
PART = SPACE                # opens the key of a part of a word, as no word has it
CACHED_BYTES = 48 << 20     # words remembered by a worker process
ENTRY_BYTES = 240           # of a remembered word besides its pieces
CACHED_STEPS = 250_000
MODEL_FILE = "piece_bpe_32k.model"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Letters and digits, or other signs, to which the raised 2 belongs.
_PART = re.compile(rf"{SPACE}*[^\W_²]+|{SPACE}*(?:[^\w{SPACE}]|[_²])+|{SPACE}+")


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file."""
    with open(path, "rb") as f:
        return f.read()


class _Recent(dict):
    """Results of ``make`` for short keys that come again, in ``CACHED_BYTES`` at most; the older half goes when it is full."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.held, self.met = make, 0, bytearray(1 << 20)

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        place = hash(key) & (1 << 20) - 1
        if not self.met[place]:  # most words never come again
            self.met[place] = 1
        elif len(key) <= 32:
            self.held += ENTRY_BYTES + len(value)
            if self.held > CACHED_BYTES:
                for old in list(islice(self, len(self) // 2)):
                    self.held -= ENTRY_BYTES + len(self.pop(old))
                self.met = bytearray(1 << 20)
            self[key] = value
        return value


class PieceTransducer:
    """Encoder and decoder of one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap:
            raise ValueError("models with a character map are not supported")
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.bpe = proto.trainer_spec.model_type == 2
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.unknown_weight = 10.0 - min(self.scores.values(), default=0.0)
        bytes_ = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.bytes = bytes_ if len(bytes_) == 256 else {}
        # A word's pieces do not depend on its neighbours unless a piece holds a space further in.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.out = [b"" if p.type == CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                    else " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace(SPACE, " ").encode()
                    for p in proto.pieces]
        self.openings = {p[:i] for p in self.ids for i in range(1, len(p))}
        self._edges: dict[int, dict[str, list[tuple[str, float]] | None]] = {0: {}, -1: {}}
        self._steps: dict[tuple[str, str], bool] = {}
        # Nor does a part of it, unless a piece joins letters with other signs or unknown characters fuse.
        cuts = _PART if self.bytes and all(_PART.fullmatch(p) for p in self.ids) else _WORD
        self._cuts, self._words = cuts, _Recent(self._pieces_of)

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        text = text.replace(" ", SPACE)
        return SPACE + text if self.prefix and text else text

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merging: always the best-scored neighbours, the first of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """How one end of a piece grows: each part that stands there, and the score of the merge that ends it.

        ``side`` is 0 for the left end and -1 for the right. None if merging never makes the piece.
        """
        known = self._edges[side].get(piece, False)
        if known is False:
            parts, grown = list(piece), []
            while True:
                found = [(self.scores[p], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
                if not found:
                    break
                score, at = max(found)
                if -at == (0 if side == 0 else len(parts) - 2):
                    grown.append((parts[side], score))
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            known = self._edges[side][piece] = [*grown, (piece, -math.inf)] if len(parts) == 1 else None
        return known

    def _legal(self, last: str, piece: str) -> bool:
        """May ``piece`` follow ``last`` in the outcome of the merges? At the start, ``last`` is empty.

        Both pieces are grown side by side, best merge first; the step is illegal if at any
        moment the parts on either side of the border would rather merge with each other.
        """
        if not last:
            return self._edge(piece, 0) is not None
        if last[-1] == SPACE:  # runs of spaces have equal scores throughout, so places decide
            return self._merged(last + piece) == [last, piece]
        left, right = self._edge(last, -1), self._edge(piece, 0)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (x, ends_x), (y, ends_y) = left[i], right[j]
            across = self.scores.get(x + y)
            if across is not None and across > ends_x and across >= ends_y:
                return False
            if ends_x == ends_y == -math.inf:
                return True
            if ends_x >= ends_y:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> list[str]:
        """The pieces of a normalised text along the path of least weight."""
        if not text:
            return []
        return self._legal_path(text) if self.bpe else self._lightest_path(text)

    def _legal_path(self, text: str) -> list[str]:
        """The one path of weight zero, the longest piece tried first at every position.

        Only one legal path leads to any position, so no position is tried twice.
        """
        ids, openings, steps, n = self.ids, self.openings, self._steps, len(text)
        path: list[str] = []
        waiting: list[list[str]] = []
        at, last = 0, ""
        while at < n:
            end = at + 1
            piece = text[at:end]
            arcs = [piece]  # a character without a piece of its own is an arc too
            while piece in openings and end < n:
                end += 1
                piece = text[at:end]
                if piece in ids:
                    arcs.append(piece)
            while True:
                if not arcs:
                    arcs = waiting.pop()
                    at -= len(path.pop())
                    last = path[-1] if path else ""
                    continue
                piece = arcs.pop()
                legal = steps.get((last, piece))
                if legal is None:
                    if len(steps) > CACHED_STEPS:
                        steps.clear()
                    legal = steps[last, piece] = self._legal(last, piece)
                if legal:
                    break
            path.append(piece)
            waiting.append(arcs)
            at += len(piece)
            last = piece
        return path

    def _lightest_path(self, text: str) -> list[str]:
        weight, arc = [0.0] + [math.inf] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.ids or end == start + 1:
                    cost = weight[start] - self.scores.get(piece, -self.unknown_weight)
                    if cost < weight[end]:
                        weight[end], arc[end] = cost, piece
        path, at = [], len(text)
        while at:
            path.append(arc[at])
            at -= len(arc[at])
        return path[::-1]

    def _packed(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return array("i", ids).tobytes()

    def _pieces_of(self, key: str) -> bytes:
        """Piece ids of a word that follows a space, or of any part of a text marked as such."""
        if key[:1] == PART:
            return self._packed(key[1:])
        parts = self._cuts.findall(SPACE + key)
        return self._packed(parts[0]) if len(parts) == 1 else self._joined(parts)

    def _joined(self, parts: list[str]) -> bytes:
        return b"".join([self._words[PART + p] for p in parts])

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if self.by_word and self.prefix and not self.squeeze and text and SPACE not in text:
            words = text.split(" ")
            if "" not in words:  # single spaces only: each word follows one
                return np.frombuffer(b"".join(map(self._words.__getitem__, words)), dtype=np.int32)
        text = self.normalise(text)
        parts = self._cuts.findall(text) if self.by_word else [text] if text else []
        return np.frombuffer(self._joined(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; exact for texts without U+2581, unless the model squeezes spaces."""
        out = self.out
        text = b"".join([out[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_LOADED: dict[bytes, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """One transducer per worker process, so that its word memory serves all tasks."""
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = PieceTransducer(model)
    return _LOADED[model]


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _transducer(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t.as_py() for t in part.column("text")]
                ids = [pieces.encode(t or "") for t in texts]
                same = [pieces.decode(i) == (t or "") for i, t in zip(ids, texts)]
                at = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(same)],
                                                 ["doc_id", "ids", "restored"])
                release_memory()
    return run


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (piece ids) and restored (do the ids decode to the same text?) of every row.

    A NULL text has no pieces. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode(model), "doc_id long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a column text, decoded from ``ids`` (NULL for NULL), in place of any so named."""
    prepare_workers(encoded.sparkSession)

    @F.pandas_udf("string")
    def text(ids):
        pieces = _transducer(model)
        return ids.map(lambda i: None if i is None else pieces.decode(np.asarray(i, dtype=np.int32)))

    row = packed(encoded).withColumn("_text", text("_row.ids"))
    return row.select(*[F.col(f"_row.`{c}`") for c in encoded.columns if c != "text"], F.col("_text").alias("text"))


def default_model() -> bytes:
    """The model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_corpus(spark, source_dir: str) -> DataFrame:
    """Piece ids of every document of the corpus, each decoded again as a check."""
    encoded = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), default_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")
