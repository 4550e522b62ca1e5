"""SentencePiece encoding as the shortest path through a weighted transducer, and decoding.

The transducer is compiled from a public SentencePiece model: the normaliser writes spaces as a
visible mark, every piece is an arc that reads its characters and writes its id, and a character
that no piece has is written as bytes.  Composed with a text, it gives a lattice whose
shortest path in the tropical semiring (weights add along a path, the least path wins) is the
encoding.

In a unigram model the weight of a piece is its negated score.  A byte-pair model merges
neighbours by rank, which no weight per piece can express.  There the state is the last
piece: an arc behind it weighs 0 if merging the characters of both pieces gives these two
pieces back, and infinitely much otherwise.  One path of weight 0 is left, and it is what
merging the whole text gives; a depth-first search finds it without weighing the rest.

No piece reaches over the start of a word, so words are composed one at a time and remembered.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
#: Words and piece pairs that a worker remembers before it starts afresh, and the longest such word.
_KEPT, _KEPT_LENGTH = 600_000, 64


class PieceTransducer(dict):
    """A compiled SentencePiece model; as a mapping, the ids of a normalised word as packed 32-bit numbers."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = proto.SentencePiece
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if not self.merges and proto.trainer_spec.model_type != proto.trainer_spec.UNIGRAM:
            raise ValueError("only unigram and byte-pair models are supported")
        self.prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.plain = proto.normalizer_spec.name == "identity" and not proto.normalizer_spec.remove_extra_whitespaces
        self.model = b"" if self.plain else model
        self.ids, self.scores, self.byte_ids, self.unknown = {}, {}, {}, 0
        self.output: list[bytes] = []
        for at, piece in enumerate(proto.pieces):
            written = b""
            if piece.type == kinds.BYTE:
                written = bytes([int(piece.piece[3:5], 16)])
                self.byte_ids[written[0]] = at
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                written = piece.piece.replace(SPACE, " ").encode()
                self.ids[piece.piece], self.scores[piece.piece] = at, piece.score
            elif piece.type == kinds.UNKNOWN:
                self.unknown, written = at, " ⁇ ".encode()
            self.output.append(written)
        self.longest = max(map(len, self.ids), default=1)
        self.worst = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.words = self._word_pattern()
        self.follows: dict[tuple[str, str], bool] = {}

    def _word_pattern(self) -> str:
        """Matches the parts of a normalised text that no piece reaches across."""
        longer = [p for p in self.ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            return r"[\s\S]+"
        inner = {c for p in longer for c in p}
        alone = "".join(c for c in "\n\t\r" if c not in inner)
        rest = f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")
        # Letters that some piece joins with a mark behind them; any other letter ends a part there.
        joined = {m[0] for p in longer for m in re.finditer(rf"[^\W\d_](?=[^\w{SPACE}])", p)}
        letter = f"[^\\W\\d_{''.join(map(re.escape, sorted(joined)))}]"
        return rf"{SPACE}*{letter}++(?!\w)|{rest}"

    def __reduce__(self) -> tuple:
        """Only the compiled model travels to the workers, not the words remembered so far."""
        return _restored, (dict(self.__dict__, follows={}),)

    def normalised(self, text: str) -> str:
        if not text or self.plain:
            return text and self.prefix + text.replace(" ", SPACE)
        return sentencepiece.SentencePieceProcessor(model_proto=self.model).normalize(text)

    def merged(self, text: str) -> list[str]:
        """``text`` as pieces by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(pairs)
            if best == -math.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, last: str, piece: str) -> bool:
        allowed = self.follows.get((last, piece))
        if allowed is None:
            if len(self.follows) > _KEPT:
                self.follows.clear()
            allowed = self.merged(last + piece) == ([last, piece] if last else [piece])
            self.follows[last, piece] = allowed
        return allowed

    def _only_path(self, word: str) -> list[str]:
        """The path of weight 0 in a byte-pair model: longest arcs first, back out of dead ends."""
        path: list[str] = []
        at, length = 0, self.longest
        while at < len(word):
            last = path[-1] if path else ""
            for size in range(min(length, len(word) - at), 0, -1):
                piece = word[at : at + size]
                if (size == 1 or piece in self.ids) and self._may_follow(last, piece):
                    path.append(piece)
                    at, length = at + size, self.longest
                    break
            else:
                length = len(path.pop()) - 1
                at -= length + 1
        return path

    def _least_path(self, word: str) -> list[str]:
        """The least path in a unigram model."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(math.inf, 0)] * len(word)
        for start in range(len(word)):
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                score = self.scores.get(word[start:end], self.worst if end == start + 1 else -math.inf)
                best[end] = min(best[end], (best[start][0] - score, start))
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(best[cuts[-1]][1])
        return [word[a:b] for b, a in zip(cuts, cuts[1:], strict=False)][::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self._only_path(word) if self.merges else self._least_path(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "replace"))
            else:
                ids.append(self.unknown)
        packed = array("i", ids).tobytes()
        if len(word) <= _KEPT_LENGTH:
            if len(self) > _KEPT:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of ``text``."""
        words = re.findall(self.words, self.normalised(text))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _restored(state: dict) -> PieceTransducer:
    transducer = PieceTransducer.__new__(PieceTransducer)
    transducer.__dict__.update(state)
    return transducer


def encode_documents(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every whole text as piece ids: ``doc_id``, ``ids``, ``n_ids`` and ``exact``, without a shuffle.

    ``exact`` tells whether decoding the ids gives the text back; it fails only where the model's
    own normaliser changes the text, such as for the visible space mark itself.  NULL and empty
    texts have no ids.  Ids of documents may be NULL or repeat; other columns are ignored.  The
    model file is read where the job is started; workers get the compiled model.
    """
    with open(model_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(PieceTransducer(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = sent.value
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            found = [transducer.encode(t) for t in texts]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                pa.array(np.concatenate([*found, np.empty(0, np.int32)])),
            )
            exact = [transducer.decode(ids) == t for ids, t in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(sizes), pa.array(exact, pa.bool_())], ["doc_id", "ids", "n_ids", "exact"]
            )

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, n_ids bigint, exact boolean")
