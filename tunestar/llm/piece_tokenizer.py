"""SentencePiece BPE encoding with a merge-type prefix table.

For every prefix of a string there is exactly one last token that its BPE
encoding can end with. An automaton over the vocabulary lists the tokens that
end at each position; the one that is compatible with the last token of the
prefix before it -- merging their joined text gives back exactly the two -- is
stored. Following the stored tokens backwards from the end yields the ids.

Texts are cut where no vocabulary piece reaches across, and the ids of recent
cuts are remembered, so frequent words are encoded once per worker.

Null and empty texts have no ids and decode to the empty text. Characters
outside the vocabulary become byte tokens.
"""

from __future__ import annotations

import gc
import itertools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
#: Cuts whose ids a worker remembers before it starts afresh.
REMEMBERED = 800_000


class PieceTokenizer(dict):
    """Encoder and decoder for one SentencePiece BPE model; maps cuts to packed ids."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only BPE models that keep the text as it is are supported")
        self.dummy = " " if norm.add_dummy_prefix else ""
        self.rank, self.bytes, self.id = {}, {}, {}
        self.surface: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            surface = p.piece.replace(SPACE, " ").encode()
            if p.type == _BYTE:
                surface = bytes([int(p.piece[1:-1], 16)])
                self.bytes[surface[0]] = i
            elif p.type == _NORMAL:
                self.id[p.piece], self.rank[p.piece] = i, -p.score
            elif p.type == _CONTROL:
                surface = b""
            elif p.type == _UNKNOWN:
                surface = proto.trainer_spec.unk_surface.encode()
            else:
                raise ValueError(f"piece type {p.type} is not supported")
            self.surface.append(surface)
        bodies = [p.lstrip(SPACE) for p in self.id]
        if any(SPACE in b or "\n" in b for b in bodies):
            raise ValueError("pieces that hold a space or line end inside are not supported")
        # Letters as str.isalpha has them: superscripts count as word characters for re.
        self.chars = {c for p in self.id for c in p}
        others = "".join(re.escape(c) for c in sorted(self.chars) if re.match(r"[^\W\d_]", c) and not c.isalpha())
        letters = rf"[^\W\d_{others}]+"
        if any(re.search(letters, b) and not re.fullmatch(letters, b) for b in bodies):
            self.cuts = re.compile(r" *[^ \n]+| +|\n")
        else:
            self.cuts = re.compile(rf" *(?:{letters}|(?:(?![ \n])[\W\d_{others}])+)| +|\n")
        self.ends = ahocorasick.Automaton()
        for piece in self.id:
            self.ends.add_word(piece, (piece, len(piece), {}))
        self.ends.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-ranked, leftmost pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == np.inf:
                break
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ([left, right] if left else [right])

    def last_tokens(self, text: str) -> list[str | None]:
        """The prefix table: at each position the last token of the text up to there."""
        last: list[str | None] = [None] * (len(text) + 1)
        last[0] = ""
        for end, (piece, size, follows) in self.ends.iter(text):
            end += 1
            if last[end] is None and (before := last[end - size]) is not None:
                fits = follows.get(before)
                if fits is None:
                    fits = follows[before] = self.compatible(before, piece)
                if fits:
                    last[end] = piece
        return last

    def known_ids(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        last, end, back = self.last_tokens(text), len(text), []
        while end:
            piece = last[end]
            back.append(self.id[piece])
            end -= len(piece)
        return back[::-1]

    def ids_of(self, cut: str) -> list[int]:
        """Ids of a text that no piece joins to its surroundings."""
        text = cut.replace(" ", SPACE)
        if self.chars.issuperset(text):
            return self.known_ids(text)
        out: list[int] = []
        for known, part in itertools.groupby(text, self.chars.__contains__):
            part = "".join(part)
            out += self.known_ids(part) if known else [self.bytes[b] for b in part.encode()]
        return out

    def __missing__(self, cut: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = np.array(self.ids_of(cut), dtype=np.int32).tobytes()
        if len(cut) < 64:
            self[cut] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        text = self.dummy + text.replace(SPACE, " ")
        return np.frombuffer(b"".join(map(self.__getitem__, self.cuts.findall(text))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self.dummy)


_LOADED: dict[bytes, PieceTokenizer] = {}


def tokenizer(model: bytes) -> PieceTokenizer:
    """The worker's tokenizer for this model, built once."""
    if model not in _LOADED:
        _LOADED[model] = PieceTokenizer(model)
        gc.freeze()  # the tables live as long as the worker: no need to walk them again
    return _LOADED[model]


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``, its token ``ids`` and the text ``decoded`` from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = [pieces.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), values), pa.array([pieces.decode(i) for i in ids], pa.string())],
                    names=["id", "ids", "decoded"],
                )

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, ids array<int>, decoded string")
