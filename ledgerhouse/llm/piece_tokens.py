"""Encoding texts as the pieces of a SentencePiece BPE model, and decoding them.

The model defines an encoding by merging: of all neighbouring pieces whose joined text is in the
vocabulary, those with the best score are merged first, from the left. The same pieces are found
here without merging whole texts. A sequence of pieces is the merged one exactly if every two
neighbours, merged anew by themselves, come out unchanged. So a word is covered from the left with
the longest piece that starts at each place, found by one Aho-Corasick pass; a piece that doesn't fit
its left neighbour gives way to a shorter one, and places from which no cover
succeeded are marked so that they are tried once.

No piece reaches over a space into the next word or joins letters with other characters, so a text is encoded in
such parts, and parts seen before are looked up.
"""

from __future__ import annotations

import codecs
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.textscan import chunks

SPACE = "▁"
#: Parts of a text whose spaces are marked: letters or other characters, with the spaces before them.
_PARTS = regex.compile(rf"{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}]+)|{SPACE}+")
#: Encoded parts of texts and pairs of pieces that a worker keeps, and the longest of the parts.
KEPT_PARTS = 100_000
KEPT_PAIRS = 200_000
KEPT_CHARS = 32
NEVER = float("-inf")


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id, and what each one is: ``text``, ``byte``, ``unknown`` or ``control``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[str, ...]
    unknown_text: str


def load_model(path: str) -> PieceModel:
    """Read a model file.

    Raises ValueError unless it is a BPE model with byte fallback that leaves texts as they are, but for
    a space put before them.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    clean, train = model.normalizer_spec, model.trainer_spec
    plain = clean.add_dummy_prefix and clean.escape_whitespaces and not (clean.precompiled_charsmap or clean.remove_extra_whitespaces)
    kinds = {1: "text", 2: "unknown", 3: "control", 6: "byte"}
    if train.model_type != train.BPE or not train.byte_fallback or not plain or any(p.type not in kinds for p in model.pieces):
        raise ValueError(f"{path} is not a BPE model with byte fallback and unchanged texts")
    return PieceModel(
        tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces), tuple(kinds[p.type] for p in model.pieces), train.unk_surface
    )


class _Known(dict):
    """Encoded parts of texts; a missing one is encoded. Long ones aren't kept.

    A full table loses its newer half, as common words come early.
    """

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, text: str) -> tuple[int, ...]:
        found = self.encode(text)
        if len(text) <= KEPT_CHARS:
            if len(self) >= KEPT_PARTS:
                for late in list(self)[KEPT_PARTS // 2 :]:
                    del self[late]
            self[text] = found
        return found


class Encoder:
    """Encodes single texts with a model."""

    def __init__(self, model: PieceModel):
        self.ids = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == "text"}
        self.scores = model.scores
        self.bytes = [0] * 256
        for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)):
            if kind == "byte":
                self.bytes[int(p[1:-1], 16)] = i
        # Runs of spaces share one score below all others, so they are merged last and apart from words.
        self.spaces = {len(p) for p in self.ids if not p.strip(SPACE)}
        words = [p for p in self.ids if p.strip(SPACE)]
        joined = [self.scores[self.ids[p]] for p in words if len(p) > 1]
        lowest = max((self.scores[self.ids[SPACE * n]] for n in self.spaces if n > 1), default=float("-inf"))
        if any(_PARTS.fullmatch(p) is None for p in words) or len(set(joined)) < len(joined) or min(joined, default=0) <= lowest:
            raise ValueError("pieces reach over the parts of a text, or share a score")
        self.alphabet = {p for p in self.ids if len(p) == 1}
        self.left_edges, self.right_edges = {}, {}
        reached = [p for p in [SPACE, *words] if set(p) <= self.alphabet and self.keep_edges(p)]
        matches = ahocorasick.Automaton()
        for p in reached:
            matches.add_word(p, p)
        matches.make_automaton()
        self.longest_matches = matches.iter_long
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if matches.exists(p[:n])), None) for p in reached}
        self.fits = lru_cache(KEPT_PAIRS)(self.stay_apart)
        self.parts = _Known(self.part)

    def keep_edges(self, piece: str) -> bool:
        """Merge the characters of a piece, best score first, from the left, and say whether they form the piece.

        If so, keep every part that stood at its left or right edge on the way, with the score of the merge that ended it.
        """
        parts = list(piece)
        left, right = [], []
        while len(parts) > 1:
            joined = [self.scores[self.ids[ab]] if (ab := a + b) in self.ids else NEVER for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == NEVER:
                return False
            at = joined.index(best)
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.left_edges[piece] = [*left, (piece, NEVER)]
        self.right_edges[piece] = [*right, (piece, NEVER)]
        return True

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` anew gives the two pieces again.

        It doesn't if parts at the border merge before either is merged into its own piece. Of equal scores the left goes first.
        """
        ids, scores = self.ids, self.scores
        for x, x_ends in self.right_edges[a]:
            for y, y_ends in self.left_edges[b]:
                joined = ids.get(x + y)
                if joined is not None and scores[joined] > x_ends and scores[joined] >= y_ends:
                    return False
        return True

    def cover(self, text: str) -> list[str]:
        """The pieces of a text of known characters."""
        size = len(text)
        longest: list[str | None] = [None] * size
        failed = bytearray(size // 8 + 1)
        found: list[str] = []
        shorter, fits = self.shorter, self.fits
        at = 0
        while at < size:
            piece = longest[at]
            if piece is None:
                start = at
                for last, piece in self.longest_matches(text, at):
                    if longest[start] is not None:
                        break
                    longest[start] = piece
                    start = last + 1
                piece = longest[at]
            while True:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not found or fits(found[-1], piece)):
                    break
                piece = shorter[piece]
                while piece is None:  # nothing fits here: take back the piece before, and don't come here again
                    failed[at >> 3] |= 1 << (at & 7)
                    last = found.pop()
                    at -= len(last)
                    piece = shorter[last]
            found.append(piece)
            at = end
        return found

    def space_run(self, count: int) -> list[int]:
        """Ids of a run of spaces: neighbours merge from the left whenever the vocabulary has their joined length."""
        parts: list[int] = []
        for _ in range(count):
            parts.append(1)
            while len(parts) > 1 and parts[-2] + parts[-1] in self.spaces:
                parts[-2:] = [parts[-2] + parts[-1]]
        return [self.ids[SPACE * n] for n in parts]

    def part(self, text: str) -> tuple[int, ...]:
        """Ids of a part of a text."""
        if text.endswith(SPACE) or text.startswith(SPACE * 2):
            bare = text.lstrip(SPACE)
            spaces = len(text) - len(bare)
            # runs of spaces merge last: the word takes one if it can
            ids = self.part(SPACE + bare) if bare else (self.ids[SPACE],)
            alone = ids[0] == self.ids[SPACE]
            return (*self.space_run(spaces - 1 + alone), *ids[alone:])
        if self.alphabet.issuperset(text):
            return tuple(map(self.ids.__getitem__, self.cover(text)))
        ids = []
        for known, run in groupby(text, self.alphabet.__contains__):
            run = "".join(run)
            ids += map(self.ids.__getitem__, self.cover(run)) if known else map(self.bytes.__getitem__, run.encode())
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; none for an empty one."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.parts.__getitem__, _PARTS.findall(marked))))


class Decoder:
    """Decodes single lists of ids with a model."""

    def __init__(self, model: PieceModel):
        surface = {"control": lambda p: b"", "unknown": lambda p: model.unknown_text.encode(), "byte": lambda p: bytes([int(p[1:-1], 16)])}
        self.surfaces = [surface.get(kind, lambda p: p.replace(SPACE, " ").encode())(p) for p, kind in zip(model.pieces, model.kinds)]
        self.texts = [kind == "text" for kind in model.kinds]
        self.marks = {i for i, kind in enumerate(model.kinds) if kind in ("control", "unknown")}

    def decode(self, ids: list[int]) -> str:
        """The text of any ids. Bytes that form no character become U+FFFD, one each."""
        surfaces = [self.surfaces[i] for i in ids]
        first = next((n for n, surface in enumerate(surfaces) if surface), 0)
        if surfaces and self.texts[ids[first]]:
            surfaces[first] = surfaces[first].removeprefix(b" ")
        if self.marks.isdisjoint(ids):
            return b"".join(surfaces).decode("utf-8", "one-for-each-byte")
        # bytes on both sides of a mark don't form a character together
        runs = groupby(zip(ids, surfaces), lambda pair: pair[0] in self.marks)
        return "".join(b"".join(s for _, s in run).decode("utf-8", "one-for-each-byte") for _, run in runs)


codecs.register_error("one-for-each-byte", lambda e: ("�", e.start + 1))


@lru_cache(1)
def _encoder(model: PieceModel) -> Encoder:
    return Encoder(model)


@lru_cache(1)
def _decoder(model: PieceModel) -> Decoder:
    return Decoder(model)


def _lists(values: array, ends: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32)) if values else pa.array([], pa.int32()))


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col``, an array of int, in place of any column of that name.

    They are those of the model's own library, without ids for begin and end. A null or empty text has none.
    """

    def encode(column: pa.Array) -> pa.Array:
        encoder, ids, ends = _encoder(model), array("i"), [0]
        for _, _, texts in chunks(column):
            for text in texts:
                ids.extend(encoder.encode(text))
                ends.append(len(ids))
        return _lists(ids, ends)

    # not repeated for each use of the column
    return docs.withColumn(ids_col, F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text_col).cast("string")))


def decode_ids(docs: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each array of ids in ``text_col``, in place of any column of that name.

    A null array gives a null text. Ids outside the vocabulary raise an error.
    """

    def decode(column: pa.Array) -> pa.Array:
        decoder, texts = _decoder(model), []
        for begin in range(0, len(column), 100):
            part = column.slice(begin, 100)
            ids, ends = part.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())
            found = [decoder.decode(of_text.tolist()) for of_text in np.split(ids, ends[:-1])]
            texts.append(pa.array(found, pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False)))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return docs.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(ids_col).cast("array<int>")))
