"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is the composition of three parts. The normaliser writes a space as the mark U+2581 and puts one in front
of the text. The lexicon has an arc for every piece, and for a character without a piece a chain of arcs for its bytes.
The weights are tropical: a piece may follow another at no cost if merging their joined text by rank gives back just
these two, else at infinite cost. The one path of finite weight is the segmentation that merging by rank gives.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

MARK = "▁"
# Workers live on after a job and keep what they remember, so this is kept small beside the memory of a task.
TEXTS, PAIRS = 1 << 16, 1 << 18  # texts between spaces, twice over, and pairs of pieces that a worker remembers


class PieceTransducer:
    """Encoder and decoder for one model file with byte fallback and ranked merges."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.bytes_of = [b""] * len(size)
        self.byte_ids = {}
        self.ids, self.scores = {}, {}
        for i in size:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
        self.names = {i: piece for piece, i in self.ids.items()}
        # A text is cut where no piece reaches across: before a mark, unless a piece has one inside, and around
        # characters that are only ever pieces of their own.
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        inside = any(MARK in piece.lstrip(MARK) for piece in self.ids)
        letters = "".join(re.escape(c) for c in sorted(joined - (set() if inside else {MARK})))
        self.cut = re.compile(f"{MARK}*[{letters}]+|{MARK}+|." if letters else ".", re.DOTALL).findall
        # The lexicon's arcs. A character that only longer pieces have is an arc of its bytes.
        lexicon = ahocorasick.Automaton()
        for c in joined:
            lexicon.add_word(c, (-1, 1))
        for piece, i in self.ids.items():
            lexicon.add_word(piece, (i, len(piece)))
        lexicon.make_automaton()
        self.arcs = lexicon.iter
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by rank, best first and leftmost among equals, until no merge is left."""
        parts, score, never = list(text), self.scores.get, float("-inf")
        joins = [score(a + b, never) for a, b in itertools.pairwise(parts)]
        while joins and (best := max(joins)) > never:
            k = joins.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del joins[k]
            for i in range(max(0, k - 1), min(k + 1, len(joins))):
                joins[i] = score(parts[i] + parts[i + 1], never)
        return parts

    def follows(self, left: int, right: int) -> bool:
        """Whether the arc from one piece to the next has finite weight."""
        if (fits := self.pairs.get((left, right))) is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            a, b = self.names[left], self.names[right]
            fits = self.pairs[left, right] = self.merged(a + b) == [a, b]
        return fits

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the path of finite weight through a part of a normalised text.

        Every prefix has one such path, so a position needs only its last piece, or -1 for the bytes of a character. Arcs
        come by their ends, the longest first.
        """
        if len(text) == 1:
            return [self.ids[text]] if text in self.ids else [self.byte_ids[b] for b in text.encode()]
        pairs, follows = self.pairs.get, self.follows
        last: list[int | None] = [-1] + [None] * len(text)
        begin = [0] * (len(text) + 1)
        for at, (piece, size) in self.arcs(text):
            end = at + 1
            if last[end] is None and (before := last[end - size]) is not None:
                if before < 0 or piece < 0 or (fits := pairs((before, piece))) or (fits is None and follows(before, piece)):
                    last[end], begin[end] = piece, end - size
        path, end = [], len(text)
        while end:
            if last[end] == -1:
                path.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode()))
            else:
                path.append(last[end])
            end = begin[end]
        return path[::-1]

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; an empty text has none."""
        if not text:
            return []
        known, ids = self.known, []
        for part in self.cut(MARK + text.replace(" ", MARK)):
            found = known.get(part)
            if found is None:
                found = self.older.get(part)
                if found is None:
                    found = self.shortest_path(part)
                if len(part) < 64:
                    if len(known) >= TEXTS:
                        # Texts that are met again before the next change stay known; rare ones go.
                        self.older, self.known = known, {}
                        known = self.known
                    known[part] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell. Bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join([self.bytes_of[i] for i in ids]).decode(errors="replace")[1:]


_loaded: dict[str, PieceTransducer] = {}


def load(model_name: str) -> PieceTransducer:
    """The transducer of a model file that the session has sent to its workers; compiled once in each worker."""
    path = SparkFiles.get(model_name)
    if path not in _loaded:
        _loaded[path] = PieceTransducer(path)
    return _loaded[path]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text of `docs` (doc_id, text; other columns are ignored) with a SentencePiece model file.

    Returns one row per input row: doc_id, n_pieces, pieces (ids) and exact (the ids decode to the text; false only if the
    text has the character U+2581, which the format cannot tell from a space). Null and empty texts have no pieces.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(name)
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [model.encode(t) for t in texts]
                exact = [model.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, ids), pa.int32()), pa.array(ids, pa.list_(pa.int32())), pa.array(exact)],
                    ["doc_id", "n_pieces", "pieces", "exact"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(encode, "doc_id long, n_pieces int, pieces array<int>, exact boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn `pieces` back into texts: doc_id, text. Null pieces give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(name)
        for batch in batches:
            texts = [model.decode(ids or []) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")
