"""Exact SentencePiece encoding through a table of last tokens.

In a merge-type vocabulary every prefix of a text has one encoding, so one token
that ends it. An automaton lists the tokens that end at each position; the one
that fits behind the last token of the prefix before it is that token. Two tokens
fit if merging their joined text gives the two back. From the end of the text the
table then yields the ids backwards, in time linear in the text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tokens import tokenizer_file

PIECE_BPE = "piece_bpe_32k.model"
SPACE = "▁"
#: Segments kept by a worker; the store starts anew when it is full.
KEPT_SEGMENTS = 500_000
_SEGMENTS = re.compile(" *[^ \n]+| +|\n")
_MARKS = ".,;:!?%$#&*|)"


class PieceEncoder:
    """Ids of whole texts for one model; its segments' ids are kept and reused."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        self.begin, self.end = m.bos_id(), m.eos_id()
        self.bytes_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces: dict[str, tuple[float, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in range(m.get_piece_size()):
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i)):
                piece = m.id_to_piece(i)
                self.pieces[piece] = (m.get_score(i), i)
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        #: Neighbouring characters of some piece; a text can be cut between any others.
        self.neighbours = {p[k : k + 2] for p in self.pieces for k in range(len(p) - 1)}
        self.line_end_joins = any("\n" in p for p in self.neighbours) or any(
            p[1] == SPACE != p[0] for p in self.neighbours
        )
        self.fits: dict[tuple[str, str], bool] = {}
        self.kept: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The model's own rule: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                found = self.pieces.get(parts[k] + parts[k + 1])
                if found and (best is None or found[0] > best):
                    best, at = found[0], k
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        if left[-1] + right[0] not in self.neighbours:
            return True
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= 2 * KEPT_SEGMENTS:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == [left, right]
        return known

    def last_tokens(self, text: str) -> list[str]:
        """For each prefix but the empty one, the token that ends its encoding."""
        last: list[str] = [""] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):
            start = end + 1 - len(piece)
            if not last[end + 1] and (not start or self.compatible(last[start] or text[start - 1], piece)):
                last[end + 1] = piece
        return last

    def segment(self, text: str) -> bytes:
        last, ids, at = self.last_tokens(text), [], len(text)
        while at:
            piece = last[at] or text[at - 1]  # a character outside the vocabulary
            known = self.pieces.get(piece)
            if known:
                ids.append(known[1])
            else:
                ids.extend(self.bytes_ids[b] for b in reversed(piece.encode()))
            at -= len(piece)
        return np.array(ids[::-1], "<u4").tobytes()

    def _kept(self, raw: str) -> bytes:
        ids = self.kept.get(raw)
        if ids is None:
            letters = raw.rstrip(_MARKS)
            if letters.strip(" ") and letters != raw and letters[-1] + raw[len(letters)] not in self.neighbours:
                return self._kept(letters) + self._kept(raw[len(letters) :])
            if len(self.kept) >= KEPT_SEGMENTS:
                self.kept.clear()
            ids = self.kept[raw] = self.segment(raw.replace(" ", SPACE))
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text between the begin and end ids; a missing text is empty."""
        if not text:
            body = b""
        elif self.line_end_joins:
            body = self.segment(SPACE + text.replace(" ", SPACE))
        else:
            text = " " + text.replace(SPACE, " ")
            body = b"".join(map(self._kept, _SEGMENTS.findall(text)))
        return np.uint32(self.begin).tobytes() + body + np.uint32(self.end).tobytes()

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def piece_ids(text: Column | str, folder: str | None = None, name: str = PIECE_BPE) -> Column:
    """Packed little-endian 32-bit ids of ``text``, with begin and end ids."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_file(name, folder))
        return pa.array([encoder.encode(t) for t in texts.to_pylist()], pa.binary())

    return encode(text)


def piece_text(ids: Column | str, folder: str | None = None, name: str = PIECE_BPE) -> Column:
    """The text that packed ids stand for; missing ids give an empty text."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_file(name, folder))
        return pa.array([encoder.decode(i or b"") for i in packed.to_pylist()], pa.string())

    return decode(ids)


def piece_round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Each document's ids and the text they decode to: doc_id, ids, decoded.

    Repeated rows and repeated ids stay apart; other columns are ignored.
    """
    encoded = docs.select("doc_id", piece_ids("text", folder).alias("ids"))
    return encoded.withColumn("decoded", piece_text("ids", folder))
