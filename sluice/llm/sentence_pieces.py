"""Exact sentencepiece encoding by backtracking, and decoding.

Merging a whole text pair by pair needs a priority queue.  The result can be
had in one run over the text instead: a row of pieces is the outcome of the
merges exactly if every two neighbours, merged anew on their own, come out as
the same two pieces.  So an Aho-Corasick automaton gives the pieces that start
at each position, the longest one that fits its left neighbour is taken, and
when none fits the last piece is given up.  Positions from which no way leads on
are marked in a bit field and never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.columns import chunks, id_and_text
from sluice.llm.unit_cache import LETTERS, UnitCache
from sluice.sources.tables import read_table

_SPACE = "▁"
_MARKS = ",.;:!?*$%&#|"
_MOST_PAIRS = 400_000


class PieceEncoder:
    """Encodes with a sentencepiece BPE model that falls back to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kinds = spec.SentencePiece
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("a BPE model with byte fallback is needed")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        self.library = SentencePieceProcessor(model_proto=model)
        form = spec.normalizer_spec
        self._plain = form.name == "identity" and form.add_dummy_prefix and form.escape_whitespaces and not (
            form.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix
        )
        self.ends = self.library.bos_id(), self.library.eos_id()
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self._scores = {p: spec.pieces[i].score for p, i in self._ids.items()}
        self._bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._starts = ahocorasick.Automaton()
        for piece in self._ids:
            self._starts.add_word(piece, piece)
        self._starts.make_automaton()
        self._pairs: dict[tuple[str, str], bool] = {}
        self._units = UnitCache(self._encode_unit)
        self._cut = self._unit_pattern()

    def _unit_pattern(self) -> re.Pattern | None:
        """Splits a text where no piece of the model reaches across."""
        inside = {pair for p in self._ids for pair in zip(p, p[1:])}
        if any(b == _SPACE != a for a, b in inside):
            return None
        letter = re.compile(f"[{LETTERS}]")
        marks = "".join(m for m in _MARKS if not any(b == m and letter.match(a) for a, b in inside))
        words = f"{_SPACE}*[{LETTERS}]+(?=[{re.escape(marks)}])|" if marks else ""
        if any("\n" in pair for pair in inside):
            return re.compile(f"{words}{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
        return re.compile(f"\n|{words}{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+")

    def _merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost of equals, until none is left."""
        parts, score = list(text), self._scores.get
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        """Whether the two stay as they are when merged anew; ``left`` may be empty."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= _MOST_PAIRS:
                self._pairs.clear()
            known = self._pairs[left, right] = self._merge(left + right) == ([left, right] if left else [right])
        return known

    def _split(self, unit: str) -> list[str]:
        pieces, at = [], 0
        for end, piece in self._starts.iter_long(unit):  # the longest from the left, as long as they fit
            if at + len(piece) != end + 1 or not self._fit(pieces[-1] if pieces else "", piece):
                break
            pieces.append(piece)
            at = end + 1
        if at == len(unit):
            return pieces
        options: list[list[str]] = [[] for _ in unit]  # pieces by start, the shortest first
        for end, piece in self._starts.iter(unit):
            options[end + 1 - len(piece)].append(piece)
        for i, found in enumerate(options):
            if not found or len(found[0]) > 1:
                found.insert(0, unit[i])  # a character that is no piece
        failed, tried = bytearray(len(unit) // 8 + 1), [1] * len(pieces) + [0]
        while at < len(unit):
            left, found = pieces[-1] if pieces else "", options[at]
            for n in range(tried[-1], len(found)):
                piece = found[-1 - n]
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and self._fit(left, piece):
                    tried[-1] = n + 1
                    pieces.append(piece)
                    tried.append(0)
                    at = end
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                tried.pop()
                at -= len(pieces.pop())
        return pieces

    def _encode_unit(self, unit: str) -> list[int]:
        ids: list[int] = []
        for piece in self._split(unit):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._bytes[b] for b in piece.encode())
        return ids

    def encode(self, text: str) -> bytes:
        """Ids with those of begin and end, as little-endian unsigned 32-bit integers."""
        if self._plain:
            form = _SPACE + text.replace(" ", _SPACE) if text else ""
        else:
            form = self.library.normalize(text)
        units = self._cut.findall(form) if self._cut else [form] if form else []
        first, last = (np.array([i], "<u4").tobytes() for i in self.ends)
        return first + self._units.join(units) + last


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``(id, ids)`` and, with ``decode``, the text that the ids give back.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end ids.
    A null or empty text has these two alone.  Every row gives one row, repeated
    ones and those with a null id too.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = id_and_text(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in chunks(batches, limit=1 << 20):
            ids = [encoder.encode(t) for t in batch.column("text").to_pylist()]
            columns = {"id": batch.column("id"), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([encoder.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(id, text)`` from the ``ids`` that :func:`encode_documents` gives; null ids give a null text."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(model.value).library
        for batch in batches:
            texts = [None if x is None else library.decode(np.frombuffer(x, "<u4").tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text": pa.array(texts, pa.string())})

    return encoded.select("id", "ids").mapInArrow(run, f"id {encoded.schema['id'].dataType.simpleString()}, text string")


def piece_encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path, decode=True)
    return found.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
