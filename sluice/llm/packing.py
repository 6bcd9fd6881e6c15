"""Pack token sequences of documents into fixed training windows.

Each task reads its documents once and keeps a fixed number of open windows.
A document's full windows are cut off first.  What is left goes to the open
window with the least room that still holds it.  When none holds it and no
more may be opened, the fullest window is topped up with the head of the piece
and emitted, and the rest of the piece is placed again.  At the end of the
partition the leftovers are merged, and the one window that is still not full
is closed as sequences whose lengths are powers of two.  No sequence needs
padding, nothing is shuffled, and memory is bounded by the open windows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.columns import chunks, id_and_text
from sluice.llm.unit_cache import LETTERS, UnitCache
from sluice.sources.tables import read_table

# Unicode white space, as the split pattern of byte-level tokenizers sees it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(
    f" ?[{LETTERS}]+(?=[,.;:!?*$%&#|])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_LETTERS_ONLY = re.compile(f" ?[{LETTERS}]+")


class TokenIds:
    """Ids of whole texts as little-endian 32-bit bytes, with a cache of words.

    A byte-level tokenizer splits a text at white space, and between letters and
    punctuation, before it merges, so a text's ids are those of these units in a
    row.  Texts that hold an added token, and tokenizers that split in another
    way, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self._by_unit = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
        )
        self._added = [t["content"] for t in spec.get("added_tokens", [])]
        self._tokenizer = Tokenizer.from_str(definition)
        self._merges = self._tokenizer.model
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._units = UnitCache(self._encode_unit)

    def _encode_unit(self, unit: str) -> list[int]:
        if not _LETTERS_ONLY.fullmatch(unit):
            return self._tokenizer.encode(unit, add_special_tokens=False).ids
        # One word to the tokenizer, so only the merges are left to do.
        word = unit.replace(" ", "\u0120") if unit.isascii() else self._as_bytes.pre_tokenize_str(unit)[0][0]
        return [t.id for t in self._merges.tokenize(word)]

    def __call__(self, text: str) -> bytes:
        if not self._by_unit or any(t in text for t in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._units.join(_UNITS.findall(text))


@lru_cache(maxsize=1)
def _token_ids(definition: str) -> TokenIds:
    return TokenIds(definition)


class OpenWindows:
    """The open windows of one partition; closed ones are given to ``emit``.

    A piece is ``(doc, start, ids)`` with ``doc`` any object and ``ids`` an array.
    """

    def __init__(self, size: int, most: int, emit):
        self.size, self.most, self.emit = size, most, emit
        self.windows: list[tuple[int, list]] = []  # (room, pieces)

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.emit([(doc, start, ids[start : start + self.size])])
        if whole < len(ids):
            self._place((doc, whole, ids[whole:]))

    def _place(self, piece) -> None:
        while piece:
            need = len(piece[2])
            fits = [i for i, (room, _) in enumerate(self.windows) if room >= need]
            if fits:
                best = min(fits, key=lambda i: self.windows[i][0])
                piece = self._pour(best, piece)
            elif len(self.windows) < self.most:
                self.windows.append((self.size, []))
            else:
                piece = self._pour(min(range(len(self.windows)), key=lambda i: self.windows[i][0]), piece)

    def _pour(self, i: int, piece):
        """Put as much of the piece into window ``i`` as it holds; return the rest."""
        room, pieces = self.windows[i]
        doc, start, ids = piece
        pieces.append((doc, start, ids[:room]))
        self.windows[i] = (room - min(room, len(ids)), pieces)
        if self.windows[i][0] == 0:
            self.emit(self.windows.pop(i)[1])
        return (doc, start + room, ids[room:]) if len(ids) > room else None

    def close(self) -> None:
        """Merge what is left: the emptiest windows fill the fullest ones."""
        left = [p for _, pieces in sorted(self.windows, key=lambda w: w[0]) for p in pieces]
        self.windows, self.most = [], 1
        for piece in left:
            self._place(piece)
        pieces = self.windows.pop()[1] if self.windows else []
        total = sum(len(p[2]) for p in pieces)
        while total:
            part = 1 << (total.bit_length() - 1)
            total -= part
            self.windows, pieces, rest = [(part, [])], [], pieces
            for piece in rest:
                piece = self._pour(0, piece) if self.windows else piece
                if piece:
                    pieces.append(piece)


_SCHEMA = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 1024,
    open_windows: int = 32,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece of a document, saying where it lies in which sequence.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers.
    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of
    them with the closing ``end_id``.  ``offset`` is the place in the sequence.
    Every sequence holds ``window`` ids or a power of two.

    A null or empty text is a document with ``end_id`` alone; repeated rows are
    packed each; an empty table gives no rows.  Sequence ids are unique, and
    stable as long as the input is split in the same way.
    """
    if window < 1 or open_windows < 1:
        raise ValueError("window and open_windows must be at least 1")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = id_and_text(docs, id_col, text_col)
    schema = _SCHEMA.format(id=rows.schema["id"].dataType.simpleString())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closed = _token_ids(definition.value), []
        opened = OpenWindows(window, open_windows, closed.append)
        first = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        id_type = None
        for batch in chunks(batches, limit=1 << 20):
            id_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(encode(text) + end, "<u4")
                opened.add((key, len(ids)), ids)
            if closed:
                yield _rows(closed, first, id_type)
                first += len(closed)
                closed.clear()
        opened.close()
        if closed:
            yield _rows(closed, first, id_type)

    return rows.mapInArrow(run, schema)


def _rows(sequences: list[list], first: int, id_type: pa.DataType) -> pa.RecordBatch:
    out: list[tuple] = []
    for n, pieces in enumerate(sequences):
        offset = 0
        for (key, total), start, ids in pieces:
            out.append((key, start, len(ids), ids.tobytes(), total, first + n, offset))
            offset += len(ids)
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies after packing, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
