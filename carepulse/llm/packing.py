"""Packing documents into training sequences of bounded length by online best fit.

Each task reads its documents once, encodes them and places every piece into the open sequence that
it fills best. Open sequences are kept in a bitset keyed by their free space, so the best one is found
by one shift; only a fixed number stays open, and the fullest closes first. Nothing is shuffled, and a
task holds no more than its open sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.tokens import byte_bpe_ids


class OpenSequences:
    """Sequences that still have room, by free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.count = capacity, most, 0
        self.free = 0  # bit n is set if a sequence with n free places is open
        self.by_free: dict[int, list[list]] = {}

    def add(self, length: int, piece: object) -> Iterator[list]:
        """Place a piece; gives the sequences that close."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, []
        sequence.append(piece)
        if room == length:
            yield sequence
            return
        if self.count == self.most:
            yield self._take((self.free & -self.free).bit_length() - 1)
        self.by_free.setdefault(room - length, []).append(sequence)
        self.free |= 1 << (room - length)
        self.count += 1

    def _take(self, room: int) -> list:
        sequence = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free ^= 1 << room
        self.count -= 1
        return sequence

    def close(self) -> Iterator[list]:
        for sequences in self.by_free.values():
            yield from sequences
        self.by_free, self.free, self.count = {}, 0, 0


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0, open_sequences: int = 256,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each sequence: sequence_id, ids, and pieces with their place in it.

    A document is the ids of its text and then ``end_id``, so a null or empty text is one id. Only a
    document longer than ``max_tokens`` is cut, into full pieces after a first one that may be shorter.
    ``pieces`` holds doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32
    (of its ids as little-endian unsigned 32-bit integers) and offset in the sequence. Every row is a
    document of its own, whether ids repeat or are null. An empty table gives no sequences.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"sequence_id long, ids array<int>, pieces array<struct<doc_id: {id_type}, piece: int, start: long, "
              "length: long, ids_crc32: long, offset: long>>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, closed = OpenSequences(max_tokens, open_sequences), []
        number, id_arrow = TaskContext.get().partitionId() << 32, pa.null()
        for batch in batches:
            id_arrow = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(byte_bpe_ids(text.as_py(), tokenizer), np.uint32(end_id))
                cuts = [0, *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    closed += bins.add(end - start, (doc_id, piece, start, ids[start:end]))
                if len(closed) >= 256:
                    yield _to_batch(closed, number, id_arrow)
                    number += len(closed)
                    closed = []
        closed += bins.close()
        if closed:
            yield _to_batch(closed, number, id_arrow)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


def _to_batch(sequences: list[list], number: int, id_type: pa.DataType) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    lengths = np.array([len(ids) for *_, ids in pieces], np.int64)
    each = np.cumsum([0, *map(len, sequences)])
    before = np.r_[0, np.cumsum(lengths)]
    fields = {
        "doc_id": pa.array([p[0] for p in pieces], id_type),
        "piece": pa.array([p[1] for p in pieces], pa.int32()),
        "start": pa.array([p[2] for p in pieces], pa.int64()),
        "length": pa.array(lengths),
        "ids_crc32": pa.array([zlib.crc32(p[3]) for p in pieces], pa.int64()),
        "offset": pa.array(before[:-1] - np.repeat(before[each[:-1]], np.diff(each))),
    }
    ids = pa.array(np.concatenate([p[3] for p in pieces]).view(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(number, number + len(sequences))),
        pa.ListArray.from_arrays(pa.array(before[each], pa.int32()), ids),
        pa.ListArray.from_arrays(pa.array(each, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields))),
    ], ["sequence_id", "ids", "pieces"])
