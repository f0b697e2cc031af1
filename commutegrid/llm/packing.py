"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import re
from array import array

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# How the vocabulary's byte-pair merges split a text into words, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# White space so long that the pattern's search for its end would run out of stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")
SEPARATOR = 0


def encoder(ranks: str):
    """A function from text to token ids, for a file of byte-pair ranks."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {SPECIAL: len(merges)}
    coding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=special)
    spaces = None

    def short(text: str) -> list[int]:
        return coding.encode(text, allowed_special="all") if SPECIAL in text else coding.encode_ordinary(text)

    def encode(text: str) -> list[int]:
        nonlocal spaces
        ids, start = [], 0
        for long in LONG_SPACE.finditer(text):
            # Of white space before a word, the last character belongs to what follows.
            final = long.end() == len(text) or text.startswith(SPECIAL, long.end())
            end = long.end() - (not final)
            spaces = spaces or tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=merges, special_tokens=special)
            ids += short(text[start:long.start()]) + spaces.encode_ordinary(text[long.start():end])
            start = end
        return ids + short(text[start:]) if start else short(text)

    return encode


class OpenBins:
    """Online best fit with a fixed number of open bins.

    Bit ``n`` of ``rooms`` is set while an open bin has ``n`` free places, so the tightest bin that fits is the lowest
    set bit from the wanted length on.  When all bins are open and none fits, the fullest one closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.rooms, self.bins = 0, [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        self.open -= 1
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.rooms ^= 1 << room
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of that length (1 to the capacity)."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, number = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            self.bins[left].append(number)
            self.rooms |= 1 << left
            self.open += 1
        return number, self.capacity - room


def packed(docs: DataFrame, ranks: str, capacity: int = 2048, open_bins: int = 4096, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    A document is its tokens and a closing separator; a null text is an empty one.  Only a document longer than
    ``capacity`` is cut, so that all its pieces but the first are full.  ``ids`` holds a piece's tokens as little-endian
    32-bit numbers.  Texts may be of any length, and so may white space in them.  Every task packs the documents it reads, so nothing is shuffled, and keeps at most ``open_bins``
    unfinished sequences; ``sequence_id`` is unique over all tasks.
    """
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind)] + T._parse_datatype_string(
        "piece int, start long, length long, sequence_id long, offset long, ids binary").fields)
    names, key_type = schema.names, to_arrow_type(kind)
    types = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches):
        encode, bins = encoder(ranks), OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for name, value in zip(*(column.to_pylist() for column in batch.slice(at, 256).columns), strict=True):
                    ids = array("I", encode(value or ""))
                    ids.append(SEPARATOR)
                    start, end, piece = 0, len(ids) % capacity or capacity, 0
                    while start < len(ids):
                        number, offset = bins.place(end - start)
                        rows.append((name, piece, start, end - start, first + number, offset, ids[start:end].tobytes()))
                        start, end, piece = end, end + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(key, text).mapInArrow(run, schema)
