"""Packing token streams into training sequences of one fixed length.

Every document is tokenized once and cut: whole windows fill sequences of their
own, and what is left over is packed with other leftovers.  Karmarkar-Karp
differencing does that: it keeps merging the two partial partitions with the
widest spread, the fullest windows of one onto the emptiest of the other, until
one partition into near-equal windows is left.  If a window then exceeds the
sequence length, the window count rises and the block is packed again.

Each task packs the rows it reads, block by block, so nothing is shuffled and
memory does not depend on the size of the table.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.sources.tables import table_path

SEQUENCE = 1024
#: Windows' worth of leftover tokens that are packed together.
BLOCK = 128
#: Every so many leftovers, one is cut into ever smaller halves that even out the windows.
HALVE_EVERY = 4
SMALLEST_HALF = 4
#: Words whose ids a task remembers at most, and the longest one it keeps.
CACHE_WORDS, CACHE_CHARS = 500_000, 64
END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer(dict):
    """Token ids of a byte-level vocabulary, remembered word by word.

    No token crosses the border between a word and the single space before the
    next one, so words can be looked up on their own.  Texts with a space
    between other white space are encoded whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
        )
        self.crowded = re.compile(r"\s (?:\s|\Z)")

    def __missing__(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        found = array("I", ids).tobytes()
        if len(self) < CACHE_WORDS and len(text) <= CACHE_CHARS:
            self[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if "\0" in text or self.crowded.search(text):
            return self.__missing__(text)
        return b"".join([self[word] for word in text.replace(" ", "\0 ").split("\0")])


def difference(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Window of each item after multiway differencing, and the fullest window's size.

    A partial partition is a descending array of window sums (absent windows
    are empty) with the node each sum belongs to; merged sums become the parent
    of both nodes, so the items' windows are read off at the end.
    """
    children: list[tuple[np.ndarray, np.ndarray, int]] = []
    nodes = len(sizes)
    serial = count(nodes)  # breaks ties between equal spreads
    heap = [(-size, i, np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, owners = heapq.heappop(heap)
        _, _, more, others = heap[0]
        shared = max(0, len(sums) + len(more) - windows)
        alone, rest = len(sums) - shared, len(more) - shared
        merged = np.concatenate([sums[:alone], sums[alone:] + more[rest:][::-1], more[:rest]])
        parents = np.concatenate([owners[:alone], np.arange(nodes, nodes + shared), others[:rest]])
        if shared:
            children.append((owners[alone:], others[rest:][::-1], nodes))
            nodes += shared
        order = np.argsort(-merged, kind="stable")
        merged, parents = merged[order], parents[order]
        spread = merged[0] - (merged[-1] if len(merged) == windows else 0)
        heapq.heapreplace(heap, (-int(spread), next(serial), merged, parents))
    _, _, sums, owners = heap[0]
    window = np.zeros(nodes, np.int64)
    window[owners] = np.arange(len(owners))
    for left, right, parent in reversed(children):
        window[left] = window[right] = window[parent : parent + len(left)]
    return window[: len(sizes)], int(sums[0])


def pack(sizes: list[int], capacity: int) -> np.ndarray:
    """Window of each item so that no window exceeds ``capacity``.

    Starts with as few windows as could hold the items and adds windows while
    the fullest one is too full.  No item may exceed the capacity.
    """
    windows, step = -(-sum(sizes) // capacity), 1
    while True:
        window, fullest = difference(sizes, windows)
        if fullest <= capacity:
            return window
        windows, step = windows + step, 2 * step


def cuts(tokens: int, sequence: int, halve: bool) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: whole windows, then the leftover."""
    whole = tokens - tokens % sequence
    pieces = [(start, sequence) for start in range(0, whole, sequence)]
    start = whole
    while halve and tokens - start >= 2 * SMALLEST_HALF:
        half = (tokens - start + 1) // 2
        pieces.append((start, half))
        start += half
    return pieces + ([(start, tokens - start)] if tokens > start else [])


def pack_documents(docs: DataFrame, ranks_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``ranks_path`` is a vocabulary file of token ranks, read on the driver.
    Every document gets id 0 as its last token, so a null or empty text is one
    token long.  ``start`` counts its document's tokens before the piece and
    ``offset`` its sequence's.  Repeated rows are packed separately.  Read
    ``docs`` from a stored table: a repeated task then packs the same rows the
    same way.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks)
        next_id = TaskContext.get().partitionId() << 33
        names = [part.split()[0] for part in PIECES_SCHEMA.split(", ")]
        full: list[tuple] = []
        left: list[tuple] = []
        leftover = seen = 0

        def emit(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_id, full, left, leftover
            rows = [(*piece, next_id + i, 0) for i, piece in enumerate(full)]
            next_id, full = next_id + len(full), []
            if left and (final or leftover >= BLOCK * sequence):
                window = pack([piece[2] for piece in left], sequence)
                offsets = [0] * (int(window.max()) + 1)
                for piece, at in zip(left, window.tolist()):
                    rows.append((*piece, next_id + at, offsets[at]))
                    offsets[at] += piece[2]
                next_id, left, leftover = next_id + len(offsets), [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + bytes(4)
                tokens, seen = len(ids) // 4, seen + 1
                for start, length in cuts(tokens, sequence, seen % HALVE_EVERY == 0):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    piece = (doc_id.as_py(), start, length, crc, tokens)
                    if length == sequence:
                        full.append(piece)
                    else:
                        left.append(piece)
                        leftover += length
                if leftover >= BLOCK * sequence or len(full) >= 10_000:
                    yield from emit(False)
        yield from emit(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(place, PIECES_SCHEMA)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, default_ranks())


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
