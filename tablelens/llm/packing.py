"""Token ids of documents, packed into rows of equal length for training."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.words import BYTE_VALUES, Block, text_blocks, word_hashes
from tablelens.llm.work_tables import short_batches
from tablelens.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN = 400_000
PACK_TOKENS = 4_000_000
BATCH_ROWS = 200

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
# First bytes of two-byte letters (U+00C0 to U+02FF); the white space beyond ASCII starts otherwise.
_WORD_START = _LETTER.copy()
_WORD_START[0xC3:0xCC] = True


class PieceEncoder:
    """Byte-level BPE ids of whole texts, encoding each distinct piece of text once.

    Texts are cut where the tokenizer's own pattern always cuts: before a space that a letter
    follows. So the pieces' ids, joined, are exactly the text's ids.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = max(ranks.values()) + 1
        self.token_bytes = np.zeros(self.end_of_text + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.texts, self.place = np.zeros(0, np.uint32), np.zeros(0, np.uint8), np.zeros((0, 2), np.int64)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        inner = data[starts] == 32  # others start a text and could merge with a neighbour
        joined = np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])
        starts, ends, hashes = starts[joined], ends[joined], hashes[joined]
        length = ends - starts
        upto = np.concatenate([[0], np.cumsum(length)])
        bytes_in_order = data[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], length)].tobytes()
        texts = [bytes_in_order[: upto[inner.sum()]]] + [bytes_in_order[i:j] for i, j in zip(upto[inner.sum() : -1].tolist(), upto[inner.sum() + 1 :].tolist(), strict=True)]
        ids = np.concatenate([self.encoding.encode_to_numpy(t.decode("utf-8"), disallowed_special=()).astype(np.uint32) for t in texts])
        first = np.searchsorted(np.concatenate([[0], np.cumsum(self.token_bytes[ids])]), upto)
        size = np.diff(first)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.known, self.ids = known[order], np.concatenate([self.ids, ids])
        self.place = np.concatenate([self.place, np.stack([len(self.texts) + upto[:-1], length], axis=1)])[order]
        self.texts = np.concatenate([self.texts, np.frombuffer(bytes_in_order, np.uint8)])

    def _known_as_they_are(self, data: np.ndarray, starts: np.ndarray, length: np.ndarray, which: np.ndarray) -> bool:
        """Whether all pieces equal the known ones byte for byte, and not only in their hashes."""
        start, known_length = self.place[which].T
        return np.array_equal(known_length, length) and np.array_equal(self.texts[np.arange(len(data)) + np.repeat(start - starts, length)], data)

    def _encode_each(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        texts = [block.data[a:b].tobytes().decode() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        ids = [self.encoding.encode_to_numpy(t, disallowed_special=()).astype(np.uint32) for t in texts]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and the index where each text's ids start (plus the total)."""
        data = block.data
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == 32) & _WORD_START[data[1:]]
        cut[block.offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashes = word_hashes(data, starts, ends, BYTE_VALUES)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        pieces, example = ranked[new], order[new]
        if len(self.known) > MAX_KNOWN:
            self._forget()
        at = np.searchsorted(self.known, pieces)
        missing = np.ones(len(pieces), bool) if len(self.known) == 0 else self.known[np.minimum(at, len(self.known) - 1)] != pieces
        if missing.any():
            self._learn(data, starts[example[missing]], ends[example[missing]], pieces[missing])
            at = np.searchsorted(self.known, pieces)
        which = np.empty(len(hashes), np.int64)
        which[order] = at[np.cumsum(new) - 1]
        if not self._known_as_they_are(data, starts, ends - starts, which):
            return self._encode_each(block)
        size = self.size[which]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.start[which] - upto[:-1], size)]
        return ids, upto[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


class BestFit:
    """Open rows by free space, in a segment tree over the possible amounts of space."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, space: int, change: int) -> None:
        node = self.leaves + space
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least free space that still holds ``length``, and that space."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Which pieces share a row: the longest first, each into the fullest row with room for it."""
    rows: list[list[int]] = []
    tree = BestFit(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        row, space = found or (len(rows), capacity)
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if space > length:
            tree.put(row, space - length)
    return rows


ROW_SCHEMA = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>, n_tokens int"
)


def _packed(ids: list[np.ndarray], docs: list, capacity: int, padding: int) -> Iterator[pa.RecordBatch]:
    pieces = [(d, at, tokens[at : at + capacity]) for d, tokens in zip(docs, ids, strict=True) for at in range(0, len(tokens), capacity)]
    rows = best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), capacity)
    for first in range(0, len(rows), BATCH_ROWS):
        columns: list[list] = [[] for _ in range(6)]
        for row in rows[first : first + BATCH_ROWS]:
            parts = [pieces[i] for i in row]
            lengths = [len(p[2]) for p in parts]
            used = sum(lengths)
            matrix = np.full(capacity, padding, "<u4")
            matrix[:used] = np.concatenate([p[2] for p in parts])
            places = np.concatenate([*map(np.arange, lengths), np.zeros(capacity - used)]).astype("<u4")
            values = matrix.tobytes(), places.tobytes(), np.cumsum([0, *lengths]).tolist(), [p[0] for p in parts], [p[1] for p in parts], used
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()
        names = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def packed_rows(docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the token ids of all texts into rows of ``capacity`` ids.

    docs: doc_id, text. Every non-empty text is encoded whole and followed by an end-of-text id; longer
    ones continue in further segments, so that joining a document's segments by doc_offsets gives all its
    ids. A row holds little-endian 32-bit input_ids (padded with end-of-text) and position_ids (from 0 in
    each segment), cu_seqlens (where its segments start and end), doc_ids and doc_offsets of the
    segments, and n_tokens, the ids before the padding. Each task packs what it has read, PACK_TOKENS
    at a time. Null and empty texts take no room. ``tokenizer_file`` holds a byte-level BPE vocabulary
    as ranks; every executor must find it there.
    """
    short_batches(docs)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        end = np.array([encoder.end_of_text], np.uint32)
        waiting, docs_waiting, tokens = [], [], 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, first = encoder.encode(block)
                for k, doc in enumerate(batch.column("doc_id").slice(block.first, len(block)).to_pylist()):
                    if first[k + 1] > first[k]:
                        waiting.append(np.concatenate([ids[first[k] : first[k + 1]], end]))
                        docs_waiting.append(doc)
                tokens += len(ids)
                if tokens >= PACK_TOKENS:
                    yield from _packed(waiting, docs_waiting, capacity, encoder.end_of_text)
                    waiting, docs_waiting, tokens = [], [], 0
        if waiting:
            yield from _packed(waiting, docs_waiting, capacity, encoder.end_of_text)

    return docs.select("doc_id", "text").mapInArrow(run, ROW_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training rows of 2,048 token ids."""
    return packed_rows(read_table(spark, folder, "documents"))
