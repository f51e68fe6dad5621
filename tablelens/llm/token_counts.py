"""Exact token counts of whole texts by a finite-state transducer compiled from a BPE vocabulary.

Byte-pair encoding looks global, but a token sequence is the encoding of a word exactly if each pair of
neighbours is the encoding of its own text. So what a word's next byte does depends only on the
vocabulary prefixes that end here and the token before each: a finite state. Its transitions carry the
change of the token count. States are made when a text first reaches them and run for all words of a
block side by side. A word's end resets the state, so the words' maps from state to state are constant
and compose by a prefix sum over the block.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.words import text_blocks
from tablelens.llm.work_tables import short_batches
from tablelens.sources.tables import read_table

MAX_STATES = 120_000
MISSING = -128
SPACE, LETTER, NUMBER, OTHER = range(4)
UNICODE_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]  # after an apostrophe, each is a word of its own


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds[[c for c, k in enumerate(first) if k == "L"]] = LETTER
    kinds[[c for c, k in enumerate(first) if k == "N"]] = NUMBER
    kinds[UNICODE_SPACES] = SPACE
    return kinds


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class Transducer:
    """Counts the BPE tokens of words, for a vocabulary that marks word ends with a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        to_byte = byte_symbols()
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocab = {token: i for token, i in model["vocab"].items() if token not in self.special}
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        self.symbols: dict[int, tuple[int, ...]] = {}
        self.inner: list[dict[int, int]] = [{}]  # the prefix tree of all tokens
        self.token_at: dict[int, int] = {}
        self.ending: dict[tuple[int, int], int] = {}  # tokens that end a word, by the prefix before their last byte
        for token, number in vocab.items():
            closes = token.endswith(end) and token != end
            text = token.removesuffix(end) if closes else token
            parts = [*text[:-1], text[-1] + end * closes]
            self.symbols[number] = tuple(vocab[p] for p in parts)
            if self._encode(self.symbols[number]) != [number]:
                continue
            node = 0
            for c in text[:-1]:
                node = self._child(node, to_byte[c])
            if closes:
                self.ending[node, to_byte[text[-1]]] = number
            else:
                self.token_at[self._child(node, to_byte[text[-1]])] = number
        self.closers = {node for node, _ in self.ending}
        self.pairs: dict[tuple[int, int], bool] = {}
        self._restart()

    def _child(self, node: int, byte: int) -> int:
        if byte not in self.inner[node]:
            self.inner[node][byte] = len(self.inner)
            self.inner.append({})
        return self.inner[node][byte]

    def _encode(self, symbols: tuple[int, ...]) -> list[int]:
        """Plain byte-pair encoding: merge the pair of lowest rank, the leftmost first, until none is left."""
        out = list(symbols)
        while len(out) > 1:
            options = [(*self.merges[pair], k) for k, pair in enumerate(zip(out, out[1:], strict=False)) if pair in self.merges]
            if not options:
                break
            _, merged, k = min(options, key=lambda option: (option[0], option[2]))
            out[k : k + 2] = [merged]
        return out

    def _neighbours(self, a: int, b: int) -> bool:
        """Whether two tokens can follow each other in an encoding; a is -1 at a word's start."""
        if a < 0:
            return True
        if (a, b) not in self.pairs:
            self.pairs[a, b] = self._encode(self.symbols[a] + self.symbols[b]) == [a, b]
        return self.pairs[a, b]

    def _restart(self) -> None:
        """Forget all states but the start of a word."""
        self.items = [((0, -1, 0),)]
        self.numbers = {self.items[0]: 0}
        self.column = np.full(256, -1, np.int16)  # of the bytes seen so far
        self.bytes: list[int] = []
        self.next = np.full((1024, 64), -1, np.int32)
        self.change = np.zeros((1024, 64), np.int8)
        self.last = np.full((1024, 64), MISSING, np.int8)

    def _grow(self, states: int, columns: int) -> None:
        more = ((0, states), (0, columns))
        self.next = np.pad(self.next, more, constant_values=-1)
        self.change = np.pad(self.change, more)
        self.last = np.pad(self.last, more, constant_values=MISSING)

    def _step(self, state: int, column: int) -> None:
        """Make one transition. A state's items are (prefix node, token before the prefix, count before it)."""
        items, found, byte = [], None, self.bytes[column]
        for node, before, count in self.items[state]:
            child = self.inner[node].get(byte)
            if child is None:
                continue
            items.append((child, before, count))
            token = self.token_at.get(child)
            if found is None and token is not None and self._neighbours(before, token):
                found = token, count + 1
        token, change = found
        key = tuple(sorted([(0, token, 0), *((n, b, c - change) for n, b, c in items if self.inner[n] or n in self.closers)]))
        if key not in self.numbers:
            self.numbers[key] = len(self.items)
            self.items.append(key)
            if len(self.items) > len(self.next):
                self._grow(len(self.next) // 2, 0)
        self.next[state, column], self.change[state, column] = self.numbers[key], change

    def _close(self, state: int, column: int) -> None:
        """Make the transition on a word's last byte, which has tokens of its own."""
        byte = self.bytes[column]
        for node, before, count in self.items[state]:
            token = self.ending.get((node, byte))
            if token is not None and self._neighbours(before, token):
                self.last[state, column] = count + 1
                return
        raise ValueError(f"no token ends a word with byte {byte}")

    @staticmethod
    def _make(rule: Callable[[int, int], None], states: np.ndarray, columns: np.ndarray, missing: np.ndarray) -> None:
        for pair in np.unique(states[missing].astype(np.int64) << 8 | columns[missing]).tolist():
            rule(pair >> 8, pair & 255)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word, given as byte spans; all words advance by one byte at a time."""
        if len(self.items) > MAX_STATES:
            self._restart()
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0)).tolist():
            self.column[byte] = len(self.bytes)
            self.bytes.append(byte)
        if len(self.bytes) > self.next.shape[1]:
            self._grow(0, len(self.bytes) - self.next.shape[1])
        data = self.column[data]
        order = np.argsort(starts - ends, kind="stable")
        starts, length = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
        for k in range(int(length[0]) if len(length) else 0):
            going, upto = np.searchsorted(-length, [-k - 2, -k - 1], side="right").tolist()
            s, column = state[:going], data[starts[:going] + k]
            self._make(self._step, s, column, self.next[s, column] < 0)
            total[:going] += self.change[s, column]
            state[:going] = self.next[s, column]
            s, column = state[going:upto], data[starts[going:upto] + k]
            self._make(self._close, s, column, self.last[s, column] == MISSING)
            total[going:upto] += self.last[s, column]
        out = np.empty(len(total), np.int64)
        out[order] = total
        return out


    def text_counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, as the vocabulary's own library counts them."""
        special = np.zeros(len(texts), np.int64)
        plain = []
        for k, text in enumerate(texts):
            for token in self.special:
                if token in text:
                    special[k] += text.count(token)
                    text = text.replace(token, " ")
            plain.append(text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        joined = "".join(plain)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum([len(t) for t in plain], dtype=np.int64)])
        starts, ends = word_spans(codes, first)
        width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        at = np.concatenate([[0], np.cumsum(width)])
        counts = self.counts(np.frombuffer(joined.encode(), np.uint8), at[starts], at[ends])
        upto = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, first)]
        return np.diff(upto) + special


def word_spans(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: runs of letters or of other signs, single numbers, and short endings like 's."""
    kind = character_kinds()[codes]
    n = len(codes)
    text_start = np.zeros(n + 1, bool)
    text_start[first] = True
    before = np.concatenate([[SPACE], kind[:-1]]) if n else kind
    before = np.where(text_start[:n], SPACE, before)
    start = (kind != SPACE) & ((kind != before) | (kind == NUMBER))
    marks = np.flatnonzero((codes == ord("'")) & start)
    padded = np.concatenate([codes, np.zeros(3, np.uint32)])
    text_end = first[np.searchsorted(first, marks, side="right")] if len(marks) else marks
    for ending in SHORT_ENDINGS:
        stop = marks + 1 + len(ending)
        hit = stop <= text_end
        for k, letter in enumerate(ending):
            hit &= padded[marks + 1 + k] == ord(letter)
        start[marks[hit] + 1] = False
        after = stop[hit]
        after = after[after < n]
        start[after[kind[after] != SPACE]] = True
    starts = np.flatnonzero(start)
    stops = np.flatnonzero(start | (kind == SPACE) | text_start[:n])
    return starts, np.append(stops, n)[np.searchsorted(stops, starts, side="right")]


@lru_cache(maxsize=1)
def transducer(path: str) -> Transducer:
    return Transducer(path)


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text of (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Null and empty texts have none. ``tokenizer_file`` is a byte-level BPE vocabulary with word ends,
    which every executor must find there. Begin and end tokens are not added; a special token's name
    inside a text counts as that token.
    """
    short_batches(docs)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(path)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                raw = block.data.tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)]
                tokens = machine.text_counts(texts)
                columns = [batch.column("doc_id").slice(block.first, len(block)), pa.array(np.diff(block.offsets)), pa.array(tokens), pa.array(tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048 tokens."""
    return token_counts(read_table(spark, folder, "documents"))
