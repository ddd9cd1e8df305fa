"""Texts of a batch as flat NumPy arrays: bytes, words, hashes and runs.

A batch of texts is one array of UTF-8 bytes plus the offset of each text.  Words are found with
a table of 256 flags that says which bytes belong to a word; every pattern used here puts all
bytes of non-ASCII characters inside words, so working on bytes gives the same words as working
on characters.  Costs are a few nanoseconds per byte, without a Python object per word.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
LONG_WORD = 256  # bytes; longer words are hashed one by one


def not_space() -> np.ndarray:
    """Word bytes of the pattern ``[^\\x20\\x09-\\x0D]+``."""
    inside = np.ones(256, dtype=bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def letters_digits() -> np.ndarray:
    """Word bytes of ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` on texts with A-Z lower-cased."""
    inside = np.zeros(256, dtype=bool)
    inside[0x30:0x3A] = inside[0x41:0x5B] = inside[0x61:0x7B] = inside[0x80:] = True
    return inside


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; null is an empty text."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.string())
    array = array.fill_null("").cast(pa.large_string())
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = array.buffers()
    offsets = np.frombuffer(at, np.int64)[array.offset:array.offset + len(array) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


class Words:
    """Words of a batch of texts.

    ``start`` and ``end`` are byte positions, ``first`` holds for each text the index of its
    first word (with one more entry for the end), ``hash`` a 64-bit hash of each word's bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        self.data, self.offsets = data, offsets
        inner = inside[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inner[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inner[1:]
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.start = np.flatnonzero(inner & ~before)
        self.end = np.flatnonzero(inner & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.hash = self._hashes()

    def __len__(self) -> int:
        return len(self.start)

    def _hashes(self) -> np.ndarray:
        length = self.end - self.start
        out = mix(length.astype(np.uint64) + np.uint64(BASE))
        if not len(length):
            return out
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
        todo = np.flatnonzero(length <= LONG_WORD)
        done = 0
        while len(todo):
            rest = length[todo] - done
            lane = eight[self.start[todo] + done] & masks[np.minimum(rest, 8)]
            out[todo] = mix(out[todo] * np.uint64(BASE) + lane)
            done += 8
            todo = todo[rest > 8]
        for i in np.flatnonzero(length > LONG_WORD):
            word = self.data[self.start[i]:self.end[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def ends_of_text(self) -> np.ndarray:
        """For each word, the index just past the last word of its text."""
        return np.repeat(self.first[1:], np.diff(self.first))


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of each stretch of bytes, going on from the checksums ``before``."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    length, flip = end - start, np.uint32(0xFFFFFFFF)
    out = np.full(len(start), before, np.uint32) ^ flip
    todo, done = np.flatnonzero((length > 0) & (length <= LONG_WORD)), 0
    while len(todo):
        state = out[todo]
        out[todo] = step[(state ^ data[start[todo] + done]) & 255] ^ (state >> 8)
        done += 1
        todo = todo[length[todo] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = zlib.crc32(data[start[i]:end[i]].tobytes(), int(out[i] ^ flip)) ^ 0xFFFFFFFF
    return out ^ flip


class Runs:
    """Hashes of any stretch of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers[:n], out=self.sums[1:])
        self.unshift = np.full(n + 1, INVERSE, dtype=np.uint64)
        self.unshift[0] = 1
        np.multiply.accumulate(self.unshift, out=self.unshift)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.unshift[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of each window of ``length`` values."""
        if len(self.sums) <= length:
            return np.empty(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.unshift[:-length])


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Flags of the positions below ``size`` that lie in any stretch ``[start, start + length)``."""
    depth = np.zeros(size + 1, dtype=np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:-1]) > 0


def string_array(data: np.ndarray, lengths: np.ndarray, binary: bool = False) -> pa.Array:
    """Arrow column of consecutive slices of ``data`` with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    kind = pa.BinaryArray if binary else pa.StringArray
    buffers = [pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    if binary:
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])
    return kind.from_buffers(len(lengths), *buffers)


def keep_bytes(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept bytes and how many each text keeps."""
    total = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=total[1:])
    return data[keep], np.diff(total[offsets])


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    data = np.concatenate([words.data, np.full(1, 32, np.uint8)])
    chosen = np.zeros(len(data), dtype=bool)
    depth = np.zeros(len(data) + 1, dtype=np.int8)
    kept = np.flatnonzero(keep)
    depth[words.start[kept]] += 1
    depth[words.end[kept]] -= 1
    chosen[:] = np.cumsum(depth[:-1], dtype=np.int8) > 0
    text = np.searchsorted(words.first, kept, side="right") - 1
    more = kept[:-1][text[:-1] == text[1:]]  # a kept word of the same text follows
    chosen[words.end[more]] = True
    data[words.end[more]] = 32
    offsets = words.offsets.copy()
    out, lengths = keep_bytes(data[:-1], offsets, chosen[:-1])
    return string_array(out, lengths)
