"""Tokenize texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

BPE merging is by far the most expensive step of tokenization, and words repeat across a corpus.
Texts are therefore split at boundaries that no token can span, and each worker caches the ids of
the resulting pieces. The output is identical to encoding each text whole.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.word_hashes import combine_hashes
from shelfcast.llm.workers import (
    to_binary_column,
    flatten_bytes,
    to_list_column,
    sizes_to_offsets,
    ragged_indices,
)

# About 40 bytes per entry. Above this limit, the least recently used half is evicted.
MAX_CACHED_PIECES = 1_500_000

PIECES_PER_CALL = 256

FILTER_HASH_BITS = 22

SPACES, PUNCTUATION = b" \n", b".,!?;:"

# Tokenizer steps that are known to process the text on each side of a split independently.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(
            spark.sparkContext.broadcast(path.read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with ``end_id`` after each text."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))


class PieceEncoder:
    """Encodes texts as cached pieces, or whole if splitting is not known to be safe."""

    def __init__(self, definition: str, capacity: int = MAX_CACHED_PIECES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_splitting(json.loads(definition))
        self._capacity = capacity
        self._pieces = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.uint32)
        self._hashes = np.zeros(0, np.uint32)
        self._idle_batches = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._may_cut:
            return self._tokenize(texts)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _token_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_column(data, boundaries).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, tokenizing and caching any misses."""
        # Prefilter the cache by the batch's hashes so that few entries need a byte comparison.
        hashes = _hash_pieces(pieces)
        hash_filter = np.zeros(1 << FILTER_HASH_BITS, bool)
        hash_filter[hashes] = True
        candidate_slots = np.flatnonzero(hash_filter.take(self._hashes))
        candidates = to_binary_column(*self._pieces.filled()).take(candidate_slots)
        match_idx = pc.index_in(pieces, value_set=candidates).fill_null(-1)
        slots = np.append(candidate_slots, -1)[match_idx.to_numpy()]
        new_pieces = pieces.filter(slots < 0)
        new_ids = self._tokenize(new_pieces.cast(pa.string()))

        self._hashes = np.append(self._hashes, hashes[slots < 0])
        slots[slots < 0] = len(self._pieces) + np.arange(len(new_pieces))
        self._pieces.extend(*flatten_bytes(new_pieces))
        self._ids.extend(*new_ids)
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(new_pieces)))
        self._idle_batches[slots] = 0
        ids = to_list_column(*self._ids.filled()).take(slots)
        self._forget_oldest()
        return ids

    def _forget_oldest(self) -> None:
        while (
            len(self._pieces) > self._capacity
            or self._pieces.n_values > 20 * self._capacity
        ):
            recent_slots = np.argsort(self._idle_batches)[: len(self._pieces) // 2]
            self._pieces.keep(recent_slots)
            self._ids.keep(recent_slots)
            self._hashes, self._idle_batches = (
                self._hashes[recent_slots],
                self._idle_batches[recent_slots],
            )

    def _tokenize(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for start in range(0, len(pieces), PIECES_PER_CALL):
            chunk = pieces[start : start + PIECES_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(chunk)
            ).tolist()
        return np.array(ids, np.uint32), sizes_to_offsets(sizes)


class _RaggedBuffer:
    """A growable ragged array that over-allocates to avoid a full copy on every append."""

    def __init__(self, dtype: type) -> None:
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(1, np.int32)
        self._n_runs = 0

    def __len__(self) -> int:
        return self._n_runs

    @property
    def n_values(self) -> int:
        return int(self._offsets[self._n_runs])

    def filled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the values and offsets, valid until the buffer is next modified."""
        return self._values[: self.n_values], self._offsets[: self._n_runs + 1]

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._values = _written(self._values, self.n_values, values)
        self._offsets = _written(self._offsets, self._n_runs, offsets + self.n_values)
        self._n_runs += len(offsets) - 1

    def keep(self, indices: np.ndarray) -> None:
        retained, self._n_runs = to_list_column(*self.filled()).take(indices), 0
        self.extend(retained.values.to_numpy(), retained.offsets.to_numpy())


def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    stop = start + len(values)
    if stop > len(buffer):
        buffer, old_buffer = np.empty(2 * stop, buffer.dtype), buffer
        buffer[:start] = old_buffer[:start]
    buffer[start:stop] = values
    return buffer


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    """Compute a cheap hash of each non-empty piece by summing its (byte, position) hashes."""
    data, offsets = flatten_bytes(pieces)
    positions = ragged_indices(np.diff(offsets))[1].astype(np.uint64)
    sums = np.add.reduceat(
        combine_hashes(positions << np.uint64(8) | data, positions), offsets[:-1]
    )
    return (sums >> np.uint64(64 - FILTER_HASH_BITS)).astype(np.uint32)


def _supports_splitting(definition: dict) -> bool:
    def get_steps(name: str, steps_key: str) -> list[dict]:
        return (
            definition[name].get(steps_key, [definition[name]])
            if definition.get(name)
            else []
        )

    delimiters = set((SPACES + PUNCTUATION).decode())
    return (
        all(
            step in LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in WORD_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or delimiters & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the safe split points in UTF-8 data.

    These are a space or newline after a visible character, and punctuation after a Latin letter.
    """
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(SPACES)], byte_classes[list(PUNCTUATION)] = 1, 2
    positions = np.flatnonzero(byte_classes[data] > 0)
    padded = np.pad(data, (3, 0))
    prev1 = padded[positions + 2]
    prev2 = padded[positions + 1]
    prev3 = padded[positions]

    is_ascii_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter = is_ascii_letter | (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    # Non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        byte_classes[data[positions]] == 1, is_visible, is_letter
    )
    return is_boundary
