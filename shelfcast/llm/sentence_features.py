"""Vectorized sentence splitting and word hashing for a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.word_hashes import combine_hashes
from shelfcast.llm.workers import flatten_bytes, ragged_indices

SENTENCE_TERMINATORS = ".!?\n"

# Word prefixes of these lengths act as stems, so learned weights generalize to inflected forms.
STEM_BYTES = (4, 6)

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_IS_SENTENCE_END = np.array([chr(code) in SENTENCE_TERMINATORS for code in range(256)])
_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class SentenceFeatures:
    """Hashed features for each word in a batch. Sentence indices are global to the batch."""

    hashes: np.ndarray
    """Indexed by ``[kind, word]``: the full-word hash, followed by one hash per stem."""

    sentences: np.ndarray
    """The sentence index of each word."""

    first_sentences: np.ndarray
    """The index of each text's first sentence."""

    @classmethod
    def of(cls, texts: pa.Array) -> "SentenceFeatures":
        """Extract features. Words are lowercased runs of alphanumeric or non-ASCII characters."""
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), "", "\n"
        )
        data, offsets = flatten_bytes(terminated)
        boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]

        uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
        prefixes = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        stem_hashes = [
            combine_hashes(prefixes & _PREFIX_MASKS[size], np.uint64(1 << 32 | size))
            for size in STEM_BYTES
        ]
        word_hashes = combine_hashes(prefixes, lengths.astype(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = ragged_indices(n_chunks)
        chunks = uint64_view[
            (starts + lengths)[long_words][word_idx] - 8 * (chunk_idx + 1)
        ]
        np.add.at(
            word_hashes,
            long_words[word_idx],
            combine_hashes(chunks, chunk_idx.astype(np.uint64)),
        )

        sentence_ends = np.flatnonzero(_IS_SENTENCE_END.take(data))
        hashes = np.stack([word_hashes, *stem_hashes]).view(np.int64)
        return cls(
            hashes,
            np.searchsorted(sentence_ends, starts),
            np.searchsorted(sentence_ends, offsets[:-1]),
        )

    def texts_of(self, sentences: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_sentences, sentences, "right") - 1

    def n_sentences(self) -> np.ndarray:
        """Count the sentences in each text that contain at least one word."""
        non_empty = self.sentences[np.diff(self.sentences, prepend=-1) != 0]
        return np.bincount(
            self.texts_of(non_empty), minlength=len(self.first_sentences)
        )


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Return each sentence's (start, end) in code points, split as in ``SentenceFeatures``."""
    matches = re.finditer(
        rf"[ \t]*([^{SENTENCE_TERMINATORS}]*)([{SENTENCE_TERMINATORS}]|\Z)", text
    )
    return [
        (match.start(1), match.end(1 if match[2] == "\n" else 2)) for match in matches
    ]
