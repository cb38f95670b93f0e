"""Language-independent text statistics."""

import string
from collections import Counter
from operator import eq

import numpy as np

# Byte classes to compute character ratios for. Bytes from 0xC0 up are UTF-8 lead bytes.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~+=",
    "separators": b"|/\\_-",
    "brackets": b"<>{}[]()",
}

STATISTIC_NAMES = (
    *BYTE_CLASSES,
    "repeated_words",
    "repeated_pairs",
    "stutter",
    "top_word",
    "repeated_lines",
    "brevity",
)

_BYTE_CLASS_MATRIX = np.array(
    [[code in members for members in BYTE_CLASSES.values()] for code in range(256)],
    float,
)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute statistics for a complete UTF-8 text, each in [0, 1], in ``STATISTIC_NAMES`` order."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_characters = max(len(text) - byte_counts[0x80:0xC0].sum(), 1)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    return np.array(
        [
            *(byte_counts @ _BYTE_CLASS_MATRIX / n_characters),
            (len(words) - len(word_counts)) / n_words,
            (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
            sum(map(eq, words, words[1:])) / n_words,
            (max(word_counts.values(), default=1) - 1) / n_words,
            (len(lines) - len(set(lines))) / max(len(lines), 1),
            1 / n_words,
        ]
    )
