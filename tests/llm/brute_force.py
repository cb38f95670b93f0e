"""Brute-force reference implementations of the operators.

Each implementation takes ``(doc_id, text)`` pairs and returns one tuple per pair, in input order.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import regex
from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(features):
    hashes = [xxh64_intdigest(feature.encode(), 42) for feature in features]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def components(nodes, edges, predicate=lambda a, b: True):
    """Map each node to its connected component, a set shared by all of its members."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b] and predicate(a, b):
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups


def find_hamming_pairs(values, max_bits):
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits]


def near_duplicates(docs, shingle_size=4, max_bits=4):
    def compute_fingerprint(text):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return simhash(
            [" ".join(words[start : start + shingle_size]) for start in starts]
        )

    fingerprints = [compute_fingerprint(text) for _, text in docs]
    groups = components(fingerprints, find_hamming_pairs(fingerprints, max_bits))
    ids = defaultdict(list)
    for (doc_id, _), value in zip(docs, fingerprints):
        ids[value] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            f"{value:016x}",
            min((i for v in groups[value] for i in ids[v]), default=None),
        )
        for (doc_id, _), value in zip(docs, fingerprints)
    ]


def benchmark_overlap(docs, items, window=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    return results


def repeated_positions(word_lists, window):
    """Return each word list's positions covered by an n-gram that repeats within or across lists."""
    doc_ngrams = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        for ngrams in doc_ngrams
    ]


def repeated_passages(docs, window=35):
    word_lists = [split_words(text) for _, text in docs]
    return [
        (
            doc_id,
            len(words),
            len(removed),
            sha256(" ".join(word for i, word in enumerate(words) if i not in removed)),
        )
        for (doc_id, _), words, removed in zip(
            docs, word_lists, repeated_positions(word_lists, window)
        )
    ]


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def deduplicate_lines(docs, min_similarity=Fraction(4, 5)):
    """Keep the first line of each near-duplicate cluster. Document ids must be unique."""

    def normalise(line):
        if regex.search(r"\p{L}", line):
            line = re.sub("[0-9]+", "0", line.lower())
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line))

    first_occurrences = {}
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate((text or "").split("\n")):
            first_occurrences.setdefault(normalise(line), (doc_id, line_no))
    token_counts = {line: Counter(line) for line in first_occurrences if line}

    def is_similar(shorter, longer):
        min_matches = math.ceil(min_similarity * len(longer))
        return (
            len(shorter) >= min_matches
            and (token_counts[shorter] & token_counts[longer]).total() >= min_matches
            and len(longer) - edit_distance(shorter, longer) >= min_matches
        )

    groups = components(
        token_counts, combinations(sorted(token_counts, key=len), 2), is_similar
    )
    representatives = {
        min(map(first_occurrences.get, group)) for group in groups.values()
    }
    results = []
    for doc_id, text in docs:
        lines = text.split("\n") if text else []
        retained_lines = [
            x
            for i, x in enumerate(lines)
            if (doc_id, i) in representatives or not normalise(x)
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return results


def secret_spans(docs):
    """Return match counts and a span digest per document, for the base secret types only."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    results = []
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans)
            for rule_index in range(len(rules))
        ]
        results.append((doc_id, *counts, sha256(",".join(span[2] for span in spans))))
    return results


def evaluate_quality_rules(docs):
    """Return the quality metrics and the ``base_failed`` flag for each document."""
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        n_repeat = len(repeated_positions([words], 5)[0])
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat,
        )
        results.append(
            (doc_id, *metrics, len(words) < 10 or 100 * n_repeat > 20 * len(words))
        )
    return results
