"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import hashlib
import re
from collections import Counter

from xxhash import xxh64_intdigest


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def find_contamination(documents, items, window=10):
    """Yield each document's id, word count, matched word positions and sorted matching item ids."""
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in documents:
        words, hit_positions, matched_ids = tokenize_normalized(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), hit_positions, sorted(
            str(i) for i in matched_ids if i is not None
        )


def fingerprint(text, shingle_size=3):
    words = tokenize_on_whitespace(lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(format(value, "064b") for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(fingerprints, max_distance=2):
    """Map each fingerprint to its connected component under the Hamming distance threshold."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            neighbors = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components |= dict.fromkeys(members, frozenset(members))
    return components


def find_near_duplicates(documents):
    """Return each document's id, fingerprint and component id."""
    signatures = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    components = find_connected_components(value for _, value in signatures)
    ids = {}
    for doc_id, value in signatures:
        ids.setdefault(components[value], set()).add(doc_id)
    return [
        (i, f"{v:016x}", min(ids[components[v]] - {None}, default=None))
        for i, v in signatures
    ]


def compute_quality_metrics(text):
    words = tokenize_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_mix_targets(sizes, weights=(3, 1, 2), budget=1.5, max_epochs=2):
    """Allocate the budget by weight, capping each source at ``max_epochs`` times its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    source_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        shares = {
            source: remaining * w / sum(source_weights.values())
            for source, w in source_weights.items()
        }
        over_cap = [
            source for source in shares if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del source_weights[source]


def remove_duplicate_substrings(documents, window=50):
    """Yield each document's id, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        spans = []
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if min_doc_ids[data[start : start + window]] < doc_id:
                should_merge = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if should_merge else start, start + window)
                )
        gaps = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(data)]
        )
        yield doc_id, spans, b"".join(data[start:end] for start, end in gaps)
