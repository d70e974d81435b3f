"""Brute-force reference implementations of each operator, without Spark."""

import hashlib
import re
import string

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def simhash(text, shingle_size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def fingerprint_groups(fingerprints, max_distance=3):
    ids = np.array(list(fingerprints))
    bits = np.array([fp % 2**64 for fp in fingerprints.values()], np.uint64)
    neighbours = (
        (a, ids[np.bitwise_count(bits ^ fp) <= max_distance])
        for a, fp in zip(fingerprints, bits)
    )
    return connected_components(
        fingerprints, ((a, b) for a, others in neighbours for b in others.tolist())
    )


def contamination(text, items, window=13):
    """Return the word count, matched word positions and matched benchmark item IDs."""

    def tokenize(content):
        lowered = (content or "").translate(_LOWER)
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), window)
        ngrams = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def secret_spans(text):
    assignment_prefix = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    return _find_spans(
        text,
        assign=(
            assignment_prefix + r"([A-Za-z0-9+/_.=-]+)",
            lambda match: len(match[2]) >= 6,
        ),
        access=(r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=(r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def pii_spans(text):
    def digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card(match):
        doubled = (str(d * (1 + i % 2)) for i, d in enumerate(digits(match)[::-1]))
        return (
            14 <= len(digits(match)) <= 19 and sum(map(int, "".join(doubled))) % 10 == 0
        )

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        card=(r"[0-9]([\x20-]?[0-9])+", is_card),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(digits(match)) <= 15,
        ),
    )


def span_digest(spans):
    return hashlib.sha256(
        ",".join(":".join(map(str, s)) for s in spans).encode()
    ).hexdigest()


def compute_similarity_components(vectors, threshold=0.95):
    """Map each vector ID to its degree and component ID in the cosine similarity graph."""
    valid_vectors = {
        key: np.array(vector, np.float64)
        for key, vector in vectors.items()
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    degrees, edges = dict.fromkeys(vectors, 0), []
    for dim in set(map(len, valid_vectors.values())):
        ids = np.array(
            [key for key, vector in valid_vectors.items() if len(vector) == dim]
        )
        matrix = np.array([valid_vectors[key] for key in ids])
        norms = np.linalg.norm(matrix, axis=1)
        for key, vector, norm in zip(ids.tolist(), matrix, norms):
            neighbours = ids[
                (matrix @ vector / (norms * norm) >= threshold) & (ids != key)
            ].tolist()
            degrees[key] = len(neighbours)
            edges += [(key, other) for other in neighbours]
    labels = connected_components(vectors, edges)
    return {key: (degrees[key], labels[key]) for key in vectors}


def _find_spans(text, **rules):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
