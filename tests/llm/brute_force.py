"""Brute-force Python reference implementations of the operators, over texts keyed by document id."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def without_repeated_bytes(texts: dict, width: int) -> dict:
    """Return (byte count, removed byte count, removed run count, remaining bytes) per document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(window)
        for data in encoded.values()
        for window in sliding_windows(data, width)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(sliding_windows(data, width)):
            if counts[hash(window)] > 1:
                removed_mask[start : start + width] = True
        n_runs = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        result[doc_id] = (
            len(data),
            int(removed_mask.sum()),
            n_runs,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return result


def without_repeated_words(texts: dict, width: int) -> dict:
    """Return (word count, removed word count, remaining words) per document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = tuple(WORD.findall(texts[doc_id] or "")), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        result[doc_id] = (
            len(words),
            len(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
    return result


def benchmark_hits(texts: dict, items: Iterable[tuple], width: int) -> dict:
    """Return (word count, matched word count, matching benchmark item ids) per document."""
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tuple(BENCHMARK_WORD.findall(lower(text))):
            for window in sliding_windows(words, min(width, len(words))):
                ids_by_window[window].add(item_id)
    sizes, result = set(map(len, ids_by_window)), {}
    for doc_id, text in texts.items():
        words = tuple(BENCHMARK_WORD.findall(lower(text)))
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start, window in enumerate(sliding_windows(words, size)):
                if window in ids_by_window:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ids_by_window[window]
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, item_ids - {None})),
        )
    return result


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_clusters(texts: dict) -> dict:
    """Cluster by exact Jaccard similarity and return (shingle count, component id) per document."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = tuple(WORD.findall(lower(text)))
        shingle_sets[doc_id] = (
            set(sliding_windows(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component)
        for doc_id, component in connected_components(texts, edges).items()
    }


def similar_vectors(rows: list[tuple], threshold: float = 0.98) -> dict:
    """Cluster (id, vector, label) rows by cosine similarity and return (neighbor count, component id) per id."""
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups[label, len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    for group in groups.values():
        vec_ids, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (vec_ids[a], vec_ids[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= threshold)
            if a != b
        ]
    degrees = Counter(a for a, _ in edges)
    return {
        vec_id: (degrees[vec_id], component)
        for vec_id, component in connected_components(
            [row[0] for row in rows], edges
        ).items()
    }


def find_base_pii_matches(text: str | None) -> list[tuple[str, int, int]]:
    """Return (PII type, start, end) for each regex match that passes validation for its type."""

    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match.group())
    ]
