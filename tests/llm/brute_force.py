"""Brute-force reference implementations of the corpus operators, over `{doc_id: text}` inputs."""

import math
import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_unit_masks(
    sequences: dict[int, tuple | bytes], window: int
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, units in sorted(sequences.items()):
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - window + 1):
            if units[start : start + window] in seen:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(units[start : start + window])
    return masks


def remove_repeated_words(texts: dict, window: int) -> list[dict]:
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return [
        {
            "doc_id": doc_id,
            "n_words": len(mask),
            "n_removed": sum(mask),
            "kept_text": " ".join(
                word for word, is_removed in zip(words[doc_id], mask) if not is_removed
            ),
        }
        for doc_id, mask in repeated_unit_masks(words, window).items()
    ]


def remove_repeated_bytes(texts: dict, window: int) -> list[dict]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    rows = []
    for doc_id, mask in repeated_unit_masks(encoded, window).items():
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(encoded[doc_id], mask) if not is_removed
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(mask),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
    return rows


def component_ids(nodes, edges) -> dict[int, int]:
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def shingle_sets(texts: dict, width: int = 5) -> dict[int, set[str]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(_ASCII_LOWER))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    return shingles


def similar_pairs(
    shingles: dict, threshold: float = 0.8
) -> list[tuple[int, int, float]]:
    num, den = Fraction(str(threshold)).as_integer_ratio()
    pairs = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingles.items()), 2
    ):
        intersection_size = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - intersection_size
        if intersection_size and den * intersection_size >= num * union_size:
            pairs.append((left_id, right_id, intersection_size / union_size))
    return pairs


def near_duplicate_groups(
    texts: dict, threshold: float = 0.8, width: int = 5
) -> list[dict]:
    shingles = shingle_sets(texts, width)
    pairs = [
        (left_id, right_id)
        for left_id, right_id, _ in similar_pairs(shingles, threshold)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
        }
        for doc_id, component_id in component_ids(shingles, pairs).items()
    ]


def best_substring_match(pattern, text) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a substring, and its first end offset."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, start=1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def without_boilerplate(texts: dict, sites: dict, min_sites: int) -> dict:
    sites_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in filter(None, map(str.strip, (text or "").split("\n"))):
            sites_by_line[line].add(sites[doc_id])
    return {
        doc_id: text
        and "\n".join(
            line
            for line in text.split("\n")
            if len(sites_by_line[line.strip()]) < min_sites
        )
        for doc_id, text in texts.items()
    }


def top_inner_products(embeddings: dict, query_ids, k: int) -> list[dict]:
    def clamp_to_int64(value: int) -> int:
        return max(-(2**63), min(value, 2**63 - 1))

    vectors = {
        vec_id: [clamp_to_int64(math.floor(1024 * x)) for x in values]
        for vec_id, values in embeddings.items()
        if values is not None
        and all(x is not None and math.isfinite(x) for x in values)
    }
    rows = []
    for query_id in vectors.keys() & set(query_ids):
        scores = sorted(
            (
                -clamp_to_int64(sum(a * b for a, b in zip(vectors[query_id], vector))),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return rows
