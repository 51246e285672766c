"""Brute-force Python reference implementations of the operators, favoring clarity over speed."""

import hashlib
import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def flags_to_spans(flags: Sequence[bool]) -> list[dict]:
    spans, offset = [], 0
    for flag, run in groupby(flags):
        start, offset = offset, offset + len(list(run))
        spans += [{"start": start, "end": offset}] if flag else []
    return spans


def find_base_secrets(text: str | None) -> list[dict]:
    text = text or ""
    matches = {
        "assign": [
            m
            for m in re.finditer(_SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    secrets = [
        {"start": m.start(), "end": m.end(), "kind": k}
        for k in matches
        for m in matches[k]
    ]
    return sorted(secrets, key=lambda secret: secret["start"])


def find_benchmark_overlap(text: str | None, items: Sequence[tuple]) -> dict:
    def tokenize(text: str | None) -> tuple[str, ...]:
        lowered = (text or "").translate(_LOWER)
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    words = tokenize(text)
    match_mask = [False] * len(words)
    matched_ids = set()
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(words[start : start + size]):
                match_mask[start : start + size] = [True] * size
                matched_ids |= item_ids - {None}
    return {
        "n_words": len(words),
        "spans": flags_to_spans(match_mask),
        "item_ids": sorted(map(str, matched_ids)),
    }


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_duplicate_components(texts: Mapping[int, str | None]) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        union = shingle_sets[left] | shingle_sets[right]
        if union and 100 * len(shingle_sets[left] & shingle_sets[right]) >= 75 * len(
            union
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_repeated_spans(texts: Sequence[str | None], length: int) -> list[dict]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            {
                "n_bytes": len(data),
                "removed": flags_to_spans(removal_mask),
                "kept": deduplicated,
            }
        )
    return results


def flag_repeated_words(texts: Sequence[str | None], length: int) -> list[list[bool]]:
    tokenized = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(_LOWER)))
        for t in texts
    ]
    counts = Counter(
        words[i : i + length]
        for words in tokenized
        for i in range(len(words) - length + 1)
    )
    results = []
    for words in tokenized:
        repeated = [False] * len(words)
        for i in range(len(words) - length + 1):
            if counts[words[i : i + length]] > 1:
                repeated[i : i + length] = [True] * length
        results.append(repeated)
    return results
