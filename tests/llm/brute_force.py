"""Brute-force reference implementations of the operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict

from tests.llm.corpora import Rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def build_coverage_mask(starts, width: int, length: int) -> bytearray:
    mask = bytearray(length)
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask


def find_marked_spans(mask: bytearray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", mask)]


def repeated_bytes(rows: Rows, width: int = 200):
    """Yield (doc ID, byte length, removed spans, remaining bytes) for each document."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(window)
        for doc_id, data in rows
        if doc_id is not None
        for window in windows(data, width)
    )
    for doc_id, data in rows:
        starts = (
            start
            for start, window in enumerate(windows(data, width))
            if counts[hash(window)] > 1
        )
        mask = build_coverage_mask(
            starts if doc_id is not None else [], width, len(data)
        )
        yield doc_id, len(data), find_marked_spans(mask), bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def repeated_passages(rows: Rows, k: int = 13):
    """Yield (doc ID, word count, removed spans, remaining text) for each document."""
    min_doc_id = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for window in windows(words(text), k) if doc_id is not None else []:
            min_doc_id[window] = min(min_doc_id[window], doc_id)
    for doc_id, text in rows:
        tokens = words(text)
        starts = (
            start
            for start, window in enumerate(windows(tokens, k))
            if min_doc_id[window] < doc_id
        )
        mask = build_coverage_mask(starts if doc_id is not None else [], k, len(tokens))
        yield doc_id, len(tokens), find_marked_spans(mask), " ".join(
            word for word, masked in zip(tokens, mask) if not masked
        )


def hash_shingles(text: str | None, width: int) -> set:
    tokens = words(lower(text))
    return set(map(hash, windows(tokens, min(width, len(tokens))))) if tokens else set()


def near_duplicates(rows: Rows, width: int):
    """Return (doc ID, distinct shingle count, component ID, keep flag) for each document."""
    shingle_sets = sorted(
        ((doc_id, hash_shingles(text, width)) for doc_id, text in rows),
        key=lambda row: len(row[1]),
    )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for index, (left_id, left) in enumerate(candidates):
        for right_id, right in candidates[index + 1 :]:
            if 5 * len(left) < 4 * len(right):
                break
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted((component[left_id], component[right_id]))
                component = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def compute_contamination(rows: Rows, benchmark_items: Rows, width: int = 10):
    """Yield (doc ID, word count, contaminated word count, matched benchmark item IDs) for each document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for ngram in windows(tokens, min(width, len(tokens))) if tokens else []:
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def personal_data(text: str | None) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
        if kind == "ip":
            return all(float(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = PII_PATTERNS.items() if re.search("[0-9@]", text or "") else []
    matches = [
        (match, kind)
        for kind, pattern in patterns
        for match in re.finditer(pattern, text)
    ]
    return [
        (*match.span(), kind) for match, kind in matches if is_valid(kind, match[0])
    ]


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    mask = build_coverage_mask(
        (
            start
            for start, trigram in enumerate(windows(tokens, 3))
            if counts[trigram] > 1
        ),
        3,
        len(tokens),
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        sum(mask),
    )


def compute_language_model_scores(train_rows: Rows, rows: Rows, smoothing):
    """Yield each document's ID, total, known and training token counts, unigram score and unquantised trigram score."""

    def extract_trigrams(text):
        return windows([None, "", *words(lower(text)), ""], 3)

    train_trigrams = [
        trigram for _, text in train_rows for trigram in extract_trigrams(text)
    ]
    counts = Counter(
        trigram[start:] for trigram in train_trigrams for start in range(3)
    )
    context_counts = Counter(
        trigram[start:2] for trigram in train_trigrams for start in range(2)
    )
    unigram_denominator = (
        len(train_trigrams) + len({trigram[2] for trigram in train_trigrams}) + 1
    )
    for doc_id, text in rows:
        base_score = score = 0.0
        for u, v, w in extract_trigrams(text):
            probability = (counts[(w,)] + 1) / unigram_denominator
            base_score += math.log10(probability)
            prior = (
                smoothing.bigram_prior
                * max(context_counts[(v,)], 1) ** smoothing.growth
            )
            probability = (counts[v, w] + prior * probability) / (
                context_counts[(v,)] + prior
            )
            if u is not None:
                prior = smoothing.trigram_prior
                probability = (counts[u, v, w] + prior * probability) / (
                    context_counts[u, v] + prior
                )
            score += math.log10(probability)
        yield doc_id, len(extract_trigrams(text)), sum(
            (w,) in counts for _, _, w in extract_trigrams(text)
        ), len(train_trigrams), base_score, score
