"""Pure-Python reference implementations of the corpus operators, over lists of (doc_id, text)."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def contamination(documents: list, benchmark: list, window: int = 10) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if item_words := alphanumeric_words(text):
            for ngram in sliding_windows(item_words, min(window, len(item_words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in documents:
        doc_words = alphanumeric_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(doc_words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(doc_words),
                sorted(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


def duplicate_line_numbers(
    documents: list, min_run: int = 3, min_words: int = 50
) -> dict[int, list[int]]:
    """Return each document's line numbers within long, previously seen runs of lines. Checks every run length."""
    seen, duplicates_by_doc = set(), {}
    for doc_id, text in sorted(documents, key=lambda document: document[0]):
        stripped = (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
        non_blank, duplicates = [
            (line_number, line) for line_number, line in enumerate(stripped) if line
        ], set()
        for run in (
            run
            for length in range(1, len(non_blank) + 1)
            for run in sliding_windows(non_blank, length)
        ):
            line_numbers, lines = zip(*run)
            if lines in seen and (
                len(lines) >= min_run or len(words(" ".join(lines))) >= min_words
            ):
                duplicates.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(lines)
        duplicates_by_doc[doc_id] = sorted(duplicates)
    return duplicates_by_doc


def shingles(text: str | None, shingle_size: int) -> frozenset:
    doc_words = words((text or "").translate(_LOWER))
    return frozenset(
        sliding_windows(doc_words, min(shingle_size, len(doc_words)))
        if doc_words
        else ()
    )


def near_duplicates(
    documents: list, shingle_size: int, min_jaccard: float
) -> list[tuple]:
    """Return each document's id, shingle count, smallest id in its connected component, and neighbor count."""
    threshold = Fraction(str(min_jaccard))
    sets = [shingles(text, shingle_size) for _, text in documents]
    by_size = sorted(
        (row for row, shingle_set in enumerate(sets) if shingle_set),
        key=lambda row: len(sets[row]),
    )
    neighbors = defaultdict(list)
    for pos, left in enumerate(by_size):
        for right in by_size[pos + 1 :]:
            if len(sets[left]) * threshold.denominator < threshold.numerator * len(
                sets[right]
            ):
                break
            overlap = len(sets[left] & sets[right])
            if overlap * threshold.denominator >= threshold.numerator * (
                len(sets[left]) + len(sets[right]) - overlap
            ):
                neighbors[left].append(right)
                neighbors[right].append(left)
    component = {}
    for row in sorted(
        range(len(sets)),
        key=lambda row: (documents[row][0] is None, documents[row][0] or 0),
    ):
        stack = [row]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = documents[row][0]
                stack += neighbors[node]
    return [
        (doc_id, len(sets[row]), component[row], len(neighbors[row]))
        for row, (doc_id, _) in enumerate(documents)
    ]


def repeated_positions(tokenized_docs: list[list[str]], window: int) -> list[set[int]]:
    """Return each document's word positions covered by an n-gram that occurs at least twice in the corpus."""
    counts = Counter(
        hash(ngram)
        for doc_words in tokenized_docs
        for ngram in sliding_windows(doc_words, window)
    )
    return [
        {
            pos
            for start, ngram in enumerate(sliding_windows(doc_words, window))
            if counts[hash(ngram)] > 1
            for pos in range(start, start + window)
        }
        for doc_words in tokenized_docs
    ]


def text_statistics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(repeated_positions([doc_words], 8)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )
