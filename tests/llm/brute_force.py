"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def find_repeated_spans(texts: list[bytes], width: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by `width`-byte windows that occur more than once in `texts`."""
    window_counts = Counter(
        text[offset : offset + width]
        for text in texts
        for offset in range(len(text) - width + 1)
    )

    def find_spans(text: bytes) -> list[tuple[int, int]]:
        mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if window_counts[text[offset : offset + width]] > 1:
                mask[offset : offset + width] = b"x" * width
        return [match.span() for match in re.finditer(b"x+", mask)]

    return list(map(find_spans, texts))


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    remaining = bytearray(text)
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[offset : offset + 5]) for offset in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_near_duplicate_rows(documents: list[tuple]) -> list[tuple]:
    """Return each document's ID, shingle count, connected component and keep flag, using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingle_set(text) for doc_id, text in documents}
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        if components[left_id] != components[right_id] and (
            overlap := len(shingles[left_id] & shingles[right_id])
        ):
            if 100 * overlap >= 75 * (
                len(shingles[left_id]) + len(shingles[right_id]) - overlap
            ):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def plain_words(text: str | None) -> list[str]:
    return [
        "".join(chars)
        for is_word, chars in groupby((text or "").lower(), str.isalnum)
        if is_word
    ]


def smith_waterman_score(item: list, passage: list) -> int:
    """Compute the Smith-Waterman score with 2 for a match and -1 for a mismatch or a gap."""
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score
