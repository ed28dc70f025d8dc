"""Estimate how hard a string is to guess by minimum-cost pattern segmentation (Wheeler, USENIX Security 2016).

Costs are in bits (log2 of the number of guesses), so they are additive across consecutive segments. Every pattern
has a bounded lookback, which keeps the running time linear in the string length.
"""

import re
from array import array
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from math import log2
from typing import NamedTuple

MAX_PATTERN_CHARS = 24

# Common password and placeholder words, most likely first.
COMMON_WORDS = """
    password secret admin test example your here changeme default token key api my the dummy sample placeholder
    none null true false user root login pass welcome letmein master dragon monkey iloveyou sunshine princess
    football baseball shadow superman trustno hello love freedom whatever summer winter spring autumn change insert
    replace enter redacted hidden required invalid incorrect expired missing empty unknown string value access
""".split()

# QWERTY keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(_SHIFTED_KEYBOARD_ROWS))
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_PAIR_OFFSETS = {
    (key, other_key): (other_row - row, other_column - column)
    for key, (row, column) in _KEY_POSITIONS.items()
    for other_key, (other_row, other_column) in _KEY_POSITIONS.items()
    if (other_row - row, other_column - column) in _NEIGHBOUR_OFFSETS
}

# Map common leetspeak symbols and digits back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE = re.compile(
    rf"{_YEAR}|(?:{_YEAR}|\d\d)([-/._]?){_MONTH}\1{_DAY}"
    rf"|(?:{_DAY}([-/._]?){_MONTH}\2|{_MONTH}([-/._]?){_DAY}\3)(?:{_YEAR}|\d\d)",
    re.ASCII,
)
_DATE_LENGTHS = (4, 6, 8, 10)

_PATTERNS = ("brute", "word", "date", "repeat", "walk")
# Cost of choosing among the four patterns other than brute force.
_CHOICE_BITS = 2.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segments(value: str, word_ranks: Mapping[str, int]) -> list[Segment]:
    """Split `value` into words, dates, repeats, keyboard walks and brute-force spans with the minimum total cost.

    `word_ranks` maps each lowercase dictionary word to its one-based rank in guessing order.
    """
    # Store each prefix's last segment in flat arrays, so multi-megabyte inputs need only tens of bytes per character.
    prefix_costs = array("d", [0.0])
    patterns = array("b")
    starts = array("i")
    segment_costs = array("d")
    candidates = zip(
        _match_dictionary_words(value, word_ranks),
        _match_dates(value),
        _match_repeats(value),
        _match_keyboard_walks(value),
    )
    for end, matches in enumerate(candidates, 1):
        pattern = "brute"
        start = end - 1
        bits = _character_bits(value[end - 1])
        for segment in chain(*matches):
            if prefix_costs[segment.start] + segment.bits < prefix_costs[start] + bits:
                pattern, start, _, bits = segment
        prefix_costs.append(prefix_costs[start] + bits)
        patterns.append(_PATTERNS.index(pattern))
        starts.append(start)
        segment_costs.append(bits)

    path, end = [], len(value)
    while end:
        segment = Segment(
            _PATTERNS[patterns[end - 1]], starts[end - 1], end, segment_costs[end - 1]
        )
        if path and segment.pattern == path[-1].pattern == "brute":
            next_segment = path.pop()
            segment = segment._replace(
                end=next_segment.end, bits=segment.bits + next_segment.bits
            )
        path.append(segment)
        end = segment.start
    return path[::-1]


def _character_bits(character: str) -> float:
    """Return the brute-force cost for the character's class: digit, single-case letter, ASCII symbol or non-ASCII."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


# Each of the four matchers below yields one list per end position, in order, with the segments that end there.


def _match_dictionary_words(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    lowercased = "".join(character.lower()[0] for character in value)
    normalized = lowercased.translate(_LEET_SUBSTITUTIONS)

    def build_segment(start: int, end: int) -> Segment:
        word = value[start:end]
        case_bits = (
            1 if word.istitle() or word.isupper() else sum(map(str.isupper, word))
        )
        leet_bits = sum(map(str.__ne__, lowercased[start:end], normalized[start:end]))
        return Segment(
            "word",
            start,
            end,
            _CHOICE_BITS
            + log2(word_ranks[normalized[start:end]])
            + case_bits
            + leet_bits,
        )

    for end in range(1, len(value) + 1):
        starts = range(max(end - MAX_PATTERN_CHARS, 0), end - 1)
        yield [
            build_segment(start, end)
            for start in starts
            if normalized[start:end] in word_ranks
        ]


def _match_dates(value: str) -> Iterator[list[Segment]]:
    for end in range(1, len(value) + 1):
        lengths = _DATE_LENGTHS if value[end - 1].isdigit() else ()
        yield [
            Segment(
                "date",
                end - length,
                end,
                _CHOICE_BITS + log2(200 if length == 4 else 200 * 366),
            )
            for length in lengths
            if length <= end and _DATE.fullmatch(value, end - length, end)
        ]


def _match_repeats(value: str) -> Iterator[list[Segment]]:
    """Match repetitions of the immediately preceding substring. The first occurrence is scored separately."""
    max_period, match_lengths = min(MAX_PATTERN_CHARS, len(value) // 2), {}
    for pos, character in enumerate(value):
        prev_lengths, match_lengths, match_pos = match_lengths, {}, pos
        while (
            match_pos := value.rfind(character, max(pos - max_period, 0), match_pos)
        ) >= 0:
            match_lengths[pos - match_pos] = prev_lengths.get(pos - match_pos, 0) + 1
        yield [
            Segment(
                "repeat",
                pos + 1 - length,
                pos + 1,
                _CHOICE_BITS + log2(period * length),
            )
            for period, length in match_lengths.items()
            if length >= max(period, 2)
        ]


def _match_keyboard_walks(value: str) -> Iterator[list[Segment]]:
    """Match runs of adjacent keys. The cost covers the starting key, length, direction changes and Shift toggles."""
    directions = list(map(_KEY_PAIR_OFFSETS.get, pairwise(value)))
    for end in range(1, len(value) + 1):
        matches = []
        bits = _CHOICE_BITS + log2(len(_KEY_POSITIONS))
        for start in range(end - 2, max(end - MAX_PATTERN_CHARS, 0) - 1, -1):
            if directions[start] is None:
                break
            if start == end - 2 or directions[start] != directions[start + 1]:
                bits += log2(len(_NEIGHBOUR_OFFSETS))
            bits += (value[start] in _SHIFTED_KEYS) != (
                value[start + 1] in _SHIFTED_KEYS
            )
            matches.append(Segment("walk", start, end, bits + log2(end - start)))
        yield matches
