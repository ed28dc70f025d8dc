"""Detect secrets in text by matching known formats and scoring the entropy of values in credential contexts."""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playlake.llm.batches import Columns, append_batch_columns, broadcast_model
from playlake.llm.corpus import texts
from playlake.llm.guess_cost import (
    COMMON_WORDS,
    MAX_PATTERN_CHARS,
    find_min_cost_segments,
)
from playlake.llm.words import frequent_words

# Formats reported as secrets regardless of entropy. The value is the last capture group, or else the full match.
SECRET_FORMATS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
_MIN_ASSIGNED_CHARS = 12

# Credential contexts: a value after a credential name, command-line flag or auth scheme, or a password in a URL.
UNGUESSABLE = "unguessable"
_CONTEXT_PATTERN = (
    r"(?i)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_ -]?key)"
    r"""(?:["']?[ \t]*(?:=>|:=|[:=])| is:? )[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
    r"|--password +(\S+)|bearer +([\w.~+/=-]*[\w=])|://[^\s/:@]+:([^\s/@]+)@"
)
# Template placeholders such as ${NAME}, {{ name }} or <name>.
_PLACEHOLDER_PATTERN = re.compile(r"\$?\{.*\}|\$[A-Z_]+|<.*>|%.*%")

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in {**SECRET_FORMATS, UNGUESSABLE: _CONTEXT_PATTERN}.items()
}


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float
    patterns: list[str]


_SECRET_SCHEMA = "struct<kind string, start long, end long, value_start long, guess_bits double, patterns array<string>>"


def build_corpus_dictionary(documents: DataFrame, size: int = 30_000) -> list[str]:
    """Return the `size` most frequent corpus words, which a language-aware dictionary attack would try first."""
    return list(frequent_words(texts(documents), size, MAX_PATTERN_CHARS))


def find_secrets(
    documents: DataFrame, dictionary: Iterable[str] = (), min_guess_bits: float = 40.0
) -> DataFrame:
    """Scan the full text of every row and return its `doc_id` and `secrets`, without a shuffle.

    Each secret has a `kind` and a span from `start` to `end` in code points; its value begins at `value_start`.
    `SECRET_FORMATS` matches are always reported, leftmost first and non-overlapping within a kind; assigned values
    need at least twelve characters. Any other value in a credential context is reported as `UNGUESSABLE` if its
    estimated entropy, the cost of its minimum-cost segmentation, is at least `min_guess_bits`. Every secret includes
    that estimate as `guess_bits`, along with the `patterns` of its segments. Common passwords rank first, followed by
    the words of `dictionary` in order.

    Secrets are sorted by start offset, with ties broken by `SECRET_FORMATS` order. Null or empty texts have no secrets.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    words = dict.fromkeys(chain(COMMON_WORDS, map(str.lower, dictionary)))
    ranks = broadcast_model(
        documents.sparkSession, {word: rank for rank, word in enumerate(words, 1)}
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        findings = [[] for _ in range(batch.num_rows)]
        for kind, pattern in _PATTERNS.items():
            # Prefilter with Arrow's regex engine, which rejects most texts much faster than a backtracking search.
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], pattern.pattern)
            ):
                matches = pattern.finditer(batch["text"][row].as_py())
                if kind == UNGUESSABLE:
                    findings[row] += list(
                        _find_high_entropy_secrets(
                            matches, findings[row], ranks.value, min_guess_bits
                        )
                    )
                else:
                    findings[row] += _find_known_format_secrets(
                        kind, matches, ranks.value
                    )
        return {
            "secrets": [
                sorted(secrets, key=lambda secret: secret.start) for secrets in findings
            ]
        }

    return append_batch_columns(
        texts(documents), ["doc_id"], scan_batch, f"secrets array<{_SECRET_SCHEMA}>"
    )


def _find_known_format_secrets(
    kind: str, matches: Iterable[re.Match], ranks: Mapping[str, int]
) -> Iterator[Secret]:
    for match in matches:
        if kind != "assign" or len(match[match.lastindex]) >= _MIN_ASSIGNED_CHARS:
            yield _score_secret(kind, match, ranks)._replace(start=match.start())


def _find_high_entropy_secrets(
    matches: Iterable[re.Match],
    known_format_secrets: list[Secret],
    ranks: Mapping[str, int],
    min_bits: float,
) -> Iterator[Secret]:
    reported = {(secret.value_start, secret.end) for secret in known_format_secrets}
    for match in matches:
        if match.span(
            match.lastindex
        ) not in reported and not _PLACEHOLDER_PATTERN.fullmatch(
            match[match.lastindex]
        ):
            secret = _score_secret(UNGUESSABLE, match, ranks)
            if secret.guess_bits >= min_bits:
                yield secret


def _score_secret(kind: str, match: re.Match, ranks: Mapping[str, int]) -> Secret:
    start, end = match.span(match.lastindex or 0)
    segments = find_min_cost_segments(match.string[start:end], ranks)
    bits = sum(segment.bits for segment in segments)
    return Secret(
        kind, start, end, start, bits, [segment.pattern for segment in segments]
    )
