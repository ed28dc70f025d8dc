"""Detect license notices with an exact set-containment join of text blocks and templates, using only SQL functions.

The join follows PPJoin (Xiao et al., 2008). Tokens are ordered by corpus-wide block frequency, rarest first. To share
`needed` tokens with a template, a block must contain one of the template's first `size - needed + 1` tokens (prefix
filter), have at least `needed` tokens (length filter), and have enough tokens left after the first shared one
(positional filter). None of these filters causes false negatives. Documents are scanned once, and only words in the
template vocabulary are retained.
"""

import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.llm.corpus import texts
from playlake.llm.license_notices import PHRASES, TEMPLATES
from playlake.sources.literals import create_json_literal_df
from playlake.sources.scratch import stage

# Digits, lowercase letters and all non-ASCII characters. Java matches this much faster than the equivalent negated class.
WORD = "[0-9a-z\x80-\U0010ffff]++"

# A blank line, or a line break after the end of a sentence. This keeps a line-wrapped notice in one block.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

# Templates are broadcast, so limit the sum of their distinct token counts.
MAX_TEMPLATE_TOKENS = 50_000

_RANKS_SCHEMA = "token string, rank int"
_PREFIXES_SCHEMA = "template int, rank int, template_rest int, needed int"
_TEMPLATES_SCHEMA = "template int, label string, template_ranks array<int>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan each row's full text and return its `doc_id`, `n_words`, `mentions`, `notices`, `labels` and `score`.

    - `mentions` lists each match of one of the `phrases`, with the index of its first `word` and its `label`.
    - `notices` lists every pair of `block` and `template` (both zero-based) where the block contains at least the
      `threshold` fraction of the template's distinct words. `templates` are (label, text) pairs.
    - `labels` holds the sorted, distinct labels of all mentions and notices. A notice contributes no label if a
      better match covers the same words in its block, as an LGPL notice does for the GPL. All ties are kept.
    - `score` is the highest `containment` among the notices, or 0 if there are none.

    Null or empty text has no words or matches, and a template without words matches nothing. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    token_sets = [(label, set(_tokenize(text))) for label, text in templates]
    if sum(len(tokens) for _, tokens in token_sets) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates may have {MAX_TEMPLATE_TOKENS} tokens in all")
    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))

    scanned = stage(_scan_documents(documents, vocabulary, phrases))
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "tokens"))
    notices = _aggregate_notices(
        _containment_join(
            blocks, token_sets, _sort_tokens_by_frequency(blocks, vocabulary), threshold
        )
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
        F.sort_array(
            F.array_union("mentions.label", F.coalesce("best", F.array()))
        ).alias("labels"),
        F.nvl(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def _aggregate_notices(matches: DataFrame) -> DataFrame:
    """Collect each row's `notices` and non-dominated labels (`best`). A block has at most one match per template."""

    def is_dominated(candidate: Column) -> Column:
        def dominates(other: Column) -> Column:
            is_subset = (
                F.size(F.array_except(candidate["common"], other["common"])) == 0
            )
            return is_subset & (
                (other["overlap"] > candidate["overlap"])
                | (other["containment"] > candidate["containment"])
            )

        return F.exists("matches", dominates)

    match_struct = F.struct(
        "block", "label", "template", "overlap", "containment", "common"
    )
    notices = F.transform("matches", lambda match: match.dropFields("common"))
    best_labels = F.filter("matches", lambda match: ~is_dominated(match))["label"]
    return (
        matches.groupBy("row", "block")
        .agg(F.collect_list(match_struct).alias("matches"))
        .groupBy("row")
        .agg(
            F.sort_array(F.flatten(F.collect_list(notices))).alias("notices"),
            F.flatten(F.collect_set(best_labels)).alias("best"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _scan_documents(
    documents: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each document's word count, phrase mentions and per-block template tokens."""
    tokenized_phrases = [
        (words, label)
        for phrase, label in phrases.items()
        if (words := _tokenize(phrase))
    ]

    def find_mentions(words: list[str], label: str) -> Column:
        match_starts = F.filter(
            "starts",
            lambda start: F.slice("words", start + 1, len(words)) == F.lit(words),
        )
        return F.transform(
            match_starts,
            lambda start: F.struct(
                start.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )

    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    blocks = F.transform(
        F.split(lowercased, BLOCK_BREAK),
        lambda block: F.regexp_extract_all(block, F.lit(WORD), 0),
    )
    first_words = [words[0] for words, _ in tokenized_phrases]
    candidate_starts = F.array_compact(
        F.transform("words", lambda word, index: F.when(word.isin(first_words), index))
    )
    empty_mentions = F.array().cast("array<struct<word long, label string>>")
    return (
        texts(documents)
        .withColumn("blocks", blocks)
        .withColumn("words", F.flatten("blocks"))
        .withColumn("starts", candidate_starts)
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.sort_array(
                F.concat(
                    empty_mentions,
                    *(find_mentions(*phrase) for phrase in tokenized_phrases),
                )
            ).alias("mentions"),
            F.transform(
                "blocks", lambda words: _filter_to_vocabulary(words, vocabulary)
            ).alias("blocks"),
        )
    )


def _filter_to_vocabulary(words: Column, vocabulary: list[str]) -> Column:
    return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))


def _sort_tokens_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template tokens by ascending block frequency. Collects at most one row per token to the driver."""
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _containment_join(
    blocks: DataFrame,
    token_sets: list[tuple[str, set[str]]],
    sorted_tokens: list[str],
    threshold: float,
) -> DataFrame:
    def create_broadcast_df(rows, schema: str) -> DataFrame:
        return F.broadcast(
            create_json_literal_df(
                blocks.sparkSession, rows, StructType.fromDDL(schema)
            )
        )

    token_ranks = {token: rank for rank, token in enumerate(sorted_tokens)}
    templates, prefixes = [], []
    for template_id, (label, tokens) in enumerate(token_sets):
        ranks = sorted(map(token_ranks.get, tokens))
        min_overlap = ceil(Fraction(str(threshold)) * len(ranks))
        templates.append((template_id, label, ranks))
        prefixes += [
            (template_id, ranks[-suffix_len], suffix_len, min_overlap)
            for suffix_len in range(max(min_overlap, 1), len(ranks) + 1)
        ]

    prefix_tokens = sorted({sorted_tokens[rank] for _, rank, _, _ in prefixes})
    block_ranks = (
        blocks.filter(F.exists("tokens", lambda token: token.isin(prefix_tokens)))
        .select("row", "block", F.explode("tokens").alias("token"))
        .join(create_broadcast_df(token_ranks.items(), _RANKS_SCHEMA), "token")
        .groupBy("row", "block")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    )
    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.least(
        F.size("ranks") - F.col("position"), "template_rest"
    ) >= F.col("needed")
    candidates = (
        block_ranks.select("*", F.posexplode("ranks").alias("position", "rank"))
        .join(create_broadcast_df(prefixes, _PREFIXES_SCHEMA), "rank")
        .filter(length_filter & positional_filter)
    )
    # Emit each pair only at its rarest shared token to avoid a deduplication shuffle.
    return (
        candidates.join(create_broadcast_df(templates, _TEMPLATES_SCHEMA), "template")
        .withColumn("common", F.array_intersect("ranks", "template_ranks"))
        .filter(
            (F.array_min("common") == F.col("rank"))
            & (F.size("common") >= F.col("needed"))
        )
        .withColumns(
            {
                "overlap": F.size("common"),
                "containment": F.size("common") / F.size("template_ranks"),
            }
        )
    )
