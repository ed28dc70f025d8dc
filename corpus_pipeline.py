"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All but the last only filter rows and preserve the input schema,
whatever it is. Null text is treated as empty, long text is never truncated, rows with null or duplicate ids are
processed like any other document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.llm.corpus import read_documents, read_table
from playlake.llm.decontamination import drop_contaminated
from playlake.llm.exact_dedup import drop_exact_duplicates
from playlake.llm.near_dedup import drop_near_duplicates
from playlake.llm.queries import summarize_tokens, toxicity_model
from playlake.llm.toxicity import drop_toxic
from playlake.sources.scratch import StagingArea


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7, using a model trained on the labels in `sf_dir`. Empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, including empty ones, ignoring whitespace and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (75% five-word shingle overlap). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the ids and the decoded bytes."""
    return summarize_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared staging directory."""
    staging = StagingArea(spark)
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = staging.replace(docs, transform(spark, docs, sf_dir))
    return docs
