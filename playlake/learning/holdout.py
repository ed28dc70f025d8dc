"""Time-based holdout evaluation: predict one calendar month from the data before it."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import midnight_ms
from playlake.sources.files import join_path, make_unique_name
from playlake.sources.literals import create_literal_df
from playlake.sources.schemas import DOUBLE, INT, TEXT, TIMESTAMP, columns
from playlake.sources.scratch import get_scratch_root

log = logging.getLogger(__name__)

_METRICS_SCHEMA = columns(model=TEXT, year=INT, month=INT, metric=TEXT, value=DOUBLE)


@dataclass(frozen=True)
class Month:
    """A calendar month in UTC, from `start_ms` (inclusive) to `end_ms` (exclusive)."""

    year: int
    month: int

    def plus(self, months: int) -> "Month":
        year, month_index = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month_index + 1)

    @property
    def start_ms(self) -> int:
        return midnight_ms(date(self.year, self.month, 1))

    @property
    def end_ms(self) -> int:
        return self.plus(1).start_ms

    def follows(self, timestamp_col: str) -> Column:
        """Return true where the timestamp is before this month."""
        return F.unix_millis(timestamp_col) < self.start_ms

    def contains(self, timestamp_col: str) -> Column:
        """Return true where the timestamp is within this month."""
        return F.unix_millis(timestamp_col).between(self.start_ms, self.end_ms - 1)


@dataclass(frozen=True)
class Prediction:
    """Predictions made from prior data only, with evaluation metrics against the holdout month's actual plays."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(
        self, model_name: str, month: Month, root: str | None = None
    ) -> DataFrame:
        """Append the metrics to the table read by `read_model_metrics` and return the predictions."""
        spark = self.rows.sparkSession
        metric_rows = [
            (model_name, month.year, month.month, *metric)
            for metric in self.quality.items()
        ]
        path = join_path(_metrics_path(spark, root), make_unique_name("run"))
        create_literal_df(spark, metric_rows, _METRICS_SCHEMA).withColumn(
            "measured_at", F.current_timestamp()
        ).write.parquet(path)
        log.info("%s: %s, stored in %s", model_name, self.quality, path)
        return self.rows


def read_model_metrics(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Read all recorded metrics: `model`, `year`, `month`, `metric`, `value` and `measured_at`.

    Metrics are stored in the `model_quality` directory under `root` (e.g. a lake root; defaults to the scratch root).
    """
    reader = spark.read.schema(columns(_METRICS_SCHEMA, measured_at=TIMESTAMP))
    return reader.parquet(_metrics_path(spark, root), recursiveFileLookup=True)


def _metrics_path(spark: SparkSession, root: str | None) -> str:
    return join_path(root or get_scratch_root(spark), "model_quality")
