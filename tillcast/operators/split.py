"""Time-based train/test splits, so that a model is tested only on weeks after its training data."""

import datetime
import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, quarter, when, year

from tillcast.columns import PERIOD_KEY
from tillcast.operators.panel import Median

TRAIN_FRACTION = 0.8


def date_literal(date: datetime.date | None) -> Column:
    """Build a nullable date literal via a string, to avoid time zone and legacy calendar shifts."""
    return lit(date and date.isoformat()).cast("date")


@dataclass(frozen=True)
class Timeline:
    """A table's distinct dates and cumulative row counts. Its size is bounded by the date range."""

    dates: list[datetime.date]
    rows_so_far: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> "Timeline":
        counts = sorted(
            df.filter("week_date IS NOT NULL").groupBy("week_date").count().collect()
        )
        return cls(
            [date for date, _ in counts],
            list(accumulate(n_rows for _, n_rows in counts)),
        )

    @property
    def rows(self) -> int:
        return self.rows_so_far[-1] if self.dates else 0

    def through(self, date: datetime.date | None) -> "Timeline":
        """Return the timeline up to and including `date`."""
        end = bisect_right(self.dates, date)
        return Timeline(self.dates[:end], self.rows_so_far[:end])

    def cutoff(self, quantile: float) -> datetime.date | None:
        """Return the date at the given quantile of the rows, interpolated and floored to a day.

        Uses exact arithmetic, since a float just below an integer position would be a day early.
        """
        if not self.dates:
            return None
        position = Fraction(str(quantile)) * (self.rows - 1)
        lower = self.dates[bisect_right(self.rows_so_far, math.floor(position))]
        upper = self.dates[bisect_right(self.rows_so_far, math.ceil(position))]
        return lower + datetime.timedelta(
            math.floor(position % 1 * (upper - lower).days)
        )


@dataclass(frozen=True)
class Split:
    """A train/test split at a cutoff date. No date spans both sets, so `test` can be empty.

    `medians` holds the values used to impute the table's missing data, if known.
    """

    table: DataFrame
    timeline: Timeline
    cutoff: datetime.date | None
    medians: list[Median] | None = None

    @property
    def cutoff_date(self) -> Column:
        return date_literal(self.cutoff)

    @property
    def in_train(self) -> Column:
        return col("week_date") <= self.cutoff_date

    @property
    def subset(self) -> Column:
        return when(self.in_train, "train").otherwise("test")

    @property
    def _quarters_past_cutoff(self) -> Column:
        """Quarter offset from the cutoff, used for partition pruning on `PERIOD_KEY`."""
        if not set(PERIOD_KEY) <= set(self.table.columns):
            return lit(0)
        year_offset = col("year") - year(self.cutoff_date)
        return 4 * year_offset + col("quarter") - quarter(self.cutoff_date)

    @cached_property
    def train(self) -> DataFrame:
        return self.table.filter(self.in_train & (self._quarters_past_cutoff <= 0))

    @property
    def test(self) -> DataFrame:
        return self.table.filter(~self.in_train & (self._quarters_past_cutoff >= 0))

    @property
    def train_rows(self) -> int:
        return self.timeline.through(self.cutoff).rows

    @property
    def test_rows(self) -> int:
        return self.timeline.rows - self.train_rows

    def inner(self, train_fraction: float = TRAIN_FRACTION) -> "Split":
        """Split the training set into train and validation sets, to tune without test leakage."""
        timeline = self.timeline.through(self.cutoff)
        return Split(self.train, timeline, timeline.cutoff(train_fraction))


def split_by_time(table: DataFrame, train_fraction: float = TRAIN_FRACTION) -> Split:
    """Assign the earliest `train_fraction` of the rows, rounded up to whole dates, to training."""
    timeline = Timeline.of(table)
    return Split(table, timeline, timeline.cutoff(train_fraction))
