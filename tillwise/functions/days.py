"""Map day numbers to dates, weeks and trading periods."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column, first_match

STEADY_STATE = "Steady state"


def week_of(day: ColumnOrName = "day") -> Column:
    """Return the sequential week number, where days 1 to 7 are week 1."""
    return F.ceil(as_column(day) / 7).cast("int")


@dataclass(frozen=True)
class Calendar:
    """Calendar for the analysis period. Day 1 is `anchor`.

    Households are still enrolling during the first `rampup_weeks` and data is incomplete from `truncated_week` on, so
    trends use the steady-state weeks in between. All expressions are derived from the day number, which avoids joining
    purchases to a calendar table and lets period filters be pushed down to the file scan.
    """

    anchor: date = date(2023, 1, 1)
    last_day: int = 711
    rampup_weeks: int = 16
    truncated_week: int = 102

    def date_of(self, day: ColumnOrName = "day") -> Column:
        return F.date_add(F.lit(self.anchor), as_column(day) - 1)

    def day_of(self, calendar_date: ColumnOrName) -> Column:
        return F.datediff(calendar_date, F.lit(self.anchor)) + 1

    def covers(self, day: ColumnOrName = "day") -> Column:
        return as_column(day).between(1, self.last_day)

    def is_steady(self, day: ColumnOrName = "day") -> Column:
        return as_column(day).between(*self._steady_days())

    def is_in_year(self, year: int, day: ColumnOrName = "day") -> Column:
        return as_column(day).between(*self._days_of(year))

    def steady_days_in(self, year: int) -> int:
        start_days, end_days = zip(self._steady_days(), self._days_of(year))
        return max(0, min(end_days) - max(start_days) + 1)

    def is_rampup(self, week: ColumnOrName = "week_num") -> Column:
        return as_column(week) <= self.rampup_weeks

    def is_truncated(self, week: ColumnOrName = "week_num") -> Column:
        return as_column(week) >= self.truncated_week

    def period_of(self, week: ColumnOrName = "week_num") -> Column:
        """Return the trading period label for a week."""
        periods = {
            f"Ramp-up (Wks 1-{self.rampup_weeks})": self.is_rampup(week),
            f"Truncation (Wk {self.truncated_week})": self.is_truncated(week),
        }
        return first_match(periods, STEADY_STATE)

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, one row per day. `year` is the calendar year; `week_of_year` is the ISO week."""
        days_df = spark.range(1, self.last_day + 1, numPartitions=1).select(
            F.col("id").cast("int").alias("day_int")
        )
        calendar_date = self.date_of("day_int")
        week = week_of("day_int")
        return days_df.withColumns(
            {
                "calendar_date": calendar_date,
                "year": F.year(calendar_date),
                "month": F.month(calendar_date),
                "week_of_year": F.weekofyear(calendar_date),
                "week_num": week,
                "is_rampup": self.is_rampup(week),
                "is_truncation": self.is_truncated(week),
            }
        )

    def _steady_days(self) -> tuple[int, int]:
        return 7 * self.rampup_weeks + 1, min(
            7 * (self.truncated_week - 1), self.last_day
        )

    def _days_of(self, year: int) -> tuple[int, int]:
        return (date(year, 1, 1) - self.anchor).days + 1, (
            date(year, 12, 31) - self.anchor
        ).days + 1


DEFAULT_CALENDAR = Calendar()
