"""Escalation policy that maps the duration of a data gap to an escalation level."""

from collections.abc import Iterable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.clock import MINUTE
from feedwarden.sources.tables import collect_settings


class EscalationLevel(NamedTuple):
    """An escalation level and its gap threshold in whole minutes."""

    gap_level: int
    min_gap_minutes: int

    @property
    def min_gap_micros(self) -> int:
        """The smallest gap in microseconds whose minutes, truncated toward zero, reach this level."""
        if self.min_gap_minutes > 0:
            return self.min_gap_minutes * MINUTE
        return (self.min_gap_minutes - 1) * MINUTE + 1


class Ladder:
    """Escalation levels, ordered by increasing gap threshold.

    A gap is assigned the highest level whose threshold it meets. A level whose threshold is at or
    above that of a higher level is therefore unreachable, and is excluded from `rungs`.
    """

    def __init__(self, levels: Iterable[tuple[int, int]]) -> None:
        self.rungs: list[EscalationLevel] = []
        for level in sorted((EscalationLevel(*row) for row in levels), reverse=True):
            if not self.rungs or level.min_gap_minutes < self.rungs[0].min_gap_minutes:
                self.rungs.insert(0, level)

    @classmethod
    def from_table(cls, levels: DataFrame) -> Self:
        """Build the policy from an `escalation_levels` table."""
        return cls(collect_settings(levels.select(*EscalationLevel._fields)))

    @property
    def top_level(self) -> int:
        """The most urgent level; 0 if there are no levels."""
        return self.rungs[-1].gap_level if self.rungs else 0

    def level_reached(self, gap_minutes: Column) -> Column:
        """Return the level for a gap, or null if it is below every threshold."""
        cases = [
            F.when(gap_minutes >= level.min_gap_minutes, level.gap_level)
            for level in reversed(self.rungs)
        ]
        return F.coalesce(*cases, F.lit(None)).cast("long")

    def station_level(self, gap_minutes: Column) -> Column:
        """Return a station's level: 0 if healthy, `top_level` if it never reported (a null gap)."""
        level = F.coalesce(self.level_reached(gap_minutes), F.lit(0))
        return F.when(gap_minutes.isNull(), self.top_level).otherwise(level)
