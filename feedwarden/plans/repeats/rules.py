"""Rule configuration for the repeated-value check."""

import itertools
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedwarden.sources.tables import collect_settings


class RepeatRule(NamedTuple):
    """Report runs of at least `min_repeating_ts` equal readings within a `last_hours` lookback."""

    last_hours: int = 4
    min_repeating_ts: int = 4

    @property
    def is_demanding(self) -> bool:
        """Whether the minimum run length exceeds the lookback in hours. Sweeps skip such rules."""
        return self.min_repeating_ts > self.last_hours


RULE_COLUMNS = RepeatRule._fields

# Default rule for the hourly check.
HOURLY_RULE = RepeatRule()


def _filter_rules(
    rules: Iterable[tuple[int, int]], keep_demanding: bool
) -> list[RepeatRule]:
    distinct_rules = sorted({RepeatRule(*rule) for rule in rules})
    return [rule for rule in distinct_rules if keep_demanding or not rule.is_demanding]


def build_rule_grid(
    lookback_hours: Iterable[int],
    min_run_lengths: Iterable[int],
    keep_demanding: bool = False,
) -> list[RepeatRule]:
    """Build rules from the Cartesian product of lookbacks and minimum run lengths."""
    return _filter_rules(
        itertools.product(lookback_hours, min_run_lengths), keep_demanding
    )


def load_rules(rules_df: DataFrame, keep_demanding: bool = False) -> list[RepeatRule]:
    """Collect the distinct rules from `rules_df`."""
    return _filter_rules(
        collect_settings(rules_df.select(*RULE_COLUMNS)), keep_demanding
    )
