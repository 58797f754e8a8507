"""Alert rule configuration for the source check."""

import itertools
import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedwarden.operators.aggregates import AGGREGATES
from feedwarden.sources.tables import collect_settings

logger = logging.getLogger(__name__)


class DiscrepancyRule(NamedTuple):
    """Alert when `diff_func` of the percentage differences over `last_n_hours` reaches the threshold."""

    threshold_pct: float = 15.0
    last_n_hours: int = 3
    diff_func: str = "median"


RULE_COLUMNS = DiscrepancyRule._fields

# Default rules for the hourly check and for ad hoc investigations.
HOURLY_RULE = DiscrepancyRule()
AD_HOC_RULES = (DiscrepancyRule(diff_func="median"), DiscrepancyRule(diff_func="max"))


def build_rule_grid(
    thresholds: Iterable[float],
    lookback_hours: Iterable[int],
    aggregates: Iterable[str],
) -> list[DiscrepancyRule]:
    """Build a rule for every combination of threshold, lookback and aggregate."""
    combinations = itertools.product(thresholds, lookback_hours, aggregates)
    return [DiscrepancyRule(*settings) for settings in combinations]


def load_rules(table: DataFrame) -> list[DiscrepancyRule]:
    """Load the distinct rules from `table`, logging and skipping any with an unknown aggregate."""
    rules = [
        DiscrepancyRule(*row) for row in collect_settings(table.select(*RULE_COLUMNS))
    ]
    for rule in rules:
        if rule.diff_func not in AGGREGATES:
            logger.warning(
                "skipping %s: the aggregate is not one of %s", rule, list(AGGREGATES)
            )
    return [rule for rule in rules if rule.diff_func in AGGREGATES]
