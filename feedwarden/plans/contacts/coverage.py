"""Contact coverage audit that finds stations with no alert recipients before an outage occurs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.plans.contacts.sheet import is_single_email
from feedwarden.plans.silence.check import route_alerts
from feedwarden.plans.silence.ladder import Ladder
from feedwarden.schemas import STATION


def count_recipients_per_level(
    stations: DataFrame, contacts: DataFrame, policy: Ladder
) -> DataFrame:
    """Count recipients and valid email addresses per station and escalation level.

    Uses the same alert routing as the silence check, so contact rows that the check would not
    match are not counted.
    """
    gap_levels = [level.gap_level for level in policy.rungs if level.gap_level > 0]
    gap_level = F.explode(F.lit(gap_levels).cast("array<long>")).alias("gap_level")
    num_deliverable = F.count_if(is_single_email(F.col("email")))
    return (
        route_alerts(stations.select(STATION, gap_level), contacts)
        .groupBy(STATION, "gap_level")
        .agg(
            F.count("email").alias("num_recipients"),
            num_deliverable.alias("num_deliverable"),
            (num_deliverable > 0).alias("is_covered"),
        )
    )
