"""Tests for outbox messages, their attachments and pagination."""

from collections import defaultdict
from functools import partial

import pytest

from feedwarden.plans.discrepancy import queries as discrepancy
from feedwarden.plans.notifications import queries
from feedwarden.plans.notifications.reports import read_outbox
from feedwarden.plans.repeats import queries as repeats
from feedwarden.plans.silence import queries as silence
from feedwarden.schemas import METER, SCADA
from tests.builders import at, make_feed, write_tables
from tests.comparison import assert_rows

SOURCES = "SCADA METER DIFFERENCE"
REPEATS = "REPEATED TIMESTAMPS"
ALL_SILENT_AS_OF = at("10:00", "2025-01-09")


def test_each_hourly_run_has_its_own_messages_and_attachments(spark, tmp_path):
    start = at("07:00")
    data_dir = write_tables(
        tmp_path / "data",
        readings=make_feed("A", start, "8 8 8 8 null")
        + make_feed("A", start, "4 5", METER)
        + make_feed("B", start, "2 2 2 2 2"),
        stations=[("A", "Two\nlines", "SOLAR", 10.0)],
    )
    output_dir = str(tmp_path / "output")
    attachments = queries.message_attachments(spark, data_dir, at("09:00"), output_dir)
    messages = queries.notification_outbox(
        spark, data_dir, at("10:00"), output=output_dir
    )
    assert_rows(
        messages.select("check_name", "num_findings"), [(SOURCES, 1), (REPEATS, 2)]
    )
    assert read_outbox(spark, output_dir).select("chart_path").distinct().count() == 4

    stuck_chart = f"A_Two\nlines: {SCADA} (4 repeats)", 5, start, at("08:00")
    assert_rows(
        attachments.drop("subject"),
        [
            (
                SOURCES,
                1,
                "A",
                None,
                1,
                "A Two\nlines 43.5% [median]",
                2,
                start,
                at("07:15"),
            ),
            (
                REPEATS,
                1,
                "B",
                SCADA,
                1,
                f"B_: {SCADA} (5 repeats)",
                5,
                start,
                at("08:00"),
            ),
            (REPEATS, 2, "A", SCADA, 2, *stuck_chart),
            (REPEATS, 3, "A", SCADA, 2, *stuck_chart),
        ],
    )


@pytest.mark.parametrize(
    ("whole", "paged", "options"),
    [
        (discrepancy.discrepancy_chart_data, discrepancy.discrepancy_chart_pages, {}),
        (repeats.repeat_chart_data, repeats.repeat_chart_pages, {}),
        (
            partial(silence.recipient_digest, as_of=ALL_SILENT_AS_OF),
            silence.recipient_digest_pages,
            {"as_of": ALL_SILENT_AS_OF, "page_size": 2},
        ),
        (queries.notification_outbox, queries.notification_pages, {"page_size": 2}),
    ],
)
def test_concatenated_pages_match_unpaginated_result(
    strained, odd_dir, whole, paged, options
):
    pages = paged(strained, odd_dir, **options)
    num_key_cols = pages.columns.index("page")
    rows = pages.orderBy("page").collect()
    items_by_key = defaultdict(list)
    for row in rows:
        items_by_key[row[:num_key_cols]] += row[-1]
    assert len(rows) > len(items_by_key)
    assert items_by_key == {
        row[:num_key_cols]: row[-1] for row in whole(strained, odd_dir).collect()
    }
