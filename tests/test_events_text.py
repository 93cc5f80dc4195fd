import pytest

from fleetsurge.plans import questions, ride_events
from fleetsurge.plans import reference_sql as ref
from tests.oracle import assert_same

CASES = [
    (ride_events.validate_ride_events, ref.VALIDATE_RIDE_EVENTS_SQL, 1),
    (ride_events.window_index, ref.WINDOW_INDEX_SQL, 1),
    (ride_events.day_part_labels, ref.DAY_PART_LABELS_SQL, 1),
    (ride_events.incident_summary, ref.INCIDENT_SUMMARY_SQL, 1),
    (ride_events.unknown_zone_events, ref.UNKNOWN_ZONE_EVENTS_SQL, 1),
    (questions.surge_percent, ref.SURGE_PERCENT_SQL, 1),
    (questions.surge_question_text, ref.SURGE_QUESTION_TEXT_SQL, 1),
    (questions.retrieval_text, ref.RETRIEVAL_TEXT_SQL, 1),
    (ride_events.collapsed_ride_events, ref.COLLAPSED_RIDE_EVENTS_SQL, 1),
]


@pytest.mark.parametrize("job,sql,min_rows", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, min_rows):
    assert_same(job(spark, sf001), sql, sf001, min_rows=min_rows)
