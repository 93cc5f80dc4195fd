import pytest

from fleetsurge.plans import reference_sql as ref
from fleetsurge.plans import surges
from tests.oracle import assert_same

CASES = [
    ("windowed_dropoffs", ref.WINDOWED_DROPOFFS_SQL, 1),
    ("zone_window_activity", ref.ZONE_WINDOW_ACTIVITY_SQL, 1),
    ("closed_windowed_dropoffs", ref.CLOSED_WINDOWED_DROPOFFS_SQL, 1),
    ("zone_anomaly_scores", ref.ZONE_ANOMALY_SCORES_SQL, 1),
    ("zone_surge_detection", ref.ZONE_SURGE_DETECTION_SQL, 0),
    ("capped_history_surges", ref.CAPPED_HISTORY_SURGES_SQL, 0),
    ("seasonal_anomaly_scores", ref.SEASONAL_ANOMALY_SCORES_SQL, 1),
    ("gap_filled_dropoffs", ref.GAP_FILLED_DROPOFFS_SQL, 1),
    ("gap_filled_surge_detection", ref.GAP_FILLED_SURGE_DETECTION_SQL, 0),
    ("hourly_zone_surges", ref.HOURLY_ZONE_SURGES_SQL, 1),
    ("event_type_surges", ref.EVENT_TYPE_SURGES_SQL, 1),
    ("ride_view_surges", ref.RIDE_VIEW_SURGES_SQL, 1),
    ("zone_surge_daily_summary", ref.ZONE_SURGE_DAILY_SUMMARY_SQL, 1),
]


@pytest.mark.parametrize("name,sql,min_rows", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, min_rows):
    assert_same(getattr(surges, name)(spark, sf001), sql, sf001, min_rows=min_rows)


def test_event_type_surges_counts(spark, data_root):
    import os
    counts = [surges.event_type_surges(spark, os.path.join(data_root, sf)).count()
              for sf in ("sf0.001", "sf0.01", "sf0.1")]
    assert counts == [14, 17, 2]


def test_ride_view_surges_counts(spark, data_root):
    import os
    counts = [surges.ride_view_surges(spark, os.path.join(data_root, sf)).count()
              for sf in ("sf0.001", "sf0.01", "sf0.1")]
    assert counts == [0, 38, 203]
