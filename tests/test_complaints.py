import os

import pytest

from cxlens.plans import complaints as c
from tests.compare import compare

CASES = [
    ("complaints_in_window", c.complaints_in_window, c.COMPLAINTS_IN_WINDOW_SQL),
    ("complaints_deduplicated", c.complaints_deduplicated, c.COMPLAINTS_DEDUPLICATED_SQL),
    ("complaints_daily", c.complaints_daily, c.COMPLAINTS_DAILY_SQL),
    ("technical_tickets_7day_avg", c.technical_tickets_7day_avg, c.TECHNICAL_TICKETS_7DAY_AVG_SQL),
    ("repeat_complainants", c.repeat_complainants, c.REPEAT_COMPLAINANTS_SQL),
    ("ticket_gaps", c.ticket_gaps, c.TICKET_GAPS_SQL),
    ("complaint_episodes", c.complaint_episodes, c.COMPLAINT_EPISODES_SQL),
    ("top_complainants", c.top_complainants, c.TOP_COMPLAINANTS_SQL),
    ("ticket_hour_profile", c.ticket_hour_profile, c.TICKET_HOUR_PROFILE_SQL),
    ("late_ticket_report", c.late_ticket_report, c.LATE_TICKET_REPORT_SQL),
    ("tickets_by_segment", c.tickets_by_segment, c.TICKETS_BY_SEGMENT_SQL),
    ("approx_heavy_complainants", c.approx_heavy_complainants, c.APPROX_HEAVY_COMPLAINANTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_equivalent_sql(spark, name, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(job(spark, path), sql, path)
    assert ok, msg



@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_note_term_frequency(spark, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(c.note_term_frequency(spark, path), c.NOTE_TERM_FREQUENCY_SQL, path)
    assert ok, msg
