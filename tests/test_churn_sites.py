import os

import pytest

from cxlens.plans import churn as ch
from cxlens.plans import sites as st
from tests.compare import compare

CASES = [
    ("churn_by_subscription_month", ch.churn_by_subscription_month, ch.CHURN_BY_SUBSCRIPTION_MONTH_SQL),
    ("churn_by_complaint_status", ch.churn_by_complaint_status, ch.CHURN_BY_COMPLAINT_STATUS_SQL),
    ("churn_by_drop_decile", ch.churn_by_drop_decile, ch.CHURN_BY_DROP_DECILE_SQL),
    ("churned_revenue_by_segment", ch.churned_revenue_by_segment, ch.CHURNED_REVENUE_BY_SEGMENT_SQL),
    ("kpi_by_site", st.kpi_by_site, st.KPI_BY_SITE_SQL),
    ("complaint_rate_by_site", st.complaint_rate_by_site, st.COMPLAINT_RATE_BY_SITE_SQL),
    ("top_complaint_sites", st.top_complaint_sites, st.TOP_COMPLAINT_SITES_SQL),
    ("worst_voice_sites", st.worst_voice_sites, st.WORST_VOICE_SITES_SQL),
    ("site_drop_outliers", st.site_drop_outliers, st.SITE_DROP_OUTLIERS_SQL),
    ("site_throughput_rank", st.site_throughput_rank, st.SITE_THROUGHPUT_RANK_SQL),
    ("five_g_share_by_site", st.five_g_share_by_site, st.FIVE_G_SHARE_BY_SITE_SQL),
    ("screen_mix_by_site", st.screen_mix_by_site, st.SCREEN_MIX_BY_SITE_SQL),
    ("top_data_users_per_site", st.top_data_users_per_site, st.TOP_DATA_USERS_PER_SITE_SQL),
    ("network_coverage_report", st.network_coverage_report, st.NETWORK_COVERAGE_REPORT_SQL),
    ("site_flow_matrix", st.site_flow_matrix, st.SITE_FLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_equivalent_sql(spark, name, job, sql, which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(job(spark, path), sql, path)
    assert ok, msg
