"""Each warehouse job against its DuckDB reference query, on the 0.01 sample."""

import pytest

from compare import assert_same_rows
from estrella.plans import jobs
from estrella.plans import reference_sql as ref

CASES = [
    ("dim_customer", ref.DIM_CUSTOMER_SQL), ("dim_courier", ref.DIM_COURIER_SQL),
    ("dim_branch", ref.DIM_BRANCH_SQL), ("dim_incident", ref.DIM_INCIDENT_SQL),
    ("dim_status", ref.DIM_STATUS_SQL), ("dim_date", ref.DIM_DATE_SQL), ("dim_hour", ref.DIM_HOUR_SQL),
    ("fact_snapshot", ref.FACT_SNAPSHOT_SQL), ("fact_hourly", ref.FACT_HOURLY_SQL),
    ("fact_daily", ref.FACT_DAILY_SQL), ("fact_incident", ref.FACT_INCIDENT_SQL),
    ("fact_hourly_own_branch", ref.FACT_HOURLY_OWN_BRANCH_SQL),
    ("fact_daily_own_branch", ref.FACT_DAILY_OWN_BRANCH_SQL),
    ("fact_incident_own_service", ref.FACT_INCIDENT_OWN_SERVICE_SQL),
    ("monthly_demand", ref.MONTHLY_DEMAND_SQL), ("weekday_demand", ref.WEEKDAY_DEMAND_SQL),
    ("hourly_load", ref.HOURLY_LOAD_SQL), ("customer_monthly", ref.CUSTOMER_MONTHLY_SQL),
    ("courier_scorecard", ref.COURIER_SCORECARD_SQL),
    ("top_branch_per_customer", ref.TOP_BRANCH_PER_CUSTOMER_SQL),
    ("top_branch_own_branch", ref.TOP_BRANCH_OWN_BRANCH_SQL),
    ("cycle_time", ref.CYCLE_TIME_SQL), ("phase_bottleneck", ref.PHASE_BOTTLENECK_SQL),
    ("incident_frequency", ref.INCIDENT_FREQUENCY_SQL),
    ("incident_frequency_own_service", ref.INCIDENT_FREQUENCY_OWN_SERVICE_SQL),
    ("customer_branch_volume", ref.CUSTOMER_BRANCH_VOLUME_SQL),
    ("incident_impact_iqr", ref.INCIDENT_IMPACT_IQR_SQL),
    ("weekday_reconciliation", ref.WEEKDAY_RECONCILIATION_SQL),
    ("null_profile", ref.NULL_PROFILE_SQL),
    ("distinct_profile", ref.DISTINCT_PROFILE_SQL),
    ("value_distribution", ref.VALUE_DISTRIBUTION_SQL),
    ("repeated_states", ref.REPEATED_STATES_SQL),
    ("busiest_entity_trace", ref.BUSIEST_ENTITY_TRACE_SQL),
    ("milestone_completeness", ref.MILESTONE_COMPLETENESS_SQL),
    ("sequence_violations", ref.SEQUENCE_VIOLATIONS_SQL),
    ("top_durations", ref.TOP_DURATIONS_SQL),
    ("lookup_audit", ref.LOOKUP_AUDIT_SQL),
    ("range_and_sample", ref.RANGE_AND_SAMPLE_SQL),
    ("source_reference_check", ref.SOURCE_REFERENCE_CHECK_SQL),
    ("duplicate_status_rows", ref.DUPLICATE_STATUS_ROWS_SQL),
    ("late_status_rows", ref.LATE_STATUS_ROWS_SQL),
    ("status_log_clean", ref.STATUS_LOG_CLEAN_SQL),
    ("customer_tax_id_duplicates", ref.CUSTOMER_TAX_ID_DUPLICATES_SQL),
    ("courier_active_monthly", ref.COURIER_ACTIVE_MONTHLY_SQL),
    ("city_monthly_demand", ref.CITY_MONTHLY_DEMAND_SQL),
    ("customer_type_cycle_time", ref.CUSTOMER_TYPE_CYCLE_TIME_SQL),
    ("phase_percentiles_monthly", ref.PHASE_PERCENTILES_MONTHLY_SQL),
    ("assignment_time_by_hour", ref.ASSIGNMENT_TIME_BY_HOUR_SQL),
    ("monthly_growth", ref.MONTHLY_GROWTH_SQL),
    ("city_courier_performance", ref.CITY_COURIER_PERFORMANCE_SQL),
    ("events_milestone_pivot", ref.EVENTS_MILESTONE_PIVOT_SQL),
    ("incident_frequency_normalized", ref.INCIDENT_FREQUENCY_NORMALIZED_SQL),
    ("courier_daily_workload", ref.COURIER_DAILY_WORKLOAD_SQL),
    ("customer_churn_monthly", ref.CUSTOMER_CHURN_MONTHLY_SQL),
    ("courier_tenure_performance", ref.COURIER_TENURE_PERFORMANCE_SQL),
    ("branch_sla_breaches_daily", ref.BRANCH_SLA_BREACHES_DAILY_SQL),
    ("customer_master", ref.CUSTOMER_MASTER_SQL),
    ("incident_status_match", ref.INCIDENT_STATUS_MATCH_SQL),
    ("courier_utilization_daily", ref.COURIER_UTILIZATION_DAILY_SQL),
    ("query_result_table", ref.QUERY_RESULT_TABLE_SQL),
    ("status_path_frequency", ref.STATUS_PATH_FREQUENCY_SQL),
    ("open_backlog_daily", ref.OPEN_BACKLOG_DAILY_SQL),
    ("status_dwell_time", ref.STATUS_DWELL_TIME_SQL),
    ("courier_incident_rate", ref.COURIER_INCIDENT_RATE_SQL),
    ("branch_weekday_hour_load", ref.BRANCH_WEEKDAY_HOUR_LOAD_SQL),
    ("incident_type_monthly", ref.INCIDENT_TYPE_MONTHLY_SQL),
    ("service_funnel_monthly", ref.SERVICE_FUNNEL_MONTHLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sql, sf01)


ODD_CASES = ["fact_snapshot", "fact_incident", "top_branch_own_branch", "incident_impact_iqr",
             "status_log_clean", "duplicate_status_rows", "status_dwell_time", "repeated_states",
             "customer_churn_monthly", "courier_tenure_performance"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(jobs, name)(spark, odd), getattr(ref, name.upper() + "_SQL"), odd)
