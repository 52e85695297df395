"""Query name to runner, for tests that drive the library the way users do."""

from wellspring.plans import change_views, cleaning_jobs, decline, loads, operator_views, outages, reporting_gaps, series_history, series_views, store_audit
from wellspring.sources import payload_jobs

RUNNERS = {
    "cleaning_audit": cleaning_jobs.run_cleaning_audit,
    "field_rejects": cleaning_jobs.run_field_rejects,
    "series_profile": cleaning_jobs.run_series_profile,
    "field_summary": cleaning_jobs.run_field_summary,
    "quota_summary": cleaning_jobs.run_quota_summary,
    "field_revisions": cleaning_jobs.run_field_revisions,
    "parse_period": cleaning_jobs.run_parse_period,
    "normalize_month": cleaning_jobs.run_normalize_month,
    "coerce_numeric": cleaning_jobs.run_coerce_numeric,
    "clean_names": cleaning_jobs.run_clean_names,
    "clean_reason": cleaning_jobs.run_clean_reason,
    "shut_in_stored": cleaning_jobs.run_shut_in_stored,
    "clean_series": cleaning_jobs.run_clean_series,
    "clean_fields": cleaning_jobs.run_clean_fields,
    "clean_quotas": cleaning_jobs.run_clean_quotas,
    "typed_tables": cleaning_jobs.run_typed_tables,
    "constraint_check": cleaning_jobs.run_constraint_check,
    "land_series_payloads": payload_jobs.run_land_series_payloads,
    "json_series_extract": payload_jobs.run_json_series_extract,
    "series_select": payload_jobs.run_series_select,
    "api_series_to_store": loads.run_api_series_to_store,
    "pearson_corr": series_views.run_pearson_corr,
    "monthly_production_price": series_views.run_monthly_production_price,
    "quota_compliance": series_views.run_quota_compliance,
    "price_production_rolling": series_views.run_price_production_rolling,
    "operator_share_monthly": operator_views.run_operator_share_monthly,
    "report_lateness": operator_views.run_report_lateness,
    "quota_headroom": series_views.run_quota_headroom,
    "revision_audit": cleaning_jobs.run_revision_audit,
    "series_history": series_history.run_series_history,
    "reporting_gaps": reporting_gaps.run_reporting_gaps,
    "price_lead_correlation": change_views.run_price_lead_correlation,
    "production_change_drivers": change_views.run_production_change_drivers,
    "shut_in_causes": outages.run_shut_in_causes,
    "outage_episodes": outages.run_outage_episodes,
    "field_decline_rates": decline.run_field_decline_rates,
    "stored_field_audit": store_audit.run_stored_field_audit,
}
