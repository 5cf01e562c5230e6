"""Each query at sf0.01 against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from dealerlake.plans import cleaning, marts, quality, reports, vehicles
from tests.compare import assert_same_rows, duck

CASES = {
    "clean_customers": (cleaning.clean_customers, cleaning.CUSTOMERS_CLEAN_SQL),
    "clean_sales": (cleaning.clean_sales, cleaning.SALES_CLEAN_SQL),
    "clean_after_sales": (cleaning.clean_after_sales, cleaning.AFTER_SALES_CLEAN_SQL),
    "dm_sales_summary": (marts.dm_sales_summary, marts.SALES_MART_SQL),
    "dm_aftersales_summary": (marts.dm_aftersales_summary, marts.AFTERSALES_MART_SQL),
    "dob_flag_counts": (reports.dob_flag_counts, reports.DOB_FLAG_COUNTS_SQL),
    "customer_type_counts": (reports.customer_type_counts, reports.CUSTOMER_TYPE_COUNTS_SQL),
    "sales_by_model_year": (reports.sales_by_model_year, reports.SALES_BY_MODEL_YEAR_SQL),
    "units_by_price_class_month": (reports.units_by_price_class_month,
                                   reports.UNITS_BY_PRICE_CLASS_MONTH_SQL),
    "customer_type_revenue": (reports.customer_type_revenue, reports.CUSTOMER_TYPE_REVENUE_SQL),
    "revenue_by_province": (reports.revenue_by_province, reports.REVENUE_BY_PROVINCE_SQL),
    "late_sales_entries": (reports.late_sales_entries, reports.LATE_SALES_ENTRIES_SQL),
    "duplicate_sale_groups": (reports.duplicate_sale_groups, reports.DUPLICATE_SALE_GROUPS_SQL),
    "unknown_customer_sales": (reports.unknown_customer_sales, reports.UNKNOWN_CUSTOMER_SALES_SQL),
    "service_visits_by_type_month": (reports.service_visits_by_type_month,
                                     reports.SERVICE_VISITS_BY_TYPE_MONTH_SQL),
    "unknown_vin_visits": (reports.unknown_vin_visits, reports.UNKNOWN_VIN_VISITS_SQL),
    "vehicles_without_service": (reports.vehicles_without_service,
                                 reports.VEHICLES_WITHOUT_SERVICE_SQL),
    "first_service_lag": (reports.first_service_lag, reports.FIRST_SERVICE_LAG_SQL),
    "service_interval_stats": (reports.service_interval_stats, reports.SERVICE_INTERVAL_STATS_SQL),
    "top_serviced_vins_per_year": (reports.top_serviced_vins_per_year,
                                   reports.TOP_SERVICED_VINS_PER_YEAR_SQL),
    "serviced_customers_without_address": (reports.serviced_customers_without_address,
                                           reports.SERVICED_CUSTOMERS_WITHOUT_ADDRESS_SQL),
    "vin_ownership_mismatch": (reports.vin_ownership_mismatch, reports.VIN_OWNERSHIP_MISMATCH_SQL),
    "customer_lifetime_summary": (reports.customer_lifetime_summary,
                                  reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "priority_mix_by_year": (reports.priority_mix_by_year, reports.PRIORITY_MIX_BY_YEAR_SQL),
    "aftersales_mart_key_conflicts": (reports.aftersales_mart_key_conflicts,
                                      reports.AFTERSALES_MART_KEY_CONFLICTS_SQL),
    "quality_counts": (quality.quality_counts, quality.QUALITY_COUNTS_SQL),
    "service_reminders": (reports.service_reminders, reports.SERVICE_REMINDERS_SQL),
    "repeat_buyers": (reports.repeat_buyers, reports.REPEAT_BUYERS_SQL),
    "repeat_repairs": (vehicles.repeat_repairs, vehicles.REPEAT_REPAIRS_SQL),
    "service_retention_cohorts": (vehicles.service_retention_cohorts,
                                  vehicles.SERVICE_RETENTION_COHORTS_SQL),
    "vehicle_ownership_history": (vehicles.vehicle_ownership_history,
                                  vehicles.VEHICLE_OWNERSHIP_HISTORY_SQL),
    "price_outliers": (vehicles.price_outliers, vehicles.PRICE_OUTLIERS_SQL),
    "address_table_violations": (quality.address_table_violations,
                                 quality.ADDRESS_TABLE_VIOLATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, scale, tmp_path):
    from tests.conftest import tables_dir
    folder = tables_dir(scale)
    job, sql = CASES[name]
    kwargs = {"lake_dir": str(tmp_path / "lake")} if "lake_dir" in job.__code__.co_varnames else {}
    assert_same_rows(job(spark, folder, **kwargs), duck(folder), sql)
