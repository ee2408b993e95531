"""Every job with reference SQL returns what its SQL states, on the smallest extract folder."""

import duckdb
import pytest

from deedlake import jobs
from deedlake.sql import REFERENCE_SQL_FILES, reference_sql
from deedlake.testing import bag_difference

TABLES = ["deed_rows", "deed_rows_alt", "source_files", "region_variants", "city_labels"]

JOBS = {
    "clean_numeric": jobs.clean_numeric, "parse_deal_date": jobs.parse_deal_date,
    "calendar_keys": jobs.calendar_keys, "property_count_default": jobs.property_count_default,
    "classify_property": jobs.classify_property, "strip_text": jobs.strip_text,
    "route_layout": jobs.route_layout, "normalize_headers": jobs.normalize_headers,
    "rename_columns": jobs.rename_columns, "scan_sales_files": jobs.scan_sales_files,
    "load_region_mapping": jobs.load_region_mapping_table, "canonicalize_region": jobs.canonicalize_region,
    "split_city_district": jobs.split_city_district, "conform_schema": jobs.conform_schema,
    "write_sales_lake": jobs.write_sales_lake, "sales_for_quarter": jobs.sales_for_quarter,
    "ingest_clean_sales": jobs.ingest_clean_sales, "load_sales_warehouse": jobs.load_sales_warehouse,
    "stage_sales": jobs.stage_sales, "seasonal_patterns": jobs.seasonal_patterns,
    "emerging_cities": jobs.emerging_cities, "deal_size_trends": jobs.deal_size_trends,
    "quality_report": jobs.quality_report, "export_marts_csv": jobs.export_marts_csv,
    "ingest_profile": jobs.ingest_profile, "ingest_audit": jobs.ingest_audit,
    "yearly_city_stats": jobs.yearly_city_stats, "city_year_range": jobs.city_year_range,
    "monthly_price_index": jobs.monthly_price_index, "district_activity": jobs.district_activity,
    "check_not_null": jobs.check_not_null, "check_accepted_values": jobs.check_accepted_values,
    "read_marts_csv": jobs.read_marts_csv, "rejected_sales": jobs.rejected_sales,
    "seasonal_heatmap": jobs.seasonal_heatmap, "seasonal_average": jobs.seasonal_average,
    "top_emerging_cities": jobs.top_emerging_cities, "deal_size_series": jobs.deal_size_series,
    "market_kpis": jobs.market_kpis, "filter_domains": jobs.filter_domains,
    "translate_region": jobs.translate_region, "publish_models": jobs.publish_models,
    "audit_deliveries": jobs.audit_deliveries,
    "deal_size_changes": jobs.deal_size_changes,
    "outperforming_quarters": jobs.outperforming_quarters,
    "region_decision_brief": jobs.region_decision_brief,
    "rebuild_marts": jobs.rebuild_marts,
    "duplicate_references": jobs.duplicate_references,
    "city_spellings": jobs.city_spellings, "deduplicate_sales": jobs.deduplicate_sales,
    "implausible_prices": jobs.implausible_prices, "quarter_completeness": jobs.quarter_completeness,
}


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, sf_small, name):
    assert name in REFERENCE_SQL_FILES
    actual = JOBS[name](spark, sf_small)
    expected = duck.sql(reference_sql(name)).df()
    assert list(expected.columns) == actual.columns
    assert bag_difference(actual, expected) == []
