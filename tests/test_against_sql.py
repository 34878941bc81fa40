"""Spark plans against independent DuckDB formulations, on the sf0.01 tables
and on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from foodcomp.operators import ingest_sql, meals_sql, metering_sql, names_sql, quality_sql, search_sql, similarity_sql
from foodcomp.plans import jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("header_tag_map", ingest_sql.HEADER_TAG_MAP_SQL),
    ("clean_food_rows", ingest_sql.CLEAN_FOOD_ROWS_SQL),
    ("normalize_cells", ingest_sql.NORMALIZE_CELLS_SQL),
    ("unpivot_nutrients", ingest_sql.UNPIVOT_NUTRIENTS_SQL),
    ("dedupe_facts", ingest_sql.DEDUPE_FACTS_SQL),
    ("merge_food_master", ingest_sql.MERGE_FOOD_MASTER_SQL),
    ("collect_nutrient_defs", ingest_sql.COLLECT_NUTRIENT_DEFS_SQL),
    ("expand_nutrient_master", ingest_sql.EXPAND_NUTRIENT_MASTER_SQL),
    ("label_definitions", ingest_sql.LABEL_DEFINITIONS_SQL),
    ("records_per_table", ingest_sql.RECORDS_PER_TABLE_SQL),
    ("edition_revisions", ingest_sql.EDITION_REVISIONS_SQL),
    ("nutrient_matrix", quality_sql.NUTRIENT_MATRIX_SQL),
    ("food_similarity", similarity_sql.FOOD_SIMILARITY_SQL),
    ("meal_totals_by_group", meals_sql.MEAL_TOTALS_BY_GROUP_SQL),
    ("nutrient_sources", meals_sql.NUTRIENT_SOURCES_SQL),
    ("food_combinations", meals_sql.FOOD_COMBINATIONS_SQL),
    ("meal_reports", meals_sql.MEAL_REPORTS_SQL),
    ("group_counts", ingest_sql.GROUP_COUNTS_SQL),
    ("food_name_conflicts", ingest_sql.FOOD_NAME_CONFLICTS_SQL),
    ("tag_coverage", ingest_sql.TAG_COVERAGE_SQL),
    ("explode_portions", meals_sql.EXPLODE_PORTIONS_SQL),
    ("validate_portions", meals_sql.VALIDATE_PORTIONS_SQL),
    ("meal_totals", meals_sql.MEAL_TOTALS_SQL),
    ("request_log_ingest", metering_sql.REQUEST_LOG_INGEST_SQL),
    ("quota_decisions", metering_sql.QUOTA_DECISIONS_SQL),
    ("daily_quota_summary", metering_sql.DAILY_QUOTA_SUMMARY_SQL),
    ("endpoint_daily_usage", metering_sql.ENDPOINT_DAILY_USAGE_SQL),
    ("late_request_summary", metering_sql.LATE_REQUEST_SUMMARY_SQL),
    ("key_activity_audit", metering_sql.KEY_ACTIVITY_AUDIT_SQL),
    ("check_negative_values", quality_sql.CHECK_NEGATIVE_VALUES_SQL),
    ("check_mass_balance", quality_sql.CHECK_MASS_BALANCE_SQL),
    ("check_energy_consistency", quality_sql.CHECK_ENERGY_CONSISTENCY_SQL),
    ("check_zero_energy", quality_sql.CHECK_ZERO_ENERGY_SQL),
    ("check_estimated_share", quality_sql.CHECK_ESTIMATED_SHARE_SQL),
    ("check_outliers", quality_sql.CHECK_OUTLIERS_SQL),
    ("list_nutrient_defs", quality_sql.LIST_NUTRIENT_DEFS_SQL),
    ("group_nutrient_means", quality_sql.GROUP_NUTRIENT_MEANS_SQL),
    ("rank_all_nutrients", quality_sql.RANK_ALL_NUTRIENTS_SQL),
    ("nutrient_ranking", quality_sql.NUTRIENT_RANKING_SQL),
    ("reconcile_with_source", quality_sql.RECONCILE_WITH_SOURCE_SQL),
    ("dataset_stats", quality_sql.DATASET_STATS_SQL),
    ("keyword_search", search_sql.KEYWORD_SEARCH_SQL),
    ("quota_usage", metering_sql.QUOTA_USAGE_SQL),
    ("name_hierarchy", names_sql.NAME_HIERARCHY_SQL),
    ("name_path", names_sql.NAME_PATH_SQL),
    ("name_facets", names_sql.NAME_FACETS_SQL),
    ("extract_remarks", names_sql.EXTRACT_REMARKS_SQL),
    ("header_unit_map", names_sql.HEADER_UNIT_MAP_SQL),
    ("attach_group_names", names_sql.ATTACH_GROUP_NAMES_SQL),
    ("conversion_summary", names_sql.CONVERSION_SUMMARY_SQL),
    ("ingest_rejects", names_sql.INGEST_REJECTS_SQL),
    ("name_variants", search_sql.NAME_VARIANTS_SQL),
    ("synonym_aliases", search_sql.SYNONYM_ALIASES_SQL),
    ("compound_aliases", search_sql.COMPOUND_ALIASES_SQL),
    ("build_aliases", search_sql.BUILD_ALIASES_SQL),
    ("alias_stats", search_sql.ALIAS_STATS_SQL),
    ("alias_search", search_sql.ALIAS_SEARCH_SQL),
    ("search_tokens", search_sql.SEARCH_TOKENS_SQL),
    ("token_search", search_sql.TOKEN_SEARCH_SQL),
    ("fallback_search", search_sql.FALLBACK_SEARCH_SQL),
    ("hybrid_search", search_sql.HYBRID_SEARCH_SQL),
    ("unanswered_queries", search_sql.UNANSWERED_QUERIES_SQL),
    ("quality_issues", quality_sql.QUALITY_ISSUES_SQL),
    ("quality_summary", quality_sql.QUALITY_SUMMARY_SQL),
    ("filter_foods", quality_sql.FILTER_FOODS_SQL),
    ("page_foods", quality_sql.PAGE_FOODS_SQL),
    ("food_profile", quality_sql.FOOD_PROFILE_SQL),
    ("union_source_tables", quality_sql.UNION_SOURCE_TABLES_SQL),
    ("meal_key_panel", meals_sql.MEAL_KEY_PANEL_SQL),
    ("header_merge", names_sql.HEADER_MERGE_SQL),
    ("name_metadata_legacy", names_sql.NAME_METADATA_LEGACY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder):
    from tests.conftest import data_dir
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, duck(base), sql)


def test_quota_stream_batch_matches_sql(spark, sf001):
    from foodcomp.sources.tables import Tables
    from foodcomp.streaming import quota
    t = Tables(spark, sf001)
    assert_same_rows(quota.quota_stream_batch(t.api_requests, t.api_keys), duck(sf001),
                     metering_sql.QUOTA_STREAM_SQL)


def test_published_and_exported_tables_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(jobs.snapshot_publish(spark, sf001), con, ingest_sql.DEDUPE_FACTS_SQL)
    assert_same_rows(jobs.jsonl_export(spark, sf001), con, names_sql.JSONL_EXPORT_SQL)
    assert_same_rows(jobs.dictionary_json_io(spark, sf001), con, names_sql.DICTIONARY_JSON_IO_SQL)
