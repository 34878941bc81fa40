"""Named jobs: one function per query, taking a session and the folder of the
input tables and returning the result DataFrame (lazy; nothing is collected).

These are the entry points a scheduler or notebook calls; each wires the
input tables to the operators in :mod:`foodcomp.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodcomp.operators import catalog, habits, ingest, meals, metering, quality, search, similarity, spelling
from foodcomp.plans import exports, publish
from foodcomp.plans.snapshot import PublishedSnapshot, Snapshot
from foodcomp.session import ensure_checkpoint_dir
from foodcomp.sources.tables import Tables


def _snapshot(spark: SparkSession, base: str, root: str | None, materialize: bool = False) -> Snapshot:
    """The snapshot published under ``root`` when given, else one derived from the raw grids."""
    return PublishedSnapshot(spark, base, root) if root else Snapshot(spark, base, materialize=materialize)


# -- ingest -----------------------------------------------------------------

def header_tag_map(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.header_tag_map(s.sheet_rows, s.layouts)


def header_unit_map(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.header_unit_map(s.sheet_rows, s.layouts)


def header_merge(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.header_merge(s.sheet_rows, s.layouts)


def clean_food_rows(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.clean_food_rows(s.sheet_rows, s.layouts)


def normalize_cells(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.normalize_cells(s.sheet_rows, s.layouts)


def unpivot_nutrients(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.unpivot_nutrients(s.sheet_rows, s.layouts)


def union_source_tables(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.union_source_tables(s.sheet_rows, s.layouts)


def dedupe_facts(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).facts


def merge_food_master(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).master


def collect_nutrient_defs(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.collect_nutrient_defs(s.sheet_rows, s.layouts)


def label_definitions(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).definitions


def expand_nutrient_master(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.expand_nutrient_master(s.labels, s.suffixes, s.layouts)


def tag_coverage(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.tag_coverage(s.sheet_rows, s.layouts, s.labels, s.suffixes)


def attach_group_names(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.attach_group_names(s.sheet_rows, s.layouts, s.food_groups)


def name_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.name_hierarchy(s.sheet_rows, s.layouts)


def name_path(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.name_path(s.sheet_rows, s.layouts)


def name_facets(spark: SparkSession, base: str) -> DataFrame:
    return ingest.name_facets_of(Snapshot(spark, base).master)


def name_metadata_legacy(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.name_metadata_legacy(s.sheet_rows, s.layouts)


def extract_remarks(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.extract_remarks(s.sheet_rows, s.layouts)


def conversion_summary(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.conversion_summary(s.sheet_rows, s.layouts)


def food_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.food_name_conflicts(s.sheet_rows, s.layouts)


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.ingest_rejects(s.sheet_rows, s.layouts, s.food_groups)


def edition_revisions(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return ingest.edition_revisions(s.sheet_rows, s.layouts)


# -- catalogue --------------------------------------------------------------

def records_per_table(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return catalog.records_per_table(_snapshot(spark, base, snapshot_root).facts)


def dataset_stats(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return catalog.dataset_stats(s.master, s.definitions, s.facts, s.layouts)


def sample_foods(spark: SparkSession, base: str, n: int = 10, seed: int = 42,
                 snapshot_root: str | None = None) -> DataFrame:
    return catalog.sample_foods(_snapshot(spark, base, snapshot_root).master, n=n, seed=seed)


def filter_foods(spark: SparkSession, base: str, snapshot_root: str | None = None, **filters) -> DataFrame:
    return catalog.filter_foods(_snapshot(spark, base, snapshot_root).master, **filters)


def page_foods(spark: SparkSession, base: str, limit: int = 50, offset: int = 0,
               snapshot_root: str | None = None, **filters) -> DataFrame:
    return catalog.page_foods(_snapshot(spark, base, snapshot_root).master, limit=limit, offset=offset, **filters)


def list_nutrient_defs(spark: SparkSession, base: str, table: str | None = None,
                       snapshot_root: str | None = None) -> DataFrame:
    return catalog.list_nutrient_defs(_snapshot(spark, base, snapshot_root).definitions, table=table)


def food_profile(spark: SparkSession, base: str, table: str | None = None, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return catalog.food_profile(s.master, s.facts, s.definitions, table=table)


def group_counts(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return catalog.group_counts(_snapshot(spark, base, snapshot_root).master)


def nutrient_ranking(spark: SparkSession, base: str, tag: str = "ENERC_KCAL", table: str = "main",
                     limit: int = 20, order: str = "desc", snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return catalog.nutrient_ranking(s.master, s.facts, s.definitions, tag, table=table,
                                    limit=limit, order=order)


def rank_all_nutrients(spark: SparkSession, base: str, k: int = 10, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return catalog.rank_all_nutrients(s.master, s.facts, s.definitions, k=k)


def group_nutrient_means(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return catalog.group_nutrient_means(s.master, s.facts)


def nutrient_value_quantiles(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return catalog.nutrient_value_quantiles(_snapshot(spark, base, snapshot_root).facts)


def fit_energy_factors(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return catalog.fit_energy_factors(s.master, s.facts)


def food_similarity(spark: SparkSession, base: str, k: int = 10, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return similarity.food_similarity(s.master, s.facts, k=k)


# -- meals ------------------------------------------------------------------

def explode_portions(spark: SparkSession, base: str) -> DataFrame:
    return meals.explode_portions(Tables(spark, base).meal_specs)


def validate_portions(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return meals.validate_portions(s.t.meal_specs, s.master)


def meal_totals(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    """Totals of every meal in ``base``; foods and facts come from the published
    snapshot under ``snapshot_root`` when given, else from the raw grids."""
    s = _snapshot(spark, base, snapshot_root)
    return meals.meal_totals(s.t.meal_specs, s.master, s.facts, s.definitions)


def meal_key_panel(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return meals.meal_key_panel(s.t.meal_specs, s.master, s.facts, s.definitions)


def meal_totals_by_group(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return meals.meal_totals_by_group(s.t.meal_specs, s.master, s.facts, s.definitions)


def nutrient_sources(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return meals.nutrient_sources(s.t.meal_specs, s.master, s.facts, s.definitions)


def meal_reports(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return meals.meal_reports(s.t.meal_specs, s.master, s.facts, s.definitions)


def dietary_patterns(spark: SparkSession, base: str, k: int = 8, out: str | None = None, snapshot_root: str | None = None) -> DataFrame:
    """The pattern of every valid meal; each pattern's size and mean shares are written to ``out``."""
    s = _snapshot(spark, base, snapshot_root)
    found, shares = habits.dietary_patterns(s.t.meal_specs, s.master, s.facts, s.definitions, k)
    shares.write.parquet(out or output_dir(spark, "patterns"))
    return found


def food_combinations(spark: SparkSession, base: str, min_meals: int = 5, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return habits.food_combinations(s.t.meal_specs, s.master, min_meals)


# -- quality ----------------------------------------------------------------

def nutrient_matrix(spark: SparkSession, base: str, tags: list[str] | None = None, table: str = "main",
                    snapshot_root: str | None = None) -> DataFrame:
    """Every food with a column for each of ``tags``, the headline nutrients unless given."""
    s = _snapshot(spark, base, snapshot_root)
    return quality.nutrient_matrix(s.master, s.facts, tags or meals.KEY_PANEL_TAGS, table)


def check_negative_values(spark: SparkSession, base: str, home_table_only: bool = False,
                          snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return quality.check_negative_values(s.master, s.facts, s.definitions, home_table_only)


def check_mass_balance(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return quality.check_mass_balance(s.master, s.facts)


def check_energy_consistency(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return quality.check_energy_consistency(s.master, s.facts)


def check_zero_energy(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return quality.check_zero_energy(s.master, s.facts)


def check_estimated_share(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return quality.check_estimated_share(_snapshot(spark, base, snapshot_root).facts)


def check_outliers(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return quality.check_outliers(s.master, s.facts)


def quality_issues(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return quality.quality_issues(s.master, s.facts, s.definitions)


def quality_summary(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return quality.quality_summary(quality_issues(spark, base, snapshot_root))


class AuditFailed(Exception):
    """The audit found errors. Its issue table is written all the same."""


def audit(spark: SparkSession, base: str, out: str | None = None, snapshot_root: str | None = None) -> DataFrame:
    """Write the issue table to ``out`` and return it; raise :class:`AuditFailed` if it holds errors."""
    out = out or output_dir(spark, "quality_issues")
    quality_issues(spark, base, snapshot_root).write.mode("errorifexists").parquet(out)
    issues = spark.read.parquet(out)
    found = quality.quality_summary(issues).first()
    if not found["passed"]:
        raise AuditFailed(f"{found['errors']} errors, listed in {out}")
    return issues


# -- metering ---------------------------------------------------------------

def request_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    return metering.request_log(Tables(spark, base).api_requests)


def quota_decisions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return metering.quota_decisions(metering.request_log(t.api_requests), t.api_keys)


def quota_usage(spark: SparkSession, base: str, day: str = "2026-11-15") -> DataFrame:
    t = Tables(spark, base)
    return metering.quota_usage(metering.request_log(t.api_requests, day=day), t.api_keys)


def daily_quota_summary(spark: SparkSession, base: str) -> DataFrame:
    return metering.daily_quota_summary(quota_decisions(spark, base))


def endpoint_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    return metering.endpoint_daily_usage(request_log_ingest(spark, base))


def approx_active_keys(spark: SparkSession, base: str) -> DataFrame:
    return metering.approx_active_keys(request_log_ingest(spark, base))


def late_request_summary(spark: SparkSession, base: str, lateness_seconds: int = 3600) -> DataFrame:
    return metering.late_request_summary(request_log_ingest(spark, base), lateness_seconds)


def key_activity_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return metering.key_activity_audit(metering.request_log(t.api_requests), t.api_keys)


# -- search -----------------------------------------------------------------

def name_variants(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return search.name_variants(_snapshot(spark, base, snapshot_root).master)


def synonym_aliases(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root)
    return search.synonym_aliases(s.term_matches, s.synonyms)


def compound_aliases(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.compound_aliases(s.term_matches, s.synonyms)


def build_aliases(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.build_aliases(s.master, s.term_matches, s.synonyms)


def alias_stats(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.alias_stats(s.aliases, s.master)


def search_tokens(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.search_tokens(s.master, s.aliases)


def keyword_search(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.keyword_search(s.t.search_queries, s.master)


def token_search(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.token_search(s.t.search_queries, s.postings)


def alias_search(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.alias_search(s.t.search_queries, s.aliases)


def fallback_search(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.fallback_search(s.t.search_queries, s.postings, s.aliases)


def _hybrid(s: Snapshot) -> DataFrame:
    return search.hybrid_search(s.t.search_queries, s.master, s.postings, s.aliases)


def hybrid_search(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    return _hybrid(_snapshot(spark, base, snapshot_root, materialize=True))


def unanswered_queries(spark: SparkSession, base: str, snapshot_root: str | None = None) -> DataFrame:
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    return search.unanswered_queries(s.t.search_queries, _hybrid(s))


def spelling_suggestions(spark: SparkSession, base: str, k: int = 5, snapshot_root: str | None = None) -> DataFrame:
    """The closest aliases for every query that no search stage answers. The queries are
    stored first: two sides of the search for neighbours need them."""
    s = _snapshot(spark, base, snapshot_root, materialize=True)
    ensure_checkpoint_dir(spark)
    missed = search.unanswered_queries(s.t.search_queries, _hybrid(s)).select("query").checkpoint()
    return spelling.spelling_suggestions(missed, s.aliases, k)


# -- publishing and exports ---------------------------------------------------

def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}/{publish.new_run_id()}"


def snapshot_publish(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the snapshot and return its fact table as read back from storage."""
    root = root or output_dir(spark, "snapshot")
    s = Snapshot(spark, base)
    run_id = publish.publish_snapshot(s, root)
    return publish.read_snapshot(spark, root, run_id)["food_nutrients"].select(
        "food_number", "tag", "table_id", "value", "estimated")


def jsonl_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "jsonl")
    exports.export_jsonl(Snapshot(spark, base), out)
    return exports.read_foods_jsonl(spark, out)


def dictionary_json_io(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each main workbook's merged header as a column dictionary document,
    plus definitions, nutrient master and source metadata arrays, and read the dictionaries back."""
    out = out or output_dir(spark, "dictionaries")
    s = Snapshot(spark, base)
    headers = ingest.header_merge(s.sheet_rows, s.layouts)
    exports.write_dictionaries(headers, f"{out}/columns")
    exports.write_json_array(s.definitions, f"{out}/nutrient_defs")
    exports.write_json_array(ingest.expand_nutrient_master(s.labels, s.suffixes, s.layouts), f"{out}/nutrient_master")
    exports.write_json_array(s.layouts.withColumn("key_cols", F.to_json("key_cols")),
                             f"{out}/sources")
    return exports.read_dictionaries(spark, f"{out}/columns")


def nested_document_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "documents")
    exports.export_nested_documents(Snapshot(spark, base), out)
    return spark.read.json(out)


def main_table_convert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "main_table")
    exports.convert_main_table(Snapshot(spark, base), out)
    return spark.read.json(f"{out}/foods")


def reconcile_with_source(spark: SparkSession, base: str) -> DataFrame:
    s = Snapshot(spark, base)
    return quality.reconcile_with_source(ingest.clean_food_rows(s.sheet_rows, s.layouts), s.master)
