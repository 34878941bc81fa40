"""The published snapshot, derived lazily from the input tables of one folder.

``Snapshot(spark, base)`` exposes the core frames every query builds on —
clean rows, food master, fact table, nutrient definitions — as lazy
DataFrames. Nothing is computed until an action runs, and Catalyst prunes
whatever a given query does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from foodcomp.operators import ingest, search
from foodcomp.session import ensure_checkpoint_dir
from foodcomp.sources.tables import Tables


class Snapshot:
    """Core frames of one input folder.

    With ``materialize=True`` the frames that queries reference several times
    (foods, facts, definitions, aliases, token postings) are computed once and
    checkpointed into ``spark.checkpoint.dir``: reliable storage that survives
    executor loss, and a lineage cut that keeps later plans small.
    """

    def __init__(self, spark: SparkSession, base: str, materialize: bool = False):
        self.spark = spark
        self.base = base
        self.materialize = materialize
        self.t = Tables(spark, base)
        if materialize:
            ensure_checkpoint_dir(spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.t.sheet_rows

    @cached_property
    def layouts(self) -> DataFrame:
        return self.t.sheet_layouts

    @cached_property
    def food_groups(self) -> DataFrame:
        return self.t.food_groups

    @cached_property
    def labels(self) -> DataFrame:
        return self.t.nutrient_labels

    @cached_property
    def suffixes(self) -> DataFrame:
        return self.t.basis_suffixes

    @cached_property
    def synonyms(self) -> DataFrame:
        return self.t.synonyms

    @cached_property
    def winners(self) -> DataFrame:
        return ingest.food_winners(self.sheet_rows, self.layouts, self.food_groups)

    @cached_property
    def master(self) -> DataFrame:
        return self._keep(ingest.master_from_winners(self.winners))

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(ingest.dedupe_facts(self.sheet_rows, self.layouts))

    @cached_property
    def definitions(self) -> DataFrame:
        return self._keep(ingest.label_definitions(self.sheet_rows, self.layouts, self.labels,
                                                   self.suffixes))

    @cached_property
    def term_matches(self) -> DataFrame:
        return self._keep(search.term_matches(self.master, self.synonyms))

    @cached_property
    def aliases(self) -> DataFrame:
        return self._keep(search.build_aliases(self.master, self.term_matches, self.synonyms))

    @cached_property
    def postings(self) -> DataFrame:
        return self._keep(search.search_tokens(self.master, self.aliases))

    @cached_property
    def tables(self) -> DataFrame:
        return self.layouts.select("table_id", "table_name")


class PublishedSnapshot(Snapshot):
    """A snapshot whose foods, facts, definitions, aliases and tokens are read from a published run
    (see :mod:`foodcomp.plans.publish`) instead of being derived from the raw
    grids; request inputs (meals, queries, logs) still come from ``base``.

    Facts are stored partitioned by ``table_id``, so table filters prune files."""

    def __init__(self, spark: SparkSession, base: str, root: str, run_id: str | None = None):
        super().__init__(spark, base)
        from foodcomp.plans.publish import read_snapshot
        self._published = read_snapshot(spark, root, run_id)

    @cached_property
    def master(self) -> DataFrame:
        return self._published["foods"]

    @cached_property
    def facts(self) -> DataFrame:
        return self._published["food_nutrients"].select(
            "food_number", "tag", "table_id", "value", "estimated")

    @cached_property
    def definitions(self) -> DataFrame:
        return self._published["nutrient_defs"]

    @cached_property
    def aliases(self) -> DataFrame:
        return self._published["food_aliases"]

    @cached_property
    def postings(self) -> DataFrame:
        return self._published["search_tokens"]
