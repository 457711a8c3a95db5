"""The payments model of one input folder, built once per Spark session.

Reports share the expensive part of their plans: the cleaned rows, the
six dimensions and the fact.  Those frames are persisted (memory, spilling
to disk) the first time they are used.  A persisted block lost with an
executor is recomputed from its lineage, so results stay whole.
"""

from __future__ import annotations

import os
import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from paymart.config import DEFAULT_SCOPE, RULES_AS_CODED, RULES_AS_DOCUMENTED, SOURCE_COLUMNS, Scope
from paymart.functions.ages import age_band_rule_sets
from paymart.plans import silver as silver_plan
from paymart.plans import star as star_plan
from paymart.sources.extracts import read_extracts, read_manifest


class PaymentsModel:
    """Lazily built layers of the payments warehouse over one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE):
        self.spark = spark
        self.data_dir = data_dir
        self.scope = scope

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.data_dir, name + ".parquet"))

    @cached_property
    def manifest(self):
        return read_manifest(self.spark, self.data_dir)

    @cached_property
    def extracts(self) -> dict[str, DataFrame]:
        """Raw extracts as text, keyed by extract name, in landing order."""
        return read_extracts(self.spark, self.data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        """All raw rows of all extracts, the twelve source columns only."""
        return silver_plan.tagged_union(self.extracts).select(*SOURCE_COLUMNS)

    @cached_property
    def tagged(self) -> DataFrame:
        """All raw rows with their extract name."""
        return silver_plan.tagged_union(self.extracts)

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("age_band_rules")

    @cached_property
    def rule_sets(self) -> dict:
        return age_band_rule_sets(self.rules)

    @cached_property
    def coded_rules(self):
        return self.rule_sets.get(RULES_AS_CODED, [])

    @cached_property
    def documented_rules(self):
        return self.rule_sets.get(RULES_AS_DOCUMENTED, [])

    @cached_property
    def silver(self) -> DataFrame:
        """The cleaned rows, persisted: every cleaned-layer check and the star read them."""
        rows = silver_plan.silver_table(list(self.extracts.values()), self.coded_rules, self.scope)
        return rows.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def star(self) -> star_plan.Star:
        level = StorageLevel.MEMORY_AND_DISK
        members = star_plan.dimension_members(self.silver).persist(level)
        dims = {name: df.persist(level) for name, df in star_plan.build_dimensions(members).items()}
        return star_plan.Star(fact=star_plan.fact_payments(self.silver).persist(level), **dims)


_MODELS: dict[tuple[str, str], PaymentsModel] = {}
_LOCK = threading.Lock()


def model_for(spark: SparkSession, data_dir: str) -> PaymentsModel:
    """The shared model of ``data_dir`` for this Spark application."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    with _LOCK:
        model = _MODELS.get(key)
        if model is None:
            model = _MODELS[key] = PaymentsModel(spark, data_dir)
        return model
