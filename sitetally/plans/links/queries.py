"""Run the referential integrity audit against a scratch target."""

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.links.audit import AUDIT, audit_foreign_keys
from sitetally.sinks.scratch import create_scratch_folder
from sitetally.sources.raw import Sources


def source_link_audit(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine rows with invalid references and return the valid and invalid counts per foreign key."""
    target = create_scratch_folder(spark)
    audit_foreign_keys(Sources(spark, source), target)
    return AUDIT.read(target)
