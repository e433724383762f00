"""Deployment configuration: storage locations, database and validation settings shared by all jobs."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yieldlab.operators.enrichment import build_family_lookup
from yieldlab.operators.validation import Rules, standard_rules
from yieldlab.plans.curation import Loader
from yieldlab.plans.daily import CURATED_TABLE, RunHistory
from yieldlab.plans.deliveries import DeliveryQualityGate
from yieldlab.plans.gold import GOLD_TABLE
from yieldlab.schema import FAMILY_SCHEMA
from yieldlab.sources.catalog import create_database, register
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import PartitionedTable, curated_table, gold_table


@dataclass(frozen=True)
class StorageLocations:
    """Hadoop-compatible URIs. ``progress`` stores run history, quarantined deliveries and checkpoints."""

    raw: str
    curated: str
    dead_letters: str
    gold: str
    results: str
    progress: str


@dataclass(frozen=True)
class Site:
    """Deployment settings. ``families`` is a Parquet path or rows of (chip type, family, launch year)."""

    spark: SparkSession
    database: str
    approved_fabs: list[str]
    families: str | list[list[str]]
    locations: StorageLocations

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> "Site":
        """Load settings from a TOML file. See ``site.example.toml`` for the format."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            return cls(
                spark,
                **{**settings, "locations": StorageLocations(**settings["locations"])},
            )
        except (KeyError, TypeError) as error:
            raise ValueError(
                f"{path} has a missing or unknown setting: {error}"
            ) from error

    def __post_init__(self) -> None:
        # A string or empty list would reject every test, and a reload would then empty the curated table.
        if isinstance(self.approved_fabs, str) or not self.approved_fabs:
            raise ValueError("approved_fabs must be a list with at least one fab")

    @property
    def landing(self) -> LandingZone:
        return LandingZone(self.spark, self.locations.raw)

    @property
    def curated(self) -> PartitionedTable:
        return curated_table(self.spark, self.locations.curated)

    @property
    def gold(self) -> PartitionedTable:
        return gold_table(self.spark, self.locations.gold)

    @property
    def curated_name(self) -> str:
        return f"{self.database}.{CURATED_TABLE}"

    @property
    def gold_name(self) -> str:
        return f"{self.database}.{GOLD_TABLE}"

    @property
    def rules(self) -> Rules:
        return standard_rules(self.approved_fabs)

    @property
    def run_history(self) -> RunHistory:
        return RunHistory(self.spark, f"{self.locations.progress}/daily-runs")

    def family_table(self) -> DataFrame:
        if isinstance(self.families, str):
            return self.spark.read.schema(FAMILY_SCHEMA).parquet(self.families)
        return build_family_lookup(self.spark, self.families)

    def loader(self) -> Loader:
        output_paths = self.locations.curated, self.locations.dead_letters
        return Loader.at(*output_paths, self.rules, self.family_table())

    def gate(self) -> DeliveryQualityGate:
        return DeliveryQualityGate(
            self.loader(), f"{self.locations.progress}/deliveries"
        )

    def refresh_catalog(self) -> None:
        """Register the existing tables and all their current partitions in the catalog."""
        create_database(self.spark, self.database)
        for table, name in (
            (self.curated, self.curated_name),
            (self.gold, self.gold_name),
        ):
            if table.folder.exists():
                register(table, name)
