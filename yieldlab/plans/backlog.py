"""Compaction, repair and replay of the dead-letter backlog."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, translate, trim

from yieldlab.functions.metrics import row_count
from yieldlab.operators.enrichment import enrich, with_event_time
from yieldlab.operators.joins import except_distinct
from yieldlab.operators.lookups import join_lookup
from yieldlab.operators.validation import AllowedValues, is_valid
from yieldlab.plans.curation import Loader
from yieldlab.schema import CURATED_COLUMNS, FAB_SCHEMA, RAW_COLUMNS
from yieldlab.session import cached
from yieldlab.sources.literals import create_literal_df


def compact_dead_letters(dead_letters: DataFrame, path: str) -> DataFrame:
    """Deduplicate dead letters, write them to a new JSON Lines directory, and read them back.

    Each record includes its occurrence count (``copies``) and first source file (``first_file``).
    """
    records = dead_letters.groupBy(*RAW_COLUMNS).agg(
        row_count().alias("copies"), F.min("file_path").alias("first_file")
    )
    records.write.json(path)
    return dead_letters.sparkSession.read.json(path, records.schema)


def repair_dead_letters(
    dead_letters: DataFrame, approved_fabs: AllowedValues
) -> DataFrame:
    """Trim spaces and correct the ASCII letter case in ``chip_id`` and ``fab``."""

    def ascii_upper(text: Column) -> Column:
        return translate(text, ascii_lowercase, ascii_uppercase)

    if not isinstance(approved_fabs, DataFrame):
        approved_fabs = create_literal_df(
            dead_letters.sparkSession, zip(approved_fabs), FAB_SCHEMA
        )
    fab_lookup = approved_fabs.groupBy(ascii_upper(col("fab")).alias("_upper"))
    fab_lookup = fab_lookup.agg(F.min("fab").alias("_approved"))
    fab = trim("fab")
    keyed = dead_letters.withColumn("_upper", ascii_upper(fab))
    joined = join_lookup(keyed, fab_lookup, ["_upper"], "left")
    repaired_columns = {
        "chip_id": ascii_upper(trim("chip_id")),
        "fab": coalesce("_approved", fab),
    }
    return joined.withColumns(repaired_columns).select(*dead_letters.columns)


def replay_dead_letters(
    dead_letters: DataFrame, loader: Loader, approved_fabs: AllowedValues
) -> None:
    """Curate the records that are valid after repair, and dead-letter the rest unchanged.

    The replay is idempotent: only rows missing from an output are appended to it.
    """
    curated = loader.curated
    curated.recover()
    records = (
        dead_letters.select(*RAW_COLUMNS).distinct().withColumn("original", struct("*"))
    )
    validated = repair_dead_letters(records, approved_fabs).withColumn(
        "valid", is_valid(loader.rules)
    )
    with cached(validated):
        recovered = validated.filter("valid").select(*RAW_COLUMNS)
        existing = curated.read(curated.partitions_of(with_event_time(recovered)))
        new_records = loader.uncorrected(except_distinct(recovered, existing))
        curated.append(enrich(new_records, loader.families).select(*CURATED_COLUMNS))
        loader.dead_letters.append_missing(
            validated.filter("NOT valid").select("original.*")
        )
