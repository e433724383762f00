"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from yieldlab.deployment import Site
from yieldlab.functions.times import landed_since
from yieldlab.operators.added_fields import AddedFields
from yieldlab.operators.enrichment import with_event_time
from yieldlab.operators.validation import filter_valid_rows
from yieldlab.plans import backlog, compaction, corrections
from yieldlab.plans.curation import reload_all
from yieldlab.plans.daily import daily_load, rebuild, with_retries
from yieldlab.plans.gold import build_gold, refresh_gold
from yieldlab.plans.incremental import IncrementalLoad
from yieldlab.plans.reporting import TABLE_REPORTS, run_report
from yieldlab.plans.retention import archive_expired, archive_table
from yieldlab.reports import intake
from yieldlab.schema import (
    EVENT_COLUMNS,
    FAMILY_CHANGE_SCHEMA,
    JOURNAL_SCHEMA,
    RESEND_SCHEMA,
)
from yieldlab.session import build_session
from yieldlab.sources.dead_letters import DeadLetters
from yieldlab.sources.results import SavedResult, fetch_result, run_sql, save_result
from yieldlab.streaming.chips import ChipSessions, RepeatFailureAlerts
from yieldlab.streaming.ingest import DistinctTests, start_curation
from yieldlab.streaming.repairs import RejectResendMatcher
from yieldlab.streaming.runner import Runner
from yieldlab.streaming.yields import YieldAlerts, start_gold_upsert

# A result is always saved in full; this many of its rows are also printed.
_MAX_DISPLAY_ROWS = 50

# Reports on the raw files, which can run before anything is loaded.
_INSPECTIONS: dict[str, Callable[[Site], DataFrame]] = {
    "inventory": lambda site: intake.landing_inventory(site.landing.require_files()),
    "schema-drift": lambda site: intake.landing_schema_drift(site.landing.lines()),
    "counts": lambda site: intake.load_audit_counts(site.landing.read(), site.rules),
    "rejects": lambda site: intake.reject_reasons_daily(
        site.landing.read(), site.rules
    ),
    "sensors": lambda site: intake.sensor_fault_days(
        site.landing.read(), site.approved_fabs
    ),
    "columns": lambda site: intake.column_profile(
        site.landing.read().select(*EVENT_COLUMNS)
    ),
    "event-ids": lambda site: intake.event_id_conflicts(site.landing.read()),
}

# Streams of valid tests that keep an output of their own in the results location.
_MONITORS = {
    "yield-alerts": YieldAlerts,
    "failure-alerts": RepeatFailureAlerts,
    "sessions": ChipSessions,
    "distinct-tests": DistinctTests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure is raised, so the process ends with a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yieldlab").setLevel(logging.INFO)
    site = Site.from_file(build_session(), options.pop("site"))
    result = options.pop("job")(site, **options)
    if isinstance(result, SavedResult):
        print(f"Saved as {result.result_id} in {result.path}")
        result = result.rows
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _land(site: Site, records: str) -> None:
    """Write typed tester records as raw JSON, replacing the days they cover."""
    site.landing.land(site.spark.read.schema(JOURNAL_SCHEMA).parquet(records))


def _inspect(site: Site, subject: str) -> SavedResult:
    """Report on the raw files without loading them."""
    return save_result(_INSPECTIONS[subject](site), site.locations.results, subject)


def _curate(site: Site) -> None:
    """Replace the curated table from all raw files, and add the rejects to the dead letters."""
    reload_all(site.landing, site.loader())


def _daily(site: Site, retries: int, pause: float) -> SavedResult:
    """Check for input, curate all raw files, refresh the catalog and save the yield per fab."""
    run = partial(
        daily_load, site.landing, site.loader(), site.database, site.locations.results
    )
    job = partial(with_retries, run, retries, pause)
    return site.run_history.recorded(
        datetime.now(UTC).date(), site.landing, job
    ).summary


def _runs(site: Site) -> DataFrame:
    """List the daily runs, newest first, with the ids of their summaries."""
    return site.run_history.read().orderBy("run_date", ascending=False)


def _fetch(site: Site, result_id: str) -> SavedResult:
    """Show a result that was saved earlier."""
    return fetch_result(site.spark, site.locations.results, result_id)


def _evidence(site: Site) -> SavedResult:
    """Save the text, file and reasons of every line that a load has rejected."""
    return save_result(
        site.loader().dead_letters.evidence(), site.locations.results, "evidence"
    )


def _check_deliveries(site: Site, before: date) -> DataFrame:
    """Publish the sound deliveries landed before a date, and hold those with many rejects."""
    site.gate().check(site.landing.read().filter(~landed_since(before)))
    site.refresh_catalog()
    return site.gate().statuses().orderBy("landing_date", ascending=False)


def _release(site: Site, landed: date) -> None:
    """Move a held delivery into the curated table."""
    site.gate().release(landed)
    site.refresh_catalog()


def _add_fields(
    site: Site, columns: str | None, aliases: list[tuple[str, str]]
) -> None:
    """Have later loads read new fields of the raw lines, or known ones under a second name."""
    schema = StructType.fromDDL(columns) if columns else StructType()
    site.loader().state.add_fields(AddedFields(schema, dict(aliases)))
    site.refresh_catalog()


def _archive(site: Site, target: str, today: date, keep_days: int) -> None:
    """Move the tests past their retention period from the curated table to an archive."""
    archive_expired(site.curated, archive_table(site.curated, target), today, keep_days)
    site.refresh_catalog()


def _rebuild(site: Site) -> None:
    """Curate all raw files, save the standing reports and replace the gold table."""
    outputs = site.locations.gold, site.locations.results
    rebuild(site.landing, site.loader(), site.database, *outputs)


def _load_new(site: Site) -> None:
    """Curate only the raw files that have not been loaded before."""
    IncrementalLoad(site.landing, site.loader()).run()
    site.refresh_catalog()


def _stream(site: Site, name: str, every: float | None, resends: str | None) -> None:
    """Run a streaming job on the raw files as they land."""
    pause = None if every is None else timedelta(seconds=every)
    runner = Runner(f"{site.locations.progress}/{name}", pause)
    spark = site.spark
    loader = site.loader()
    output = f"{site.locations.results}/{name}"
    raw = site.landing.read_stream()
    tests = with_event_time(filter_valid_rows(raw, loader.rules))
    if name == "curation":
        query = start_curation(raw, loader, runner)
    elif name == "gold":
        query = start_gold_upsert(tests, loader.families, site.gold, runner)
    elif name == "repairs":
        if resends is None:
            raise ValueError("The repairs stream needs --resends")
        messages = spark.readStream.schema(RESEND_SCHEMA).parquet(resends)
        query = RejectResendMatcher(spark, output).start(
            raw, messages, loader.rules, runner
        )
    else:
        query = _MONITORS[name](spark, output).start(tests, runner)
    query.awaitTermination()
    site.refresh_catalog()


def _refresh_catalog(site: Site) -> None:
    """Make new files and partitions queryable by table name."""
    site.refresh_catalog()


def _report(site: Site, name: str, parameters: list[tuple[str, object]]) -> SavedResult:
    """Run a report or model on the curated table and save its result."""
    site.refresh_catalog()
    result = run_report(site.spark, name, site.curated_name, **dict(parameters))
    return save_result(result, site.locations.results, name)


def _sql(site: Site, statement: str) -> SavedResult | None:
    """Run SQL text against the site's database and save its result."""
    site.refresh_catalog()
    return run_sql(site.spark, statement, site.database, site.locations.results)


def _build_gold(site: Site, replace: bool) -> None:
    """Build the gold table from the curated table."""
    site.refresh_catalog()
    build_gold(
        site.spark.table(site.curated_name),
        site.gold_name,
        site.locations.gold,
        replace,
    )


def _refresh_gold(site: Site, landed: date) -> None:
    """Recompute the gold table's dates that have tests landed on or after a date."""
    tests = site.curated.read()
    refresh_gold(site.gold, tests, tests.filter(landed_since(landed)))
    site.refresh_catalog()


def _backfill(site: Site, first: date, last: date) -> None:
    """Rebuild a range of event dates of the curated table from the raw files."""
    corrections.backfill_files(site.landing, site.loader(), first, last)
    site.refresh_catalog()


def _merge_resends(site: Site, resends: str) -> None:
    """Apply corrected, new and withdrawn tests to the curated table."""
    messages = site.spark.read.schema(RESEND_SCHEMA).parquet(resends)
    corrections.merge_resends(site.loader(), messages)
    site.refresh_catalog()


def _preview_resends(site: Site, resends: str) -> SavedResult:
    """Show what merging resent tests would do to each fab's daily yield."""
    messages = site.spark.read.schema(RESEND_SCHEMA).parquet(resends)
    effect = corrections.preview_resends(site.curated.read(), messages, site.rules)
    return save_result(effect, site.locations.results, "resend-preview")


def _edit_families(site: Site, changes: str, new_lookup: str) -> DataFrame:
    """Store an edited lookup and re-enrich from it; name it under "families" for later loads."""
    edits = site.spark.read.schema(FAMILY_CHANGE_SCHEMA).parquet(changes)
    lookup = corrections.update_families(
        site.curated, site.family_table(), edits, new_lookup
    )
    site.refresh_catalog()
    return lookup


def _compact(site: Site, rows_per_file: int) -> None:
    """Merge the small files of the curated table."""
    compaction.compact(site.curated, rows_per_file)
    site.refresh_catalog()


def _compact_dead_letters(site: Site, target: str) -> None:
    """Write each distinct dead letter once to a new folder."""
    backlog.compact_dead_letters(site.loader().dead_letters.read(), target)


def _replay_dead_letters(site: Site, source: str) -> None:
    """Curate old rejects whose only fault is letter case or padding."""
    letters = DeadLetters(site.spark, source).read()
    backlog.replay_dead_letters(letters, site.loader(), site.approved_fabs)
    site.refresh_catalog()


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``, where the value is written as in TOML: 5, 2.5, 2026-01-12 or "text"."""
    ((name, value),) = tomllib.loads(text).items()
    return name, value


def _alias(text: str) -> tuple[str, str]:
    field, alias = text.split("=")
    return field, alias


def _format_report_list() -> str:
    summaries = {
        name: report.__doc__.splitlines()[0] for name, report in TABLE_REPORTS.items()
    }
    return "\n".join(
        f"{name}\n    {text.replace('``', '')}" for name, text in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "yieldlab", description="Curate chip tests, report on yield."
    )
    parser.add_argument(
        "--site", required=True, help="TOML file with locations and settings"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    command(_land).add_argument("records", help="Parquet location of the records")
    command(_inspect).add_argument("subject", choices=_INSPECTIONS)
    command(_curate)
    daily = command(_daily)
    daily.add_argument("--retries", type=int, default=1)
    daily.add_argument(
        "--pause", type=float, default=120, help="seconds before a retry"
    )
    command(_runs)
    command(_fetch).add_argument("result_id")
    command(_evidence)
    command(_check_deliveries).add_argument("before", type=date.fromisoformat)
    command(_release).add_argument("landed", type=date.fromisoformat)
    fields = command(_add_fields)
    fields.add_argument(
        "--columns", help='such as "socket bigint, samples array<double>"'
    )
    fields.add_argument(
        "aliases", nargs="*", type=_alias, help="such as operator_id=operator"
    )
    archive = command(_archive)
    archive.add_argument("target", help="the archive's folder")
    archive.add_argument("today", type=date.fromisoformat)
    archive.add_argument("--keep-days", type=int, default=28)
    command(_rebuild)
    command(_load_new)
    stream = command(_stream)
    stream.add_argument("name", choices=["curation", "gold", "repairs", *_MONITORS])
    stream.add_argument(
        "--every", type=float, help="seconds between batches, to keep running"
    )
    stream.add_argument(
        "--resends", help="folder in which resent tests arrive, for repairs"
    )
    command(_refresh_catalog)
    report = command(_report)
    report.formatter_class, report.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_report_list(),
    )
    report.add_argument(
        "name", choices=TABLE_REPORTS, metavar="NAME", help="one of those below"
    )
    report.add_argument("parameters", nargs="*", type=_parameter, help="such as top=5")
    command(_sql).add_argument("statement")
    command(_build_gold).add_argument("--replace", action="store_true")
    command(_refresh_gold).add_argument("landed", type=date.fromisoformat)
    backfill = command(_backfill)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    command(_merge_resends).add_argument(
        "resends", help="Parquet location of the messages"
    )
    command(_preview_resends).add_argument(
        "resends", help="Parquet location of the messages"
    )
    edit = command(_edit_families)
    edit.add_argument("changes", help="Parquet location of the edits")
    edit.add_argument("new_lookup", help="where to store the edited lookup")
    command(_compact).add_argument("--rows-per-file", type=int, default=1_000_000)
    command(_compact_dead_letters).add_argument("target", help="the new folder")
    command(_replay_dead_letters).add_argument(
        "source", help="the dead-letter folder to replay"
    )
    return parser
