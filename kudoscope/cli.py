"""Command-line interface: `python -m kudoscope WAREHOUSE COMMAND ...`."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import ModuleType
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from kudoscope import catalog, dry_runs, queries
from kudoscope.catalog import (
    ACTION_RESULTS,
    NOTE_RESPONSES,
    REACTION_RESPONSES,
    TableSpec,
)
from kudoscope.jobs import (
    chart,
    current,
    cycle,
    erasure,
    ingest,
    maintenance,
    reach,
    run_log,
)
from kudoscope.session import build_session
from kudoscope.settings import DEFAULTS, Settings
from kudoscope.sources.arrivals import new_arrivals
from kudoscope.sources.landing import Landing
from kudoscope.sources.warehouse import Warehouse
from kudoscope.streaming import ledger, loading, poller, reactors


@dataclasses.dataclass(frozen=True)
class _Run:
    """The warehouse and parsed options passed to a command handler."""

    store: Warehouse
    options: argparse.Namespace

    @property
    def settings(self) -> Settings:
        return _build_settings(self.options)

    @property
    def landing(self) -> Landing:
        return Landing(
            self.store.spark, self.options.landing or self.store.landing.root
        )

    def stream(self, spec: TableSpec) -> DataFrame:
        return self.landing.stream(spec, self.options.files_per_batch)

    def on_new(self, job: Callable[..., DataFrame], *specs: TableSpec) -> DataFrame:
        """Run a job on the responses that have landed since its last successful run."""
        job_name = self.options.name
        as_of = self.settings.as_of
        with new_arrivals(self.store, self.landing, job_name, as_of, specs) as arrivals:
            return job(
                self.store, *(self.landing.read(spec, arrivals) for spec in specs)
            )


_JOBS: dict[str, Callable[[_Run], DataFrame]] = {
    "cycle": lambda run: cycle.weekly_cycle(
        run.store, run.landing, run.settings, run.options.strict
    ),
    "account-cycle": lambda run: cycle.account_cycle(
        run.store, run.landing, run.settings
    ),
    "incremental-cycle": lambda run: run_log.incremental_cycle(
        run.store, run.landing, run.settings, run.options.strict
    ),
    "load-notes": lambda run: cycle.load_notes(
        run.store, run.landing, run.settings, run.options.strict
    ),
    "load-reactions": lambda run: cycle.load_reactions(
        run.store, run.landing, run.settings
    ),
    "backfill-reactions": lambda run: cycle.load_reactions(
        run.store, run.landing, run.settings, all_notes=True
    ),
    "classify": lambda run: run.on_new(
        ingest.classify_responses, NOTE_RESPONSES, REACTION_RESPONSES
    ),
    "outbox": lambda run: cycle.write_outbox(run.store, run.settings),
    "chart": lambda run: chart.write_histogram(run.store),
    "note-edits": lambda run: run.on_new(current.upsert_note_edits, NOTE_RESPONSES),
    "user-directory": lambda run: run.on_new(
        partial(current.upsert_user_directory, home_host=run.settings.home_host),
        REACTION_RESPONSES,
    ),
    "reach": lambda run: reach.reach_by_period(
        reach.write_daily_reach(run.store, run.settings.zone, run.options.first_day)
    ),
    "compact": lambda run: maintenance.compact_reactions(run.store, run.settings.zone),
    "consolidate-notes": lambda run: run.store.table(catalog.NOTES).consolidate(),
    "consolidate-reactions": lambda run: run.store.table(
        catalog.REACTIONS
    ).consolidate(),
}

_STREAMS = {
    "monitor": lambda run, interval: loading.stream_cycle(
        run.store,
        run.stream(NOTE_RESPONSES),
        run.stream(REACTION_RESPONSES),
        lambda: run.settings,
        interval,
    ),
    "notes": lambda run, interval: loading.stream_notes(
        run.store, run.stream(NOTE_RESPONSES), interval
    ),
    "reactions": lambda run, interval: loading.stream_reactions(
        run.store, run.stream(REACTION_RESPONSES), run.settings.home_host, interval
    ),
    "reactor-totals": lambda run, interval: reactors.stream_reactor_totals(
        run.store, run.stream(REACTION_RESPONSES), interval
    ),
    "follow-alerts": lambda run, interval: reactors.stream_follow_alerts(
        run.store,
        run.stream(NOTE_RESPONSES),
        run.stream(REACTION_RESPONSES),
        lambda: run.settings,
        interval,
    ),
    "poll-health": lambda run, interval: poller.stream_poll_health(
        run.store, run.stream(NOTE_RESPONSES), run.stream(REACTION_RESPONSES), interval
    ),
    "poll-outages": lambda run, interval: poller.stream_poll_outages(
        run.store, run.stream(REACTION_RESPONSES), interval
    ),
    "action-ledger": lambda run, interval: ledger.stream_action_ledger(
        run.store, run.stream(ACTION_RESULTS), interval
    ),
}


def public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_settings(options: argparse.Namespace) -> Settings:
    names = [field.name for field in dataclasses.fields(Settings)]
    overrides = {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }
    settings = Settings(**overrides)
    today = datetime.now(ZoneInfo(settings.zone)).date()
    as_of = overrides.get("as_of", today)
    return dataclasses.replace(
        settings, as_of=as_of, forecast_from=options.forecast_from or as_of
    )


def _run_job(run: _Run) -> DataFrame:
    return _JOBS[run.options.name](run)


def _run_stream(run: _Run) -> None:
    _STREAMS[run.options.name](run, run.options.every).awaitTermination()


def _run_function(run: _Run) -> DataFrame:
    function = run.options.functions[run.options.name]
    takes_settings = "settings" in inspect.signature(function).parameters
    return function(
        run.store.spark, run.store.root, *([run.settings] if takes_settings else [])
    )


def _run_sql(run: _Run) -> DataFrame:
    return run.store.sql(run.options.text, dict(run.options.param))


def _run_erasure(run: _Run) -> DataFrame:
    spark, options = run.store.spark, run.options
    users = spark.read.parquet(options.users)
    return erasure.erase_users(run.store, Warehouse(spark, options.target), users)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    settings_group = common_parser.add_argument_group("settings")
    for field in dataclasses.fields(Settings):
        is_date = field.type is date
        settings_group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=date.fromisoformat if is_date else field.type,
            help=f"default: {'the day of the run' if is_date else getattr(DEFAULTS, field.name)}",
        )
    parser = argparse.ArgumentParser(
        prog="kudoscope", description="Engagement analytics on Spark."
    )
    parser.add_argument("warehouse", help="the folder of the tables")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(**defaults)
        return subparser

    job = add_command(
        "job", "run a batch job that writes to the warehouse", handler=_run_job
    )
    job.add_argument("name", choices=_JOBS)
    job.add_argument(
        "--strict", action="store_true", help="stop if a notes response failed"
    )
    job.add_argument(
        "--first-day", type=date.fromisoformat, help="reach: refresh from this day on"
    )

    stream = add_command(
        "stream", "keep tables up to date as files land", handler=_run_stream
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )

    for command in (job, stream):
        command.add_argument(
            "--landing", help="the landing folder; default: WAREHOUSE/landing"
        )

    sql = add_command("sql", "run SQL over any stored tables", handler=_run_sql)
    sql.add_argument("text")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    erase = add_command(
        "erase", "rewrite the records without some users", handler=_run_erasure
    )
    erase.add_argument("users", help="a Parquet table of the userids to erase")
    erase.add_argument("target", help="the folder of the new warehouse")

    query = add_command("query", "run a read-only query", handler=_run_function)
    dry_run = add_command(
        "dry-run", "try a job on a scratch branch", handler=_run_function
    )
    for command, module in ((query, queries), (dry_run, dry_runs)):
        functions = public_functions(module)
        command.add_argument(
            "name", choices=functions, metavar="NAME", help="one of: %(choices)s"
        )
        command.set_defaults(functions=functions)

    for command in (job, sql, erase, query, dry_run):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Print the first rows of the result unless `--output` is set."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        _build_settings(options)
    except ValueError as error:
        parser.error(str(error))
    warehouse = Warehouse(spark or build_session(), options.warehouse)
    try:
        result = options.handler(_Run(warehouse, options))
    except (FileExistsError, FileNotFoundError, ingest.FailedResponsesError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
