"""The command line. Every command exits with 1 when something needs attention."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import campaigns, contacts, gifts
from sievehouse.crm.external_ids import ExternalIdFiller
from sievehouse.crm.health import write_health_report
from sievehouse.crm.objects import FIXES, RULE_PACKS, build_object_plans, get_table_spec
from sievehouse.frames import create_local_df, union_objects
from sievehouse.functions.sql import literal
from sievehouse.functions.text import equals_any_ignore_case
from sievehouse.operators import reports
from sievehouse.operators.rules import CRITICAL, ERROR, PASS, Rule, select_rules
from sievehouse.plans import audits, checking, landing, maintenance
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.dimension import Dimension
from sievehouse.plans.fixing import FixRunner
from sievehouse.plans.quarantine import Quarantine, file_loads
from sievehouse.plans.record_history import RecordHistory
from sievehouse.plans.refresh import refresh
from sievehouse.plans.staging import Staging
from sievehouse.queries import (
    catalog_runs,
    cleaning,
    investigations,
    monitoring,
    profiles,
    refreshes,
    rule_packs,
    staging,
)
from sievehouse.session import build_session
from sievehouse.sources import catalog
from sievehouse.sources.folder import InputTables, LandedTables, TableFolder
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import Run
from sievehouse.streaming.jobs import stream_exports, stream_from_raw, stream_inbox

_QUERY_MODULES = (
    catalog_runs,
    cleaning,
    investigations,
    monitoring,
    profiles,
    refreshes,
    rule_packs,
    staging,
)
_MAX_DISPLAY_ROWS = 200


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the query modules that takes ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


class _Commands:
    """Each command returns whether all is well."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options
        if "warehouse" in options:
            self._warehouse = Warehouse(spark, options.warehouse)

    def load_csv(self) -> bool:
        """Replace raw tables with the CSV exports in FOLDER/<object>/."""
        options = self._options
        loads = landing.load_exports(
            self._warehouse, options.folder, self._run(), options.objects
        )
        print(*loads, sep="\n")
        return bool(loads) and not any(load.error for load in loads)

    def stream_csv(self) -> bool:
        """Append an object's CSV exports to its raw table as they appear in FOLDER/<object>/."""
        options = self._options
        stream_exports(
            self._warehouse, options.folder, options.object, options.every
        ).awaitTermination()
        return True

    def extract(self) -> bool:
        """Append what has changed in a Parquet source to an object's raw table."""
        options, run = self._options, self._run()
        source = self._spark.read.parquet(options.source)
        rows = landing.extract_and_land(
            self._warehouse,
            options.object,
            source,
            run,
            new_columns=options.new_columns,
        )
        print(f"{rows} rows landed")
        return True

    def refresh(self) -> bool:
        """Stage, check and clean every object, or one."""
        tables = self._tables()
        outcomes = refresh(
            self._warehouse,
            build_object_plans(tables.objects, self._rules(tables.all_raw())),
            self._run(),
            tables=tables,
            only=self._options.object,
            restage=self._options.restage,
            full_rebuild=self._options.full_rebuild,
        )
        print(*outcomes, sep="\n")
        return not any(outcome.error for outcome in outcomes)

    def stream(self) -> bool:
        """Stage, check and clean one object as rows land in its raw table, or as Parquet files appear in INBOX."""
        options = self._options
        raw = self._warehouse.raw(self._options.object)
        so_far = (
            raw.read() if raw.exists else create_local_df(self._spark, [], "id string")
        )
        (plan,) = build_object_plans(
            [options.object], self._rules({options.object: so_far})
        )
        limits = (options.every, options.rewrite_every, options.files_per_batch)
        if options.inbox is None:
            stream = stream_from_raw(self._warehouse, plan, *limits)
        else:
            tables = self._tables() if options.tables else None
            stream = stream_inbox(self._warehouse, plan, options.inbox, tables, *limits)
        stream.awaitTermination()
        return True

    def check(self) -> bool:
        """Run the rules over the stored staging tables: all, one object's, or one rule."""
        options = self._options
        tables = self._tables()
        run = self._run()
        results = []
        for name, chosen in select_rules(
            self._stored_rules(tables), options.object, options.rule
        ).items():
            stored = Staging(self._warehouse, name)
            if not stored.exists:
                print(f"{name} is not checked, because it has no staging table")
                continue
            dropped = stored.state.dropped_columns
            checker = checking.Checker(
                self._warehouse, name, chosen, tables, dropped_columns=dropped
            )
            if options.drain:
                results += checker.follow_in_batches(
                    stored, run, options.batch_rows or checking.BATCH_ROWS, drain=True
                )
            elif options.full:
                results += checker.full_scan(stored.read(), run)
            elif options.batch_rows:
                results += checker.follow_in_batches(stored, run, options.batch_rows)
            else:
                results += checker.follow_versions(stored, run)
        self._present(
            results=reports.sort_worst_first(
                checking.results_to_dataframe(self._spark, results)
            )
        )
        return not any(result.error for result in results)

    def reset_rule(self) -> bool:
        """Make a rule rescan every record in its next run."""
        rule_id = self._options.rule
        for name, rules in select_rules(
            self._stored_rules(self._tables()), None, rule_id
        ).items():
            checking.Checker(self._warehouse, name, rules).reset(rule_id)
        return True

    def fix(self) -> bool:
        """Apply an object's mechanical fixes to its staged rows. Without --apply, only a dry run."""
        name = self._options.object
        run = self._warehouse.new_run()
        rules = self._stored_rules(self._tables()).get(name, ())
        completed = checking.Checker(self._warehouse, name, rules).completed_checks()
        fixer = FixRunner(self._warehouse, name, FIXES[name], completed)
        fixer.run(
            Staging(self._warehouse, name).read(), run, dry_run=not self._options.apply
        )
        audit = fixer.audit().filter(f"run_id = {run.id}")
        self._present(fixes=audit)
        return audit.filter(f"outcome = {literal(ERROR)}").isEmpty()

    def fill_ids(self) -> bool:
        """Rebuild the external ids that staged contacts lack. Without --apply, only a dry run."""
        staged = Staging(self._warehouse, contacts.OBJECT).read()
        filler = ExternalIdFiller(self._warehouse)
        self._present(
            proposals=filler.run(staged, self._run(), dry_run=not self._options.apply)
        )
        return True

    def reconcile(self) -> bool:
        """Stage gifts, payments and allocations, and list the gifts that they do not add up to."""
        reconciled = gifts.reconcile_gifts(
            self._warehouse, self._tables().all_raw(), self._run()
        )
        unbalanced = reconciled.filter("finding <> 'BALANCED'")
        self._present(unbalanced=unbalanced)
        return unbalanced.isEmpty()

    def correct(self) -> bool:
        """Write approved corrections into the clean campaigns and resolve their alerts."""
        proposed = self._spark.read.parquet(self._options.corrections)
        layer = CleanLayer(self._warehouse, campaigns.CLEAN)
        layer.apply_corrections(proposed, campaigns.CORRECTABLE_COLUMNS, self._run())
        return True

    def dimension(self) -> bool:
        """Merge the clean campaigns into the reporting dimension."""
        clean = CleanLayer(self._warehouse, campaigns.CLEAN).read()
        Dimension(self._warehouse, campaigns.OBJECT).merge(
            campaigns.dimension_rows(clean), self._run()
        )
        return True

    def history(self) -> bool:
        """Rebuild an object's periods of validity, or with --as-of show its live records at that time."""
        name = self._options.object
        moment = self._options.as_of
        stored = RecordHistory(self._warehouse, name, get_table_spec(name))
        if moment:
            self._present(records=stored.as_of(moment))
        else:
            print(f"{stored.build(self._tables().raw(name), self._run())} periods")
        return True

    def landings(self) -> bool:
        """Show each export file's line counts, the quarantined lines, and the columns that came or went."""
        kept = {
            name: Quarantine(self._warehouse, name)
            for name in self._warehouse.names("quarantine")
        }
        damaged = {name: each.read() for name, each in kept.items() if each.exists}
        files = file_loads(self._warehouse)
        columns = landing.column_changes(self._warehouse)
        self._present(
            files=files,
            columns=columns,
            **({"quarantine": union_objects(damaged)} if damaged else {}),
        )
        return files.filter("padded + cut + broken > 0").isEmpty()

    def profile(self) -> bool:
        """Add structural checks and a field profile of every raw table to their histories."""
        raw_tables = self._tables().all_raw()
        run = self._run()
        self._present(
            technical_checks=audits.record_technical_checks(
                self._warehouse, raw_tables, run
            ),
            field_profile=audits.record_field_profile(self._warehouse, raw_tables, run),
        )
        return True

    def smoke(self) -> bool:
        """Assert the invariants of the stored tables."""
        rules = self._stored_rules(self._tables())
        gated = {
            name: own
            for name, own in rules.items()
            if any(rule.is_critical for rule in own)
        }
        report = audits.run_smoke_tests(self._warehouse, gated)
        self._present(tests=report.tests)
        return not report.failed

    def audit(self) -> bool:
        """Find staging tables that are missing, out of date or short of columns."""
        layers = audits.audit_stored_layers(self._warehouse, specs=gifts.STAGING_SPECS)
        self._present(layers=layers)
        return layers.filter(f"validation_status <> {literal(PASS)}").isEmpty()

    def monitor(self) -> bool:
        """List unsuccessful and hung runs, open critical exceptions, and broken or edited rules."""
        as_of = self._options.as_of or datetime.now(UTC)
        states = checking.read_rule_states(self._warehouse)
        open_entries = checking.read_exceptions_open_at(
            self._warehouse, as_of, self._severities()
        )
        runs = self._warehouse.run_log(since=as_of - reports.RECENT_RUN_WINDOW)
        findings = {
            "runs": reports.find_unhealthy_runs(
                runs.filter(f"start_time <= {literal(as_of)}"), as_of
            ),
            "critical": reports.exceptions_by_rule(
                open_entries.filter(equals_any_ignore_case("severity", CRITICAL))
            ),
            "rules": states.filter(f"rule_state = {literal(ERROR)} OR review_pending"),
        }
        self._present(
            **findings,
            spans=reports.summarize_rule_runs(
                checking.read_result_history(self._warehouse), states
            ),
        )
        return all(table.isEmpty() for table in findings.values())

    def health(self) -> bool:
        """Write every open exception's counts, the worst records, alerts, runs and watchlists to --out."""
        options = self._options
        run_log = self._spark.read.parquet(options.run_log) if options.run_log else None
        as_of = options.as_of or datetime.now(UTC)
        summary = write_health_report(
            self._warehouse,
            as_of,
            options.out,
            severities=self._severities(),
            run_log=run_log,
        )
        _show(summary)
        return summary.filter("needs_attention").isEmpty()

    def compact(self) -> bool:
        """Fold each table into one write, and the logs into days. Run it while nothing else writes."""
        options, run = self._options, self._run()
        for name in LandedTables(self._warehouse).objects if options.relandings else ():
            if options.object in (None, name):
                maintenance.compact_history(
                    self._warehouse, name, run, spec=get_table_spec(name)
                )
        print(
            "rewritten:",
            *maintenance.compact_tables(self._warehouse, run, options.object),
        )
        maintenance.compact_logs(self._warehouse)
        return True

    def report(self) -> bool:
        """Run a ready-made query over a folder of tables."""
        options = self._options
        query = discover_queries()[self._options.name]
        if options.as_of and "as_of" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} takes no --as-of")
        result = query(
            self._spark,
            options.tables,
            **({"as_of": options.as_of} if options.as_of else {}),
        )
        if options.out:
            result.write.parquet(options.out)
        else:
            _show(result)
        return True

    def _present(self, **tables: DataFrame) -> None:
        for name, table in tables.items():
            if self._options.out:
                table.write.parquet(f"{self._options.out}/{name}")
            else:
                print(name)
                _show(table)

    def _severities(self) -> dict[int, str] | None:
        folder = self._options.catalog
        return (
            catalog.get_rule_severities(
                TableFolder(self._spark, folder)["rule_catalog"]
            )
            if folder
            else None
        )

    def _stored_rules(self, tables: InputTables) -> dict[str, list[Rule]]:
        """The rules of every object that has a raw table or, as streamed ones do, only a staging table."""
        others = {
            name: Staging(self._warehouse, name)
            for name in {*self._warehouse.objects} - {*tables.objects}
        }
        return self._rules(
            tables.all_raw()
            | {name: each.read() for name, each in others.items() if each.exists}
        )

    def _run(self) -> Run:
        resumed = self._options.resume
        run = self._warehouse.run(resumed) if resumed else self._warehouse.new_run()
        print(f"run {run.id}")
        return run

    def _tables(self) -> InputTables:
        folder = self._options.tables
        return (
            TableFolder(self._spark, folder)
            if folder
            else LandedTables(self._warehouse)
        )

    def _rules(self, raw_tables: Mapping[str, DataFrame]) -> dict[str, list[Rule]]:
        if not self._options.catalog:
            packs = {
                name: RULE_PACKS[name] for name in raw_tables if name in RULE_PACKS
            }
            return {
                name: checking.register_rules(self._warehouse, packs[name])
                for name in packs
            }
        settings = TableFolder(self._spark, self._options.catalog)
        glossary = settings.get("field_mapping")
        return catalog.resolve_rules(
            catalog.get_active_entries(settings["rule_catalog"]),
            raw_tables,
            None if glossary is None else catalog.get_confirmed_mappings(glossary),
        )


def _show(table: DataFrame) -> None:
    table.show(_MAX_DISPLAY_ROWS, truncate=False)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    shared = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    stored, resumable, sourced, catalogued, dated, presenting = shared
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    resumable.add_argument(
        "--resume", type=int, metavar="RUN", help="finish a run that stopped"
    )
    sourced.add_argument(
        "--tables", help="folder of raw_<object>.parquet; default: the warehouse"
    )
    catalogued.add_argument(
        "--catalog", help="folder of rule_catalog.parquet; default: the rule packs"
    )
    dated.add_argument(
        "--as-of", type=_moment, help="a date or time, in UTC unless it has an offset"
    )
    presenting.add_argument(
        "--out",
        help=f"write whole tables here instead of showing {_MAX_DISPLAY_ROWS} rows",
    )
    ruled = argparse.ArgumentParser(add_help=False, parents=[sourced, catalogued])
    keep_running = (
        "keep running, for example every '5 minutes'; default: catch up and stop"
    )

    parser = argparse.ArgumentParser(prog="sievehouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    option = add(_Commands.load_csv, stored, resumable)
    option("folder")
    option("--objects", nargs="+")

    option = add(_Commands.stream_csv, stored)
    option("object")
    option("folder")
    option("--every", help=keep_running)

    option = add(_Commands.extract, stored, resumable)
    option("object")
    option("source")
    option(
        "--new-columns",
        action="store_true",
        help="add the source's other columns to the raw table",
    )

    option = add(_Commands.refresh, stored, resumable, ruled)
    option("--object")
    option(
        "--restage",
        action="store_true",
        help="rebuild staging, which picks up late rows",
    )
    option("--full-rebuild", action="store_true", help="ignore every cursor")

    option = add(_Commands.stream, stored, ruled)
    option("object")
    option("inbox", nargs="?")
    option("--every", help=keep_running)
    option(
        "--files-per-batch",
        type=int,
        help="files of the inbox, or landings of the raw table",
    )
    option(
        "--rewrite-every",
        type=int,
        metavar="N",
        help="compact the object's tables after N batches",
    )

    option = add(_Commands.check, stored, resumable, ruled, presenting)
    option("--object")
    option("--rule", type=int)
    option(
        "--full",
        action="store_true",
        help="scan all records and close stale exceptions",
    )
    option(
        "--drain",
        action="store_true",
        help="run batches until every rule has caught up",
    )
    option(
        "--batch-rows",
        type=int,
        help="check about this many of the oldest unchecked rows",
    )

    option = add(_Commands.reset_rule, stored, ruled)
    option("--rule", type=int, required=True)

    option = add(_Commands.fix, stored, ruled, presenting)
    option("object", choices=FIXES)
    option("--apply", action="store_true")

    option = add(_Commands.correct, stored, resumable)
    option("corrections", help="Parquet table of proposed corrections")

    option = add(_Commands.fill_ids, stored, resumable, presenting)
    option("--apply", action="store_true")

    option = add(_Commands.history, stored, resumable, sourced, dated, presenting)
    option("object")

    add(_Commands.landings, stored, presenting)
    add(_Commands.reconcile, stored, resumable, sourced, presenting)
    add(_Commands.dimension, stored, resumable)
    add(_Commands.profile, stored, resumable, sourced, presenting)
    add(_Commands.smoke, stored, ruled, presenting)
    add(_Commands.audit, stored, presenting)
    add(_Commands.monitor, stored, catalogued, dated, presenting)

    option = add(_Commands.health, stored, catalogued, dated)
    option("--out", required=True, help="new folder for the report's Parquet tables")
    option(
        "--run-log",
        help="Parquet log of another tool's loads; default: the warehouse's own",
    )

    option = add(_Commands.compact, stored, resumable)
    option("--object")
    option(
        "--relandings",
        action="store_true",
        help="also drop raw rows that were only landed again",
    )

    option = add(_Commands.report, dated)
    option(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    option("--tables", required=True, help="folder of <name>.parquet tables")
    option(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return 0 if options.command(_Commands(build_session(), options)) else 1
