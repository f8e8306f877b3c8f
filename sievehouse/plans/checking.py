"""Stateful rule execution with a result history, an exception ledger and a cursor per rule."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sievehouse.frames import create_local_df, union_all
from sievehouse.functions.sql import all_of, is_in, to_columns, literal, percentage
from sievehouse.operators import ledger, reports
from sievehouse.operators.backlog import Backlog, oldest
from sievehouse.operators.checks import Tables
from sievehouse.operators.evaluation import evaluate_rules
from sievehouse.operators.joins import STORED
from sievehouse.operators.latest import (
    filter_after_cursor,
    current,
    filter_live_records,
)
from sievehouse.operators.links import with_resolutions
from sievehouse.operators.partners import (
    MATCH_KEY,
    get_changed_match_keys,
    find_affected_records,
)
from sievehouse.operators.rules import (
    BATCHED,
    ERROR,
    FAILURE_SCHEMA,
    Rule,
    RuleResult,
    EvaluationResult,
)
from sievehouse.operators.sampling import Sample
from sievehouse.plans.rule_state import RuleState
from sievehouse.plans.staging import Staging
from sievehouse.plans.upserts import INSERTS, KeyedTable, with_change_type
from sievehouse.scratch import CountedFrame, checkpoint_with_metrics, written
from sievehouse.sources.control import DatePartitionedJournal
from sievehouse.sources.folder import InputTables, TableOffset
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DEFAULT_SPEC, KEY, VERSION, Run, TableSpec

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
CHANGES = "CHANGES"
SAMPLE = "SAMPLE"
RELOAD = "RELOAD"
BATCH_ROWS = 100_000

_OUTCOME_SCHEMA = """
    rule_id bigint, object_name string, check_name string, severity string, rows_checked bigint,
    failed_count bigint, etl_run_id bigint, check_status string, message string
"""
_RESULT_SCHEMA = f"""
    {_OUTCOME_SCHEMA}, run_id bigint, run_kind string, checked_at timestamp, sample_is_partial boolean,
    batch_no int, cursor_at timestamp, rows_behind bigint, rule_state string, review_pending boolean
"""
_STATE_SCHEMA = """
    object_name string, rule_id bigint, check_name string, cursor_at timestamp, rule_state string,
    review_pending boolean, run_id bigint, run_count int
"""


@dataclass(frozen=True)
class QualityGate:
    """Data quality status that determines whether an object's clean build can proceed.

    ``blocking`` returns the open exceptions of the ``critical_rules``, optionally limited to the
    records in a ``CountedFrame``.
    """

    open_exceptions: int
    critical_open: int
    rules_not_current: int
    critical_rules: list[int]
    ledger: KeyedTable
    blocking: Callable[..., DataFrame]


class Checker:
    """Runs one object's rules and persists the results.

    Each run writes the ledger, then the results, then the rule states. Every failure is written to the
    ledger because the quality gate depends on it. A rule that cannot run keeps its open exceptions, unless
    its missing column is in ``dropped_columns``: a reload removed that column along with the invalid values.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        object_name: str,
        rules: Sequence[Rule],
        tables: Tables | None = None,
        *,
        spec: TableSpec = DEFAULT_SPEC,
        dropped_columns: Collection[str] = (),
    ) -> None:
        self._warehouse = warehouse
        self._rules = list(rules)
        self._tables = tables
        self._spec = spec
        self._dropped_columns = {name.lower() for name in dropped_columns}
        self._ledger = _get_ledger_table(warehouse, object_name)
        self._states = warehouse.document(f"rules/{object_name}")

    def states(self) -> dict[int, RuleState]:
        """Return each rule's state. Changing a rule's logic sets its review flag and keeps its cursor."""
        saved_states = self._states.load()
        states = {}
        for rule in self._rules:
            state = RuleState(
                **saved_states.get(str(rule.rule_id), {"signature": rule.signature})
            )
            if state.signature != rule.signature and not rule.is_broken:
                has_history = state.cursor_at is not None or state.rule_state != ERROR
                state = replace(
                    state, signature=rule.signature, review_pending=has_history
                )
            states[rule.rule_id] = state
        return states

    def reset(self, rule_id: int) -> None:
        """Clear a rule's cursor and review flag, so that its next run rescans every record."""
        state = self.states()[rule_id]
        preserved_fields = {
            name: getattr(state, name)
            for name in ("run_count", "check_name", "severity")
        }
        self._save({rule_id: RuleState(state.signature, **preserved_fields)})

    def exceptions(self) -> DataFrame:
        return self._ledger.read() if self._ledger.exists else self._no_entries()

    def gate(self) -> QualityGate:
        """Build the quality gate from the current rules, so a downgraded or retired rule no longer blocks."""
        critical_rules = [rule for rule in self._rules if rule.is_critical]
        states = self.states()
        stale_count = sum(
            not states[rule.rule_id].is_current for rule in critical_rules
        )
        return QualityGate(
            open_exceptions=sum(self._open_counts().values()),
            critical_open=self._open_count(critical_rules),
            rules_not_current=stale_count,
            critical_rules=sorted(rule.rule_id for rule in critical_rules),
            ledger=self._ledger,
            blocking=partial(self._open_entries, critical_rules),
        )

    def rows_waiting(self, raw: DataFrame) -> int | None:
        """Count the current records in a raw history that are newer than the lowest rule cursor."""
        if all(rule.is_broken for rule in self._rules):
            return None
        return self._past_lowest_cursor(raw).count()

    def completed_checks(self) -> set[str]:
        """Return the names of the rules whose last run processed all their rows."""
        states = self.states()
        return {
            rule.check_name for rule in self._rules if states[rule.rule_id].is_current
        }

    def full_scan(self, staged: DataFrame, run: Run) -> list[RuleResult]:
        """Check every record, and resolve the exceptions of records that were fixed or removed."""
        rules, _ = self._due(run)
        return self._check(rules, staged, run, FULL)

    def incremental(
        self, staged: DataFrame, run: Run, batch_rows: int | None = None
    ) -> list[RuleResult]:
        """Check the rows after each rule's cursor, using a single scan for all rules.

        A plain table has no previous row values, so cross-record rules require a full scan.
        With ``batch_rows``, every rule checks only that many of the oldest rows, plus any tied with the
        last one, which the cursor would otherwise skip. ``follow_in_batches`` also checks related records.
        """
        rules, states = self._due(run)
        cross_record_rules, rules = (
            ([], rules) if batch_rows else _split_cross_record_rules(rules)
        )
        results = self._check(cross_record_rules, staged, run, FULL)
        scopes = {}
        waiting = {}
        for backlog_filter, rule_group in _group_by_backlog_filter(
            rules, states
        ).items():
            scope = backlog_filter
            if batch_rows:
                versions = checkpoint_with_metrics(
                    staged.filter(backlog_filter).select(VERSION)
                )
                waiting |= {rule.rule_id: versions.count for rule in rule_group}
                scope = all_of(
                    backlog_filter, oldest(versions.rows, batch_rows, versions.count)
                )
            scopes |= {rule.rule_id: scope for rule in rule_group}
        return results + self._check(
            rules, staged, run, INCREMENTAL, scopes, waiting=waiting
        )

    def follow_history(self, raw: DataFrame, run: Run) -> list[RuleResult]:
        """Run incrementally on a raw history. Only cross-record rules need the full history deduplicated."""
        (cross_record_rules, row_rules), staged = _split_cross_record_rules(
            self._due(run)[0]
        ), current(raw, self._spec)
        recent = self._past_lowest_cursor(raw)
        return self._check(cross_record_rules, staged, run, FULL) + self._past_cursors(
            row_rules, staged, recent, run
        )

    def follow_versions(self, staging: Staging, run: Run) -> list[RuleResult]:
        """Run incrementally by version, reading only the latest staging changes if all rules are caught up.

        A version cursor misses changes to related records, and records that a reload removed or reverted.
        Cross-record rules therefore run by arrival order, as do all rules on the first run after a reload.
        """
        rules, _ = self._due(run)
        stale_rules = self._set_back_by_reload(rules, staging)
        by_arrival = [
            rule
            for rule in rules
            if not rule.is_broken and (rule.needs or rule in stale_rules)
        ]
        by_version = [rule for rule in rules if rule not in by_arrival]
        recent = staging.recent(self._lowest_cursor(by_version), VERSION)
        results = self._past_cursors(
            by_version, staging.read(), recent and filter_live_records(recent.rows), run
        )
        return results + self._follow_arrivals(by_arrival, staging, run)

    def follow_arrivals(self, staging: Staging, run: Run) -> list[RuleResult]:
        """Produce the same open exceptions as a full scan, checking only records whose result may have changed.

        This covers records staged since the rules last ran, including late-arriving rows and deletions,
        and their related records: those sharing a unique value that was added or removed, and the children
        of a parent that was added, removed or soft-deleted. A rule falls back to a full scan if it has
        missed changes (it is new, was reset or deferred, or ended in an error), if its parent table was
        replaced, or if it is a stored query, whose dependencies are unknown.
        """
        return self._follow_arrivals(self._due(run)[0], staging, run)

    def follow_in_batches(
        self,
        staging: Staging,
        run: Run,
        batch_rows: int = BATCH_ROWS,
        *,
        drain: bool = False,
    ) -> list[RuleResult]:
        """Check one batch of a staging table's backlog, or ``drain`` all of it. Staging may change between calls.

        Batches are ordered by version, so they miss related records, deletions and late-arriving rows.
        Cross-record rules, and rules that have not processed the last reload, catch up after their final
        batch: a separate run checks the changes staged since their first batch, avoiding a full scan.
        """
        states, staging_state = self.states(), staging.state
        new_rules = [
            r
            for r in self._rules
            if states[r.rule_id].rule_state is None and not self._open_count([r])
        ]
        self._save(
            {
                r.rule_id: self._having_seen(r, states[r.rule_id], staging_state.run_id)
                for r in new_rules
            }
        )
        stale_rules = self._set_back_by_reload(self._rules, staging)
        staged = staging.read()
        results = (
            self.drain(staged, batch_rows, run.at)
            if drain
            else self.incremental(staged, run, batch_rows)
        )

        states, incomplete_rules = self.states(), [
            result.rule for result in results if not result.is_complete
        ]

        def has_missed_changes(rule: Rule) -> bool:
            state = states[rule.rule_id]
            if (
                rule.is_broken
                or rule in incomplete_rules
                or state.rule_state == BATCHED
            ):
                return False
            changed = (
                state.arrivals_through or 0
            ) < staging_state.written_run or self._parent_may_have_grown(rule, state)
            return rule in stale_rules or bool(rule.needs and changed)

        if lagging_rules := list(filter(has_missed_changes, self._rules)):
            results += self._follow_arrivals(
                lagging_rules, staging, self._warehouse.new_run(run.at)
            )
        return results

    def drain(
        self,
        staged: DataFrame,
        batch_rows: int = BATCH_ROWS,
        at: datetime | None = None,
    ) -> list[RuleResult]:
        """Process batches, each recorded as a separate run, until every rule's cursor has caught up."""
        if batch_rows < 1:
            raise ValueError("a batch needs at least one row")
        results = []
        for backlog_filter, rules in _group_by_backlog_filter(
            self._rules, self.states()
        ).items():
            backlog = Backlog(staged.filter(backlog_filter))
            for is_query in (False, True):
                rule_group = [rule for rule in rules if rule.is_query == is_query]
                results += self._drain(rule_group, backlog, staged, batch_rows, at)
        return results

    def try_on_sample(
        self, sample: Sample, staged: DataFrame, run: Run
    ) -> list[RuleResult]:
        """Estimate pass rates on a sample. Updates the result history, but not the ledger or the cursors."""
        results = evaluate_rules(
            staged, self._rules, run.at, self._tables, batch=sample.rows
        ).results
        sample_metadata = {"sample_is_partial": sample.is_partial}
        self._record(
            [_result_to_dict(result) | sample_metadata for result in results],
            run,
            SAMPLE,
        )
        return results

    def _set_back_by_reload(
        self, rules: Sequence[Rule], staging: Staging
    ) -> list[Rule]:
        """Return the rules that have not processed the last reload, capping their cursors at its highest version."""
        states = self.states()
        staging_state = staging.state
        stale = [
            rule
            for rule in rules
            if (states[rule.rule_id].arrivals_through or 0) < staging_state.reloaded_run
        ]
        if stale:
            self._save(
                {
                    rule.rule_id: states[rule.rule_id].no_further_than(
                        staging_state.high
                    )
                    for rule in stale
                }
            )
        return stale

    def _having_seen(self, rule: Rule, state: RuleState, run_id: int) -> RuleState:
        return replace(
            state, arrivals_through=run_id, parent_mark=self._parent_mark(rule)
        )

    def _lowest_cursor(self, rules: Sequence[Rule]) -> int | None:
        states = self.states()
        cursors = [
            states[rule.rule_id].cursor_at for rule in rules if not rule.is_broken
        ]
        return None if None in cursors else min(cursors, default=None)

    def _past_lowest_cursor(self, raw: DataFrame) -> DataFrame:
        return current(
            filter_after_cursor(raw, self._lowest_cursor(self._rules), self._spec),
            self._spec,
        )

    def _past_cursors(
        self,
        rules: Sequence[Rule],
        staged: DataFrame,
        recent: DataFrame | None,
        run: Run,
    ) -> list[RuleResult]:
        states = self.states()
        scopes = {
            rule.rule_id: states[rule.rule_id].unchecked
            for rule in rules
            if not rule.is_broken
        }
        return self._check(rules, staged, run, INCREMENTAL, scopes, batch=recent)

    def _follow_arrivals(
        self, rules: Sequence[Rule], staging: Staging, run: Run
    ) -> list[RuleResult]:
        if not rules:
            return []
        states, staged = self.states(), staging.read()
        retained_since = {False: staging.state.rebuilt_run, True: staging.images_since}
        rescan_rules = [
            r
            for r in rules
            if self._must_rescan(r, states[r.rule_id], retained_since[bool(r.needs)])
        ]
        incremental_rules = [rule for rule in rules if rule not in rescan_rules]
        results = self._check(rescan_rules, staged, run, FULL)
        if not incremental_rules:
            return results
        since_run = min(
            [
                run.id - 1,
                *(
                    states[r.rule_id].arrivals_through
                    for r in incremental_rules
                    if not r.is_broken
                ),
            ]
        )
        changed = staging.changed_after(since_run)
        if affected_keys := self._affected(
            incremental_rules, staging, staged, since_run
        ):
            related_keys = checkpoint_with_metrics(
                union_all(affected_keys).subtract(changed.select(KEY))
            )
            if related_keys.count:
                changed = written(
                    changed.unionByName(
                        staging.records(related_keys), allowMissingColumns=True
                    )
                ).rows
        scopes = {rule.rule_id: "true" for rule in incremental_rules}
        return results + self._check(
            incremental_rules, staged, run, CHANGES, scopes, batch=changed
        )

    def _affected(
        self, rules: Sequence[Rule], staging: Staging, staged: DataFrame, since_run: int
    ) -> list[DataFrame]:
        """Return the keys of records whose result may be affected by changes to other records after ``since_run``."""
        states, key_changes, resolvable_rules = self.states(), [], []
        same_table_deps = dict.fromkeys(
            rule.needs for rule in rules if rule.needs and not rule.parent_table
        )
        if same_table_deps and (images := staging.images_after(since_run)):
            key_changes += [
                (dep.wanted, get_changed_match_keys(images, dep.offered, since_run))
                for dep in same_table_deps
            ]
        for rule in rules:
            if self._parent_may_have_grown(rule, states[rule.rule_id]):
                parent_changes = rule.check.telling(
                    self._new_parent_rows(rule, states[rule.rule_id])
                )
                if parent_changes is None:
                    resolvable_rules.append(rule)
                else:
                    key_changes.append(
                        (
                            rule.needs.wanted,
                            parent_changes.selectExpr(
                                f"{rule.needs.offered} AS {MATCH_KEY}"
                            ),
                        )
                    )
        orphan_keys = (
            self._open_entries(resolvable_rules).select(KEY)
            if self._open_count(resolvable_rules)
            else None
        )
        return [
            keys
            for keys in (find_affected_records(staged, key_changes), orphan_keys)
            if keys is not None
        ]

    def _new_parent_rows(self, rule: Rule, state: RuleState) -> DataFrame:
        if isinstance(self._tables, InputTables):
            return self._tables.since(rule.parent_table, state.parent_mark)
        return self._tables[rule.parent_table]

    def _parent_mark(self, rule: Rule) -> TableOffset | None:
        tracks_offset = rule.parent_table and isinstance(self._tables, InputTables)
        return self._tables.mark(rule.parent_table) if tracks_offset else None

    def _parent_may_have_grown(self, rule: Rule, state: RuleState) -> bool:
        offset = self._parent_mark(rule)
        return bool(rule.parent_table) and (
            offset is None or offset != state.parent_mark
        )

    def _must_rescan(self, rule: Rule, state: RuleState, retained_since: int) -> bool:
        """Return whether a rule needs a full scan. Staging retains the changes it needs since run ``retained_since``."""
        if rule.is_broken:
            return False
        origin, saved_origin = (
            offset and offset["origin"]
            for offset in (self._parent_mark(rule), state.parent_mark)
        )
        parent_invalidated = origin != saved_origin or (
            rule.parent_table and rule.parent_table not in (self._tables or {})
        )
        missed_changes = (
            not state.is_current
            or state.arrivals_through is None
            or state.arrivals_through < retained_since
        )
        return bool(rule.is_query or parent_invalidated or missed_changes)

    def _drain(
        self,
        rules: Sequence[Rule],
        backlog: Backlog,
        staged: DataFrame,
        batch_rows: int,
        at: datetime | None,
    ) -> list[RuleResult]:
        """Process a backlog in batches. Each record is checked once, so its open exceptions are prefetched.

        Only query rules read the ledger in every batch, because they can report ids that are not staged.
        """
        open_entries = None
        results = []
        rows_processed = 0
        if backlog.size and self._open_count(rules) and not rules[0].is_query:
            versioned_entries = self._open_entries(rules).join(
                backlog.rows.select(KEY, VERSION), KEY
            )
            open_entries = written(versioned_entries.orderBy(VERSION, KEY)).rows
        while rules and rows_processed < backlog.size:
            run = self._warehouse.new_run(at)
            rule_ids = [rule.rule_id for rule in rules]
            scope = backlog.next_batch(
                self.states()[rule_ids[0]].unchecked, rows_processed, batch_rows
            )
            scopes = dict.fromkeys(rule_ids, scope)
            waiting = dict.fromkeys(rule_ids, backlog.size - rows_processed)
            if rules[0].is_query:
                batch_results = self._check(
                    rules, staged, run, INCREMENTAL, scopes, backlog.rows, waiting
                )
            else:
                evaluation = evaluate_rules(
                    staged,
                    rules,
                    run.at,
                    self._tables,
                    scopes=scopes,
                    batch=backlog.rows,
                )
                rechecked = open_entries and ledger.get_rechecked_entries(
                    open_entries.filter(scope).drop(VERSION), evaluation, None, staged
                )
                batch_results = self._commit(
                    evaluation, rechecked, staged, run, INCREMENTAL, waiting
                )
            results += batch_results
            rules = [result.rule for result in batch_results if result.is_complete]
            rows_processed += max(result.rows_checked or 0 for result in batch_results)
        return results

    def _open_counts(self) -> dict[str, int]:
        """Return open exception counts by rule id, read from the ledger's metadata to avoid a scan."""
        return self._ledger.pointer.note.get("open", {})

    def _open_count(self, rules: Sequence[Rule]) -> int:
        counts = self._open_counts() if rules else {}
        return sum(counts.get(str(rule.rule_id), 0) for rule in rules)

    def _open_entries(
        self, rules: Sequence[Rule], records: CountedFrame | None = None
    ) -> DataFrame:
        if not self._open_count(rules):
            return self._no_entries()
        entries = (
            self._ledger.read() if records is None else self._ledger.matching(records)
        )
        return entries.filter(
            all_of(ledger.IS_OPEN, is_in("rule_id", (r.rule_id for r in rules)))
        )

    def _no_entries(self) -> DataFrame:
        return create_local_df(self._warehouse.spark, [], ledger.ENTRY_SCHEMA)

    def _due(self, run: Run) -> tuple[list[Rule], dict[int, RuleState]]:
        """Return the rules that have not completed this run yet, along with all rule states."""
        states = self.states()
        return [
            rule for rule in self._rules if states[rule.rule_id].run_id != run.id
        ], states

    def _check(
        self,
        rules: Sequence[Rule],
        staged: DataFrame,
        run: Run,
        run_kind: str,
        scopes: Mapping[int, str] | None = None,
        batch: DataFrame | None = None,
        waiting: Mapping[int, int] | None = None,
    ) -> list[RuleResult]:
        if not rules:
            return []
        has_open_entries = self._open_count(rules) > 0
        list_checked = has_open_entries and scopes is not None
        evaluation = evaluate_rules(
            staged,
            rules,
            run.at,
            self._tables,
            scopes=scopes,
            batch=batch,
            list_checked=list_checked,
        )
        self._withdraw(
            [
                result.rule
                for result in evaluation.results
                if result.missing_column in self._dropped_columns
            ],
            run,
        )
        entries = None
        if (
            has_open_entries
            and evaluation.completed
            and (scopes is None or evaluation.checked.count)
        ):
            # Skip bucket pruning for query rules: they also cover unstaged ids, which can be in any bucket.
            pruning_keys = (
                None if any(rule.is_query for rule in rules) else evaluation.checked
            )
            entries = ledger.get_rechecked_entries(
                self._ledger.read(near=pruning_keys).filter(ledger.IS_OPEN),
                evaluation,
                scopes,
                staged,
            )
        return self._commit(evaluation, entries, staged, run, run_kind, waiting)

    def _withdraw(self, rules: Sequence[Rule], run: Run) -> None:
        """Resolve the open exceptions of rules whose column was dropped, so they do not block the gate forever."""
        if not self._open_count(rules):
            return
        entries = self._open_entries(rules).withColumns(
            to_columns(resolution=literal(ledger.COLUMN_DROPPED))
        )
        no_failures = create_local_df(self._warehouse.spark, [], FAILURE_SCHEMA)
        changes = ledger.reconcile(
            entries, no_failures, run, resolved_by=f"{RELOAD} run {run.id}"
        )
        draft = self._ledger.draft(
            with_change_type(changes, stored=STORED).drop(STORED), run
        )
        self._ledger.publish(
            draft, open=self._open_counts() | {str(rule.rule_id): 0 for rule in rules}
        )

    def _commit(
        self,
        evaluation: EvaluationResult,
        entries: DataFrame | None,
        staged: DataFrame,
        run: Run,
        run_kind: str,
        waiting: Mapping[int, int] | None,
    ) -> list[RuleResult]:
        """Persist a run's results. ``entries`` holds the open exceptions that the run rechecked, if any."""
        if entries is not None or any(
            result.failed_count for result in evaluation.results
        ):
            self._update_ledger(evaluation, entries, staged, run, run_kind)
        states, rows, new_states = self.states(), [], {}
        for result in evaluation.results:
            rule_id = result.rule.rule_id
            rows_behind = (
                waiting[rule_id] - result.rows_checked
                if waiting and result.is_complete
                else 0
            )
            state = states[rule_id].after(result, run, rows_behind)
            if result.is_complete and run_kind in (FULL, CHANGES):
                state = self._having_seen(result.rule, state, run.id)
            new_states[rule_id] = state
            progress = {
                "batch_no": state.run_count,
                "cursor_at": state.cursor_at,
                "rows_behind": rows_behind,
                "rule_state": state.rule_state,
                "review_pending": state.review_pending,
            }
            rows.append(_result_to_dict(result) | progress)
        self._record(rows, run, run_kind)
        self._save(new_states)
        return evaluation.results

    def _update_ledger(
        self,
        evaluation: EvaluationResult,
        entries: DataFrame | None,
        staged: DataFrame,
        run: Run,
        run_kind: str,
    ) -> None:
        open_counts = self._open_counts()
        parent_tables = {
            rule.rule_id: (self._tables[rule.parent_table], rule.check.needs.spec)
            for rule in evaluation.completed
            if rule.parent_table
            and rule.check.shows_dangling_link
            and open_counts.get(str(rule.rule_id))
        }
        if entries is None:
            entries = self._no_entries()
        elif parent_tables:
            entries = with_resolutions(
                checkpoint_with_metrics(entries), staged, parent_tables
            )
        changes = ledger.reconcile(
            entries, evaluation.failures, run, resolved_by=f"{run_kind} run {run.id}"
        )

        rule_ids = [rule.rule_id for rule in evaluation.completed]
        row_delta = f"int({ledger.IS_OPEN}) - int(NOT {INSERTS})"
        deltas_expr = f"array({', '.join(f'sum(IF(rule_id = {rule_id}, {row_delta}, 0))' for rule_id in rule_ids)})"
        draft = self._ledger.draft(
            with_change_type(changes, stored=STORED).drop(STORED),
            run,
            moves=deltas_expr,
        )
        for rule_id, delta in zip(map(str, rule_ids), draft.measures["moves"]):
            open_counts[rule_id] = open_counts.get(rule_id, 0) + (delta or 0)
        self._ledger.publish(draft, open=open_counts)

    def _record(self, rows: Sequence[dict], run: Run, run_kind: str) -> None:
        run_metadata = {"run_id": run.id, "run_kind": run_kind, "checked_at": run.at}
        get_result_journal(self._warehouse).append([row | run_metadata for row in rows])

    def _save(self, states: Mapping[int, RuleState]) -> None:
        updates = {str(rule_id): asdict(state) for rule_id, state in states.items()}
        self._states.save(self._states.load() | updates)


def _split_cross_record_rules(rules: Sequence[Rule]) -> tuple[list[Rule], list[Rule]]:
    return [rule for rule in rules if rule.needs], [
        rule for rule in rules if not rule.needs
    ]


def _group_by_backlog_filter(
    rules: Sequence[Rule], states: Mapping[int, RuleState]
) -> dict[str, list[Rule]]:
    """Group the runnable rules by the predicate that selects their unchecked rows."""
    groups: dict[str, list[Rule]] = {}
    for rule in rules:
        if not rule.is_broken:
            groups.setdefault(states[rule.rule_id].unchecked, []).append(rule)
    return groups


def register_rules(warehouse: Warehouse, rules: Sequence[Rule]) -> list[Rule]:
    """Assign stable ids to rules defined in code, keyed by object and check name.

    The ids are negative, so they never collide with ids from a catalog table.
    """
    document = warehouse.document("registered_rules")
    saved_registry = document.load()
    registry, registered = dict(saved_registry), []
    for rule in rules:
        name = f"{rule.object_name}/{rule.check_name}"
        rule_id = registry[name]["rule_id"] if name in registry else -len(registry) - 1
        registry[name] = {
            "rule_id": rule_id,
            "severity": rule.severity,
            "about": rule.description,
        }
        registered.append(replace(rule, rule_id=rule_id))
    if registry != saved_registry:
        document.save(registry)
    return registered


def get_result_journal(warehouse: Warehouse) -> DatePartitionedJournal:
    return warehouse.dated_journal("results", _RESULT_SCHEMA, "checked_at")


def read_result_history(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Return one row per rule and stored run, optionally limited to runs at or after ``since``."""
    results = get_result_journal(warehouse).read(since)
    return _with_pass_percentage(
        results.filter(f"checked_at >= {literal(since)}") if since else results
    )


def results_to_dataframe(
    spark: SparkSession, results: Sequence[RuleResult]
) -> DataFrame:
    """Convert the results of one evaluation to a DataFrame."""
    return _with_pass_percentage(
        create_local_df(spark, map(_result_to_dict, results), _OUTCOME_SCHEMA)
    )


def read_rule_states(warehouse: Warehouse) -> DataFrame:
    """Return each rule's cursor and state as of its last run."""
    stored_states = _load_stored_states(warehouse)
    rows = [
        state | {"object_name": name, "rule_id": rule_id}
        for (name, rule_id), state in stored_states.items()
    ]
    return create_local_df(warehouse.spark, rows, _STATE_SCHEMA)


def read_all_exceptions(warehouse: Warehouse) -> DataFrame:
    """Return the union of all objects' exception ledgers, including resolved entries."""
    tables = (
        _get_ledger_table(warehouse, name) for name in warehouse.names("exceptions")
    )
    ledger_dfs = [table.read() for table in tables if table.exists]
    return (
        union_all(ledger_dfs)
        if ledger_dfs
        else create_local_df(warehouse.spark, [], ledger.ENTRY_SCHEMA)
    )


def read_exceptions_open_at(
    warehouse: Warehouse, as_of: datetime, severities: Mapping[int, str] | None = None
) -> DataFrame:
    """Return the exceptions that were open at ``as_of``, each with its rule's current severity.

    The severity is looked up by rule id in ``severities``, falling back to the last one stored in the warehouse.
    """
    stored = {
        rule_id: state["severity"]
        for (_, rule_id), state in _load_stored_states(warehouse).items()
    }
    stored |= {
        rule["rule_id"]: rule["severity"]
        for rule in warehouse.document("registered_rules").load().values()
    }
    severity_rows = (
        {"rule_id": rule_id, "present": severity}
        for rule_id, severity in (stored | dict(severities or {})).items()
    )
    return (
        read_all_exceptions(warehouse)
        .filter(ledger.is_open_at(as_of))
        .join(
            create_local_df(
                warehouse.spark, severity_rows, "rule_id bigint, present string"
            ),
            "rule_id",
            "left",
        )
        .withColumns(to_columns(severity="coalesce(present, severity)"))
        .drop("present")
    )


def report_rule_runs(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Summarize when each object's rules ran, and write the edited rules awaiting a rescan under ``output_dir``."""
    states = read_rule_states(warehouse)
    written(states.filter("review_pending"), f"{output_dir}/awaiting_rescan")
    return reports.summarize_rule_runs(read_result_history(warehouse), states)


def _load_stored_states(warehouse: Warehouse) -> dict[tuple[str, int], dict]:
    return {
        (name, int(rule_id)): state
        for name in warehouse.names("control/rules")
        for rule_id, state in warehouse.document(f"rules/{name}").load().items()
    }


def _get_ledger_table(warehouse: Warehouse, object_name: str) -> KeyedTable:
    return KeyedTable(warehouse, f"exceptions/{object_name}", ledger.ENTRY_KEY)


def _result_to_dict(result: RuleResult) -> dict:
    return {
        "rule_id": result.rule.rule_id,
        "object_name": result.rule.object_name,
        "check_name": result.rule.check_name,
        "severity": result.rule.severity,
        "rows_checked": result.rows_checked,
        "failed_count": result.failed_count,
        "etl_run_id": result.etl_run_id,
        "check_status": result.status,
        "message": result.error,
    }


def _with_pass_percentage(results: DataFrame) -> DataFrame:
    pass_percentage = percentage("rows_checked - failed_count", "rows_checked")
    return results.withColumns(to_columns(pass_percentage=pass_percentage))
