"""Evaluate many rules against one table in as few scans as possible.

All row-level rules share one scan. Rules that need a lookup share one narrow join per lookup,
and user-defined queries run separately. A rule that cannot run produces an error result without
affecting the other rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation

from sievehouse.frames import create_local_df, union_all
from sievehouse.functions.formulas import with_formula_columns
from sievehouse.functions.sql import (
    all_matches,
    all_of,
    any_of,
    to_columns,
    literal,
    named,
    is_not_true,
)
from sievehouse.functions.times import as_of
from sievehouse.operators.checks import (
    Check,
    Parent,
    QueryCheck,
    Tables,
    DuplicateLookup,
)
from sievehouse.operators.rules import (
    FAILURE_SCHEMA,
    Rule,
    RuleResult,
    EvaluationResult,
    assign_rule_ids,
)
from sievehouse.operators.stored_queries import run_stored_query
from sievehouse.scratch import CountedFrame, checkpoint_with_metrics, observe_metrics
from sievehouse.session import SPARK_ERRORS, format_error, run_in_parallel
from sievehouse.specs import DELETED, KEY, LOAD_RUN, VERSION

# Spark codegen emits one method for all the work between two observations. With many more rules
# than this, the method is too large for the JVM to JIT-compile and runs at half the speed.
_RULES_PER_OBSERVATION = 10

_RULE_ERRORS = (*SPARK_ERRORS, KeyError, ValueError)


def failures(
    staged: DataFrame,
    rules: Sequence[Rule],
    now: datetime,
    tables: Tables | None = None,
) -> DataFrame:
    """Return a lazy plan with one row per rule and failing record. No query checks or error isolation."""
    rules = (
        assign_rule_ids(rules) if any(rule.rule_id is None for rule in rules) else rules
    )
    failure_dfs = []
    for lookup, group in _group_by_dependency(
        [rule for rule in rules if not _should_defer(rule, tables or {})]
    ).items():
        rows = lookup.join(staged, staged, tables or {}) if lookup else staged
        rows = with_formula_columns(
            rows, ((rule.check.fails, rule.check.evidence) for rule in group), now
        )
        findings = as_of(
            all_matches((rule.check.fails, _finding_expr(rule)) for rule in group), now
        )
        load_run = f"{_load_run_expr(staged)} AS etl_run_id"
        failure_dfs.append(
            _with_rule_metadata(
                rows.selectExpr(KEY, load_run, f"inline({findings})"), group
            )
        )
    return (
        union_all(failure_dfs)
        if failure_dfs
        else create_local_df(staged.sparkSession, [], FAILURE_SCHEMA)
    )


def evaluate_rules(
    staged: DataFrame,
    rules: Sequence[Rule],
    now: datetime,
    tables: Tables | None = None,
    *,
    scopes: Mapping[int, str] | None = None,
    batch: DataFrame | None = None,
    list_checked: bool = False,
) -> EvaluationResult:
    """Evaluate rules on staged rows, collect counts and checkpoint the failures to the shared folder.

    ``scopes`` maps each rule id to a condition on ``_version`` that limits the rows it checks.
    If ``batch`` is given, it is checked instead of ``staged``, but parent and duplicate lookups
    still use all staged rows. Batch rows marked ``_deleted`` never fail a rule.
    If ``list_checked`` is true, the result also includes the key of every checked record.
    """
    ids = {rule.rule_id for rule in rules}
    if None in ids or len(ids) < len(rules):
        raise ValueError(
            "every rule needs an id of its own; register or number the rules first"
        )
    return _RuleEvaluator(
        staged, rules, now, tables or {}, scopes, batch, list_checked
    ).verdicts()


@dataclass(frozen=True)
class _SharedScan:
    """Findings and counts from a shared scan.

    With ``list_checked``, ``findings`` has one ``is_first`` row per checked record.
    ``coverage`` maps each scope to its row count, maximum version and maximum load run id.
    """

    findings: DataFrame
    records: int
    failed: dict[Rule, int]
    coverage: dict[str, list[int | None]]


class _RuleEvaluator:
    def __init__(
        self,
        staged: DataFrame,
        rules: Sequence[Rule],
        now: datetime,
        tables: Tables,
        scopes: Mapping[int, str] | None,
        batch: DataFrame | None,
        list_checked: bool,
    ) -> None:
        self._staged = staged
        self._rules = rules
        self._now = now
        self._tables = tables
        self._scopes = scopes
        self._list_checked = list_checked
        self._due = staged if batch is None else batch
        if scopes and "true" not in scopes.values():
            self._due = self._due.filter(any_of(*sorted(set(scopes.values()))))
        self._flags = {rule: f"_fails_{index}" for index, rule in enumerate(rules)}
        self._errors = {rule: rule.check.reason for rule in rules if rule.is_broken}
        self._missing = {rule: rule.check.awaits for rule in rules if rule.is_broken}
        self._deferred = {rule for rule in rules if _should_defer(rule, tables)}

    def verdicts(self) -> EvaluationResult:
        if not self._sound(Check) and not self._sound(QueryCheck):
            results = [self._result(rule, {}, {}) for rule in self._rules]
            return EvaluationResult(
                results, create_local_df(self._staged.sparkSession, [], FAILURE_SCHEMA)
            )
        try:
            scan = self._shared_pass(self._sound(Check))
        except _RULE_ERRORS:
            # Run each rule in isolation to find those that error. A problem with the table itself raises again.
            self._each_apart(self._sound(Check), lambda rule: self._shared_pass([rule]))
            scan = self._shared_pass(self._sound(Check))
        query_rules = self._sound(QueryCheck)
        if self._scopes is not None:
            query_rules = [
                rule for rule in query_rules if scan.coverage[self._scope(rule)][0]
            ]
        query_failures = self._each_apart(query_rules, self._run_query)

        failure_counts = scan.failed | {
            rule: records.count for rule, records in query_failures.items()
        }
        failure_dfs = [
            _with_rule_metadata(
                scan.findings.filter("rule_id IS NOT NULL"), self._sound(Check)
            )
        ]
        failure_dfs += [
            _with_rule_metadata(records.rows, [rule])
            for rule, records in query_failures.items()
        ]
        checked = None
        if self._list_checked:
            checked = CountedFrame(
                scan.findings.filter("is_first").select(KEY, VERSION), scan.records
            )
        results = [
            self._result(rule, scan.coverage, failure_counts) for rule in self._rules
        ]
        return EvaluationResult(results, union_all(failure_dfs), checked)

    def _result(
        self,
        rule: Rule,
        coverage: Mapping[str, list],
        failure_counts: Mapping[Rule, int],
    ) -> RuleResult:
        if rule in self._errors or rule in self._deferred:
            error = self._errors.get(rule)
            missing_column = self._missing.get(rule)
            return RuleResult(
                rule,
                error=error,
                deferred=rule in self._deferred,
                missing_column=missing_column,
            )
        row_count, max_version, load_run = coverage[self._scope(rule)]
        return RuleResult(
            rule, row_count, failure_counts.get(rule, 0), max_version, load_run
        )

    def _sound(self, check_type: type) -> list[Rule]:
        excluded = {*self._errors, *self._deferred}
        return [
            rule
            for rule in self._rules
            if isinstance(rule.check, check_type) and rule not in excluded
        ]

    def _scope(self, rule: Rule) -> str:
        return "true" if self._scopes is None else self._scopes[rule.rule_id]

    def _each_apart(self, rules: Sequence[Rule], func: Callable) -> dict:
        """Run ``func`` on each rule in isolation, returning successful results and recording errors."""

        def try_rule(rule: Rule):
            try:
                return func(rule)
            except _RULE_ERRORS as error:
                self._errors[rule], self._missing[rule] = format_error(
                    error
                ), _get_unresolved_column(error)
                return None

        results = zip(
            rules, run_in_parallel(self._staged.sparkSession, try_rule, rules)
        )
        return {rule: result for rule, result in results if rule not in self._errors}

    def _shared_pass(self, checks: Sequence[Rule]) -> _SharedScan:
        """Run checks in a shared pass, which also counts the rows in each query rule's scope."""
        scopes = sorted(
            {self._scope(rule) for rule in self._rules if not rule.is_broken}
        )
        totals = {"records": "count(*)"} | {
            f"scope_{index}": (
                f"array(count_if({scope}), max(IF({scope}, {VERSION}, NULL)), "
                f"max(IF({scope}, {_load_run_expr(self._due)}, NULL)))"
            )
            for index, scope in enumerate(scopes)
        }
        rules_by_lookup = _group_by_dependency(checks)
        row_level_rules = rules_by_lookup.pop(None, [])
        flagged, observations = self._flagged(self._due, row_level_rules, totals)
        finding_dfs = [
            self._findings(flagged, row_level_rules, every_record=self._list_checked)
        ]
        for lookup, group in rules_by_lookup.items():
            flagged, group_observations = self._flagged(
                lookup.join(self._due, self._staged, self._tables), group, {}
            )
            finding_dfs.append(self._findings(flagged, group, every_record=False))
            observations += group_observations

        findings = checkpoint_with_metrics(union_all(finding_dfs)).rows
        metrics = {
            name: value
            for observation in observations
            for name, value in observation.get.items()
        }
        failure_counts = {
            rule: metrics[flag] for rule, flag in self._flags.items() if flag in metrics
        }
        coverage = {
            scope: metrics[f"scope_{index}"] for index, scope in enumerate(scopes)
        }
        return _SharedScan(findings, metrics["records"], failure_counts, coverage)

    def _flagged(
        self, rows: DataFrame, rules: Sequence[Rule], totals: Mapping[str, str]
    ) -> tuple[DataFrame, list[Observation]]:
        """Add a failure flag per rule, and attach observations for ``totals`` and each flag's count."""
        not_deleted = is_not_true(DELETED) if DELETED in rows.columns else "true"
        observations = []
        for group in list(batched(rules, _RULES_PER_OBSERVATION)) or [()]:
            cases = {
                self._flags[rule]: (
                    all_of(not_deleted, self._scope(rule)),
                    rule.check.fails,
                )
                for rule in group
            }
            rows = with_formula_columns(rows, cases.values(), self._now)
            flags = {
                flag: as_of(all_of(*case), self._now) for flag, case in cases.items()
            }
            metrics = {flag: f"count_if({flag})" for flag in flags} | (
                {} if observations else totals
            )
            rows, observation = observe_metrics(
                rows.withColumns(to_columns(**flags)), **metrics
            )
            observations.append(observation)
        return rows, observations

    def _findings(
        self, flagged: DataFrame, rules: Sequence[Rule], every_record: bool
    ) -> DataFrame:
        """Explode to one row per failure. With ``every_record``, passing records get a null finding."""
        flagged = with_formula_columns(
            flagged,
            ((self._flags[rule], rule.check.evidence) for rule in rules),
            self._now,
        )
        cases = [(self._flags[rule], _finding_expr(rule)) for rule in rules]
        null_array = (
            "CAST(NULL AS ARRAY<STRUCT<rule_id BIGINT, exception_value STRING>>)"
        )
        findings = f"IF({any_of(*(flag for flag, _ in cases))}, {as_of(all_matches(cases), self._now)}, {null_array})"
        explode_expr = (
            f"{'posexplode_outer' if every_record else 'posexplode'}({findings})"
        )
        rows = flagged.selectExpr(
            KEY, VERSION, f"{_load_run_expr(flagged)} AS etl_run_id", explode_expr
        )
        is_first = f"{every_record} AND coalesce(pos, 0) = 0 AS is_first"
        return rows.selectExpr(KEY, VERSION, "etl_run_id", "col.*", is_first)

    def _run_query(self, rule: Rule) -> CountedFrame:
        """Run a query rule on all staged rows, so that self-joins find matches outside the batch.

        Findings for staged records outside the batch or the rule's scope are dropped. Findings whose
        id matches no staged record are kept, since they would never come into scope.
        """
        records = run_stored_query(
            as_of(rule.check.query or "", self._now), self._staged, self._tables
        )
        records = checkpoint_with_metrics(
            records.withColumns(to_columns(rule_id=f"CAST({rule.rule_id} AS BIGINT)"))
        )
        if not records.count or (
            self._due is self._staged and self._scope(rule) == "true"
        ):
            return records
        failed_keys = self._staged.select(KEY).join(records.keys(), KEY, "left_semi")
        out_of_scope_keys = failed_keys.join(
            self._due.filter(self._scope(rule)).select(KEY), KEY, "left_anti"
        )
        return checkpoint_with_metrics(
            records.rows.join(out_of_scope_keys, KEY, "left_anti")
        )


def _get_unresolved_column(error: Exception) -> str | None:
    if not isinstance(error, AnalysisException) or not (
        error.getCondition() or ""
    ).startswith("UNRESOLVED_COLUMN"):
        return None
    return (
        error.getMessageParameters()["objectName"].split("`.`")[-1].strip("`").lower()
    )


def _should_defer(rule: Rule, tables: Tables) -> bool:
    parent = rule.check.skip_if_empty if isinstance(rule.check, Check) else None
    return bool(parent) and (parent not in tables or tables[parent].isEmpty())


def _group_by_dependency(
    rules: Sequence[Rule],
) -> dict[Parent | DuplicateLookup | None, list[Rule]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[rule.check.needs].append(rule)
    return groups


def _load_run_expr(rows: DataFrame) -> str:
    return f"CAST({LOAD_RUN if LOAD_RUN in rows.columns else 'NULL'} AS BIGINT)"


def _finding_expr(rule: Rule) -> str:
    evidence = f"CAST({rule.check.evidence} AS STRING) AS exception_value"
    return f"struct(CAST({rule.rule_id} AS BIGINT) AS rule_id, {evidence})"


def _with_rule_metadata(findings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add rule metadata to findings. This is done late to keep the checkpointed rows narrow."""

    def rule_attribute_expr(attribute: str) -> str:
        cases = "".join(
            f" WHEN {r.rule_id} THEN {literal(getattr(r, attribute))}" for r in rules
        )
        return f"CAST({f'CASE rule_id{cases} END' if cases else 'NULL'} AS STRING)"

    has_details = "exception_details" in findings.columns
    return findings.select(
        *named(
            rule_id="rule_id",
            object_name=rule_attribute_expr("object_name"),
            check_name=rule_attribute_expr("check_name"),
            severity=rule_attribute_expr("severity"),
            record_id=KEY,
            exception_value="exception_value",
            exception_details=(
                "exception_details"
                if has_details
                else rule_attribute_expr("description")
            ),
            etl_run_id="etl_run_id",
        )
    )
