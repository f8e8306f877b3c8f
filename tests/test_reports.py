"""Tests for reports against hand-computed results, and for the auxiliary tables that jobs write.

All contact and gift data is synthetic.
"""

from __future__ import annotations

from decimal import Decimal

from sievehouse.crm import allocations, gifts
from sievehouse.crm.external_ids import ExternalIdFiller
from sievehouse.frames import create_local_df
from sievehouse.operators import analysis, checks, history, ledger, profiling, reports
from sievehouse.operators.ingest import compute_load_counts
from sievehouse.operators.latest import current
from sievehouse.operators.rules import HIGH, Rule, RuleResult
from sievehouse.operators.sampling import sample_current
from sievehouse.plans import audits
from sievehouse.plans.checking import Checker, results_to_dataframe
from sievehouse.plans.staging import Staging
from sievehouse.queries import cleaning, profiles, rule_packs
from tests.support import data_dir, day, make_raw_df, make_record_id, rows_of, version

NAMED = Rule("gift", "NAMED", HIGH, checks.not_blank("name"), rule_id=1)


def test_gift_reconciliation_assigns_first_matching_finding(spark, warehouse):
    def make_gift(record_no: int, amount: str) -> dict:
        return version(record_no, 1, amount=amount, currencyisocode="gbp")

    def make_payment(
        record_no: int,
        gift_id: str,
        amount: str,
        paid: str = "true",
        currency: str = " GBP",
    ) -> dict:
        fields = {
            "npe01__opportunity__c": gift_id,
            gifts.PAYMENT_AMOUNT: amount,
            "npe01__paid__c": paid,
        }
        return version(record_no, 1, currencyisocode=currency, **fields)

    def make_allocation(record_no: int, gift_id: str, amount: str) -> dict:
        return version(
            record_no,
            1,
            currencyisocode="GBP",
            npsp__opportunity__c=gift_id,
            npsp__amount__c=amount,
        )

    rows_by_object = {
        gifts.OBJECT: [
            make_gift(1, "10"),
            make_gift(1, "09"),
            make_gift(2, "10"),
            make_gift(3, "10"),
            make_gift(4, "1e1"),
        ],
        gifts.PAYMENT_OBJECT: [
            *(
                make_payment(n, f" {make_record_id(1)}", amount)
                for n, amount in enumerate(("12", "-2", "junk"))
            ),
            make_payment(3, make_record_id(1), "99", paid="no"),
            make_payment(4, make_record_id(2), "10.01"),
            make_payment(5, make_record_id(3), "10", currency=""),
            make_payment(6, " ", "5"),
        ],
        allocations.OBJECT: [
            make_allocation(1, make_record_id(1), "10"),
            make_allocation(2, make_record_id(3), "10"),
            make_allocation(3, "x", "1"),
        ],
    }
    raw_tables = {
        name: make_raw_df(spark, rows) for name, rows in rows_by_object.items()
    }
    assert rows_of(
        gifts.reconcile_gifts(warehouse, raw_tables, warehouse.new_run())
    ) == [
        (make_record_id(1), "GBP", 10, 3, 10, 1, 10, "BALANCED"),
        (make_record_id(2), "GBP", 10, 1, Decimal("10.01"), 0, 0, "OVER"),
        (make_record_id(3), "<NULL/BLANK>", None, 1, 10, 0, 0, "OTHER_CURRENCY"),
        (make_record_id(3), "GBP", 10, 0, 0, 1, 10, "SHORT"),
        (make_record_id(4), "GBP", None, 0, 0, 0, 0, "NO_AMOUNT"),
        ("x", "GBP", None, 0, 0, 1, 1, "NO_GIFT"),
    ]
    assert [Staging(warehouse, name).read().count() for name in rows_by_object] == [
        4,
        7,
        3,
    ]


def test_typed_gifts_and_control_totals(spark):
    rows = [
        version(
            1,
            1,
            amount="1.005",
            closedate="2026-01-02",
            iswon="Y",
            campaignid=f" {make_record_id(7)}",
        ),
        version(2, 1, amount="x", campaignid="unknown"),
        version(3, 1, campaignid=" "),
    ]
    assert rows_of(
        gifts.build_typed_gifts(
            make_raw_df(spark, rows), make_raw_df(spark, [version(7, 1)])
        )
    ) == [
        (make_record_id(1), day(1), Decimal("1.01"), day(2).date(), True, "FOUND"),
        (make_record_id(2), day(1), None, None, None, "DANGLING"),
        (make_record_id(3), day(1), None, None, None, "NONE"),
    ]
    raw_values = [
        (1, 2, "0.10", "a"),
        (None, 1, "0.20", "a"),
        (3, 1, " ", "a"),
        (4, "soon", "1e3", "b"),
    ]
    payments = [
        version(r, d, **{gifts.PAYMENT_AMOUNT: amount}, _etl_source_file=f)
        for r, d, amount, f in raw_values
    ]
    assert rows_of(gifts.compute_control_totals(make_raw_df(spark, payments))) == [
        ("a", 3, 1, 0, Decimal("0.30"), day(2)),
        ("b", 1, 0, 1, 0, None),
    ]


def test_external_ids_are_backfilled_only_when_unique(spark, warehouse):
    contacts = [
        (" A@X_UK", None),
        (None, "a@x"),
        ("", "b@x"),
        (None, "B@x "),
        (" ", " C@x"),
        (None, " "),
    ]
    rows = [
        version(
            n, 1, external_id__c=external_id, email=email, regional_office_code__c="uk"
        )
        for n, (external_id, email) in enumerate(contacts)
    ]
    staged_df = current(make_raw_df(spark, rows))
    filler = ExternalIdFiller(warehouse)
    proposals_df = filler.run(staged_df, warehouse.new_run())
    assert not filler.contacts.exists and not filler.changes.exists
    assert rows_of(proposals_df) == [
        (make_record_id(1), "a@x_uk", "TAKEN", make_record_id(0)),
        (make_record_id(2), "b@x_uk", "CONTESTED", None),
        (make_record_id(3), "B@x_uk", "CONTESTED", None),
        (make_record_id(4), "C@x_uk", "FILLED", None),
        (make_record_id(5), None, "NO_SOURCE", None),
    ]
    filler.run(staged_df, warehouse.new_run(), dry_run=False)
    filler.run(filler.contacts.read(), warehouse.new_run(), dry_run=False)
    external_ids = [
        value
        for _, value in rows_of(filler.contacts.read(), "record_id", "external_id__c")
    ]
    assert external_ids == [" A@X_UK", None, "", None, "C@x_uk", None]
    assert rows_of(filler.changes.read(), "record_id", "old_value", "new_value") == [
        (make_record_id(4), " ", "C@x_uk")
    ]
    assert rows_of(filler.review.read(), "record_id") == [
        make_record_id(1),
        make_record_id(2),
        make_record_id(3),
    ]


def test_watermark_and_load_counts(spark):
    rows = [
        *(version(n, 1) for n in range(16)),
        version(0, "soon"),
        version(None, 9),
        version(None, 2),
    ]
    raw_df = make_raw_df(spark, rows)
    assert rows_of(history.get_high_watermark(raw_df)) == [day(9)]
    counts = [
        rows_of(compute_load_counts(raw_df, expected).drop("cursor"))[0]
        for expected in (0, 20, 21)
    ]
    assert counts == [(19, 0, False, 2, 2), (19, 20, False, 2, 2), (19, 21, True, 2, 2)]


def test_rules_are_suggested_at_95_percent_pass_rate_or_above(spark):
    df = spark.range(20).selectExpr(
        "IF(id = 0, 'never', '2026-01-01') AS startdate", "IF(id < 2, ' ', 'x') AS note"
    )
    suggested_df = profiling.candidate_rules(profiling.profile_types({"gift": df}))
    assert rows_of(
        suggested_df, "column_name", "check_type", "would_fail", "pass_percentage"
    ) == [
        ("startdate", "NOT_NULL", 0, 100),
        ("startdate", "VALID_DATETIME", 1, 95),
    ]


def test_spike_requires_minimum_failures_and_twice_the_baseline_rate(spark):
    raw_df = spark.range(30).selectExpr(
        "IF(id % 10 < element_at(array(1, 4, 6), int(id DIV 10) + 1), NULL, 'x') AS name",
        "timestamp_seconds(1767571200 + id DIV 10 * 7 * 86400 + id % 7 * 86400) AS _etl_extracted_at_utc",
    )
    assert rows_of(
        analysis.compute_weekly_failure_rates(raw_df, [NAMED]),
        "week",
        "failure_pct",
        "is_spike",
    ) == [
        (day(5).date(), 10, False),
        (day(12).date(), 40, False),
        (day(19).date(), 60, True),
    ]


def test_exception_ageing(spark):
    open_intervals = [
        (day(1), None),
        (day(20), None),
        (day(1), day(2)),
        (day(1), day(5)),
    ]
    entries = [
        {
            "severity": "high ",
            "first_detected_at": detected_at,
            "resolved_at": resolved_at,
        }
        | {
            "object_name": "gift",
            "resolution_status": ledger.RESOLVED if resolved_at else ledger.OPEN,
        }
        for detected_at, resolved_at in open_intervals
    ]
    ageing_df = reports.summarize_exception_ageing(
        create_local_df(spark, entries, ledger.ENTRY_SCHEMA), day(5, 2)
    )
    assert rows_of(ageing_df) == [("gift", "HIGH", 2, 1, day(1), 2, Decimal("2.5"))]


def test_results_are_sorted_errors_first_then_by_failure_count(spark):
    outcomes = [
        {"failed_count": 0},
        {"failed_count": 2},
        {"error": "broken"},
        {"failed_count": 9},
    ]
    results = [
        RuleResult(Rule("gift", "R", HIGH, NAMED.check, rule_id=n), **kwargs)
        for n, kwargs in enumerate(outcomes)
    ]
    assert [
        row.rule_id
        for row in reports.sort_worst_first(
            results_to_dataframe(spark, results)
        ).collect()
    ] == [2, 3, 1, 0]


def test_partial_sample_estimates_pass_rate_within_one_percentage_point(
    spark, warehouse
):
    raw_df = spark.range(100_000).selectExpr(
        "string(id) AS id", "IF(id < 20000, NULL, 'x') AS name"
    )
    sample = sample_current(raw_df, 30_000)
    (result,) = Checker(warehouse, "gift", [NAMED]).try_on_sample(
        sample, current(raw_df), warehouse.new_run()
    )
    assert sample.is_partial and result.rows_checked == 30_000
    assert abs(result.failed_count / result.rows_checked - 0.2) < 0.01


def test_profile_summary_is_stored(spark, warehouse):
    df = spark.range(4).selectExpr(
        "id", "string(NULL) AS unused", "IF(id = 0, 'x', ' ') AS sparse"
    )
    audits.record_field_profile(warehouse, {"gift": df}, warehouse.new_run(day(1)))
    assert rows_of(warehouse.table("audits/profile_runs").read()) == [
        (1, 3, 1, 1, 1, day(1))
    ]


def test_auxiliary_table_row_counts_match_reports(spark, warehouse):
    input_dir = data_dir("sf0.01")

    def count_rows(table_name: str) -> int:
        return warehouse.table(table_name).read().count()

    approved_df = spark.read.parquet(f"{input_dir}/campaign_correction.parquet").filter(
        "trim(status) ILIKE 'approved'"
    )
    cleaning.correction_queue(spark, input_dir, warehouse)
    assert count_rows("push_ready/campaign") == approved_df.count() > 0

    open_alerts_df = cleaning.alert_summary(spark, input_dir, warehouse).filter(
        "alert_status = 'Open'"
    )
    assert (
        count_rows("action_list/campaign") == sum(rows_of(open_alerts_df, "alerts")) > 0
    )

    parity_df = rule_packs.run_parity(spark, input_dir, warehouse)
    assert (
        count_rows("audits/parity")
        == sum(rows_of(parity_df, "only_baseline + only_candidate"))
        > 0
    )

    glossary_df = profiles.apply_field_mappings(spark, input_dir, warehouse)
    assert (
        warehouse.document("glossary").load()["updated"]
        == glossary_df.filter("updated").count()
        > 0
    )
