"""Registry of rule packs, cleaning specs and fixes for all CRM objects, and their nightly plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from sievehouse.crm import (
    allocations,
    campaigns,
    contacts,
    donations,
    funds,
    gifts,
    sponsorships,
)
from sievehouse.operators.rules import Rule
from sievehouse.plans.objects import GatePolicy, ObjectPlan
from sievehouse.specs import DEFAULT_SPEC, TableSpec

RULE_PACKS = {
    campaigns.OBJECT: campaigns.RULES,
    contacts.OBJECT: contacts.RULES,
    funds.OBJECT: funds.RULES,
    donations.OBJECT: donations.RULES,
    sponsorships.OBJECT: sponsorships.RULES,
    sponsorships.UNIT_OBJECT: sponsorships.UNIT_RULES,
    allocations.OBJECT: allocations.RULES,
    gifts.PAYMENT_OBJECT: gifts.PAYMENT_RULES,
}

CLEAN_SPECS = {
    spec.object_name: spec
    for spec in (
        campaigns.CLEAN,
        contacts.CLEAN,
        funds.CLEAN,
        donations.CLEAN,
        sponsorships.CLEAN,
        sponsorships.UNIT_CLEAN,
        allocations.CLEAN,
    )
}

FIXES = {contacts.OBJECT: contacts.FIXES, funds.OBJECT: funds.EXPONENT_FIXES}


def get_table_spec(object_name: str) -> TableSpec:
    """Return the spec for reading an object's history. Objects loaded from CSV exports need tie-breakers."""
    return gifts.STAGING_SPECS.get(object_name, DEFAULT_SPEC)


def build_object_plans(
    object_names: Iterable[str], rules: Mapping[str, Sequence[Rule]]
) -> list[ObjectPlan]:
    """Build the processing plan for each object.

    Campaigns are cleaned only when none has a critical violation, because finance aggregates them.
    Other objects always have a few invalid IDs and would never pass a table-level quality gate, so only
    their failing records are excluded. Their clean tables also pick up late-arriving rows and deletes.
    """

    def build_plan(name: str) -> ObjectPlan:
        table_gated = ObjectPlan(
            name, rules.get(name, ()), CLEAN_SPECS.get(name), spec=get_table_spec(name)
        )
        record_gated = replace(
            table_gated, gate=GatePolicy.RECORD, sync_deletes=True, by_arrival=True
        )
        return table_gated if name == campaigns.OBJECT else record_gated

    return [build_plan(name) for name in object_names]
