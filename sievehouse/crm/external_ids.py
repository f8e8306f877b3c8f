"""Backfill missing contact external IDs from email and office code without creating duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sievehouse.functions.sql import to_columns, first_match, literal, named
from sievehouse.functions.text import blank, trimmed
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import written
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, Run

EXTERNAL_ID = "external_id__c"
NO_SOURCE = "NO_SOURCE"
TAKEN = "TAKEN"
CONTESTED = "CONTESTED"
FILLED = "FILLED"


def propose_external_ids(contacts: DataFrame) -> DataFrame:
    """Return a ``proposed_id`` and its ``outcome`` for each contact without an external ID.

    An ID is TAKEN if a contact already has it (``holder_id`` is the smallest such contact key), and
    CONTESTED if it is proposed more than once. Matching ignores case and leading or trailing spaces.
    """
    proposed_id = (
        f"concat({trimmed('email')}, '_', {trimmed('regional_office_code__c')})"
    )
    match_key = f"upper(coalesce({trimmed(EXTERNAL_ID)}, {proposed_id}))"
    ids = written(
        contacts.select(
            KEY,
            *named(lacks=blank(EXTERNAL_ID), proposed_id=proposed_id, value=match_key),
        )
    ).rows
    usage_aggs = named(
        holder_id=f"min(IF(lacks, NULL, {KEY}))", claims="count_if(lacks)"
    )
    outcomes = {
        NO_SOURCE: "proposed_id IS NULL",
        TAKEN: "holder_id IS NOT NULL",
        CONTESTED: "claims > 1",
    }
    candidates = join_lookup(
        ids.filter("lacks"), ids.groupBy("value").agg(*usage_aggs), ["value"]
    )
    return candidates.select(
        KEY, "proposed_id", *named(outcome=first_match(outcomes, FILLED)), "holder_id"
    )


class ExternalIdFiller:
    """Maintains the backfilled ``contacts`` table, the ``changes`` audit log and the ``review`` queue."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.contacts = warehouse.table("external_ids/contacts")
        self.changes = warehouse.table("external_ids/changes")
        self.review = warehouse.table("external_ids/review")

    def run(
        self, staged_contacts: DataFrame, run: Run, *, dry_run: bool = True
    ) -> DataFrame:
        """Return the proposed IDs for staged contacts, and apply them unless ``dry_run`` is set."""
        proposals = written(propose_external_ids(staged_contacts)).rows
        if dry_run:
            return proposals
        updates = proposals.filter(f"outcome = {literal(FILLED)}").select(
            KEY, *named(new_value="proposed_id")
        )
        audit_cols = named(
            old_value=EXTERNAL_ID,
            run_id=f"CAST({run.id} AS BIGINT)",
            changed_at=literal(run.at),
        )
        self.changes.append(
            staged_contacts.select(KEY, *audit_cols).join(updates, KEY),
            run,
            delivery="filled ids",
        )
        backfill = to_columns(**{EXTERNAL_ID: f"coalesce(new_value, {EXTERNAL_ID})"})
        self.contacts.replace(
            staged_contacts.join(updates, KEY, "left")
            .withColumns(backfill)
            .drop("new_value"),
            run,
        )
        self.review.replace(
            proposals.filter(f"outcome IN ({literal(TAKEN)}, {literal(CONTESTED)})"),
            run,
        )
        return proposals
