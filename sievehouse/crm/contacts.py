"""Rules, fixes and cleaning spec for contacts (donors and sponsored children)."""

from __future__ import annotations

from functools import partial

from sievehouse.crm.cleaning import build_alert_rule, get_review_reasons
from sievehouse.functions.sql import first_match
from sievehouse.functions.text import (
    as_boolean,
    equals_any_ignore_case,
    lower_trimmed,
    present,
    trimmed,
    upper_trimmed,
)
from sievehouse.operators import checks
from sievehouse.operators.cleaning import CleanSpec
from sievehouse.operators.fixes import Fix
from sievehouse.operators.rules import CRITICAL, HIGH, LOW, MEDIUM, Rule

OBJECT = "contact"

_rule = partial(Rule, OBJECT)
_no_comma = partial(checks.pattern, not_like=("%,%",))

RULES = (
    _rule("CON-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _rule("CON-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _rule("CON-003", HIGH, checks.not_blank("lastname"), "Surname is missing"),
    _rule(
        "CON-004",
        HIGH,
        checks.required(
            "mailingstreet", "mailingcity", "mailingpostalcode", "mailingcountry"
        ),
        "Address is incomplete",
    ),
    _rule("CON-005", HIGH, checks.not_blank("email"), "Email is missing"),
    _rule(
        "CON-006",
        MEDIUM,
        checks.pattern("email", like=("%_@_%.__%",), not_like=("% %",)),
        "Email is malformed",
    ),
    _rule(
        "CON-007",
        MEDIUM,
        checks.allowed_values("gift_aid_status__c", ("yes", "no"), blank_fails=False),
        "Gift aid status is neither yes nor no",
    ),
    _rule(
        "CON-008", MEDIUM, checks.not_blank("external_id__c"), "External id is missing"
    ),
    _rule(
        "CON-009",
        HIGH,
        checks.valid_boolean("isdeleted"),
        "Deletion flag is unreadable",
    ),
    _rule("CON-VR-001", LOW, _no_comma("mobilephone"), "Mobile number has a comma"),
    _rule("CON-VR-002", LOW, _no_comma("mailingcity"), "City has a comma"),
    _rule("CON-VR-003", LOW, _no_comma("guardian_id__c"), "Guardian id has a comma"),
    _rule(
        "CON-VR-004",
        MEDIUM,
        checks.required(
            "orphan_guardian_first_name__c",
            "oprhan_guardian_last_name__c",  # The typo matches the CRM field name
            "orphan_guardian_relationship__c",
            "orphan_mother_not_guardian_reason__c",
            when=equals_any_ignore_case("orphan_mother_is_guardian__c", "no"),
        ),
        "Guardian's details are incomplete",
    ),
    _rule(
        "CON-VR-005",
        MEDIUM,
        checks.required(
            "orphan_mothers_cause_of_death__c",
            "orphan_mothers_date_of_death__c",
            "orphan_mother_death_verification_method__c",
            when=equals_any_ignore_case("orphan_is_mother_alive__c", "no"),
        ),
        "Details of the mother's death are incomplete",
    ),
)

# Commas in these fields break the CSV files sent to partners.
_MOBILE_FIX = Fix("CON-VR-001", "mobilephone", "replace(mobilephone, ',', ';')")
_CITY_FIX = Fix("CON-VR-002", "mailingcity", "replace(mailingcity, ',', ';')")
FIXES = (_MOBILE_FIX, _CITY_FIX)

CLEAN = CleanSpec(
    OBJECT,
    fields={
        "email_clean": lower_trimmed("email"),
        "mobile_clean": trimmed(_MOBILE_FIX.value),
        "city_clean": trimmed(_CITY_FIX.value),
        "postcode_clean": upper_trimmed("mailingpostalcode"),
        "external_id_clean": upper_trimmed("external_id__c"),
        "has_gift_aid": as_boolean("gift_aid_status__c"),
        "is_donor": as_boolean("is_donor__c"),
    },
    reviews=get_review_reasons(
        [r for r in RULES if r.check_name not in {f.check_name for f in FIXES}]
    ),
    alerts=(
        build_alert_rule(RULES, "CON-006", "email"),
        *(
            build_alert_rule(RULES, fix.check_name, fix.column, auto_fixed=True)
            for fix in FIXES
        ),
    ),
    inputs="""
        lastname email mobilephone mailingstreet mailingcity mailingpostalcode mailingcountry external_id__c
        gift_aid_status__c is_donor__c guardian_id__c orphan_mother_is_guardian__c orphan_guardian_first_name__c
        oprhan_guardian_last_name__c orphan_guardian_relationship__c orphan_mother_not_guardian_reason__c
        orphan_is_mother_alive__c orphan_mothers_cause_of_death__c orphan_mothers_date_of_death__c
        orphan_mother_death_verification_method__c
    """.split(),
)

# The CRM matches duplicate donors on email and office, falling back to last name and office.
DONOR_MATCH_KEYS = {
    "match_basis": first_match(
        {"EMAIL": present("email"), "LASTNAME": present("lastname")}
    ),
    "match_value": f"coalesce({lower_trimmed('email')}, {lower_trimmed('lastname')})",
    "office": f"coalesce({lower_trimmed('regional_office_code__c')}, '')",
}

# Two contacts are linked if they match on either of these keys.
DONOR_LINK_KEYS = (lower_trimmed("email"), lower_trimmed("external_id__c"))
