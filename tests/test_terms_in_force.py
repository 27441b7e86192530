"""Hand-computed tests for auditing limit changes against the terms as of each change date."""

from datetime import date, datetime
from decimal import Decimal as D

from limitwatch.operators.terms_in_force import audit_terms_in_force
from tests.support import assert_same_rows, table

BASE = [
    (1, D(1000), D(500), date(2024, 1, 10)),
    (1, D(1000), D(900), date(2024, 1, 25)),
    (2, D(1000), None, None),
    (3, D(1000), D(500), date(2024, 1, 10)),
]
UPDATES = [
    (7, 1, "upsert", D(1000), D(600), datetime(2024, 1, 20, 23, 59, 59)),
    (6, 1, "upsert", D(1000), D(700), datetime(2024, 1, 20, 23, 59, 59)),
    (8, 1, "UPSERT", D(1000), D(800), datetime(2024, 1, 21)),
    (5, 1, "delete", D(1000), D(600), datetime(2024, 1, 30)),
]
DECISIONS = [
    (1, "AP", date(2024, 6, 1)),
    (2, "AP", None),
    (3, "ap", None),
    (4, "AP", None),
]
AUDITED_CHANGES = [
    (1, date(2024, 1, 9), D(1500), None, None, None, "no_offer"),
    (1, date(2024, 1, 10), D(1500), None, D(1500), D(0), "right"),
    (1, date(2024, 1, 10), D(1500), None, D(1500), D(0), "right"),
    (1, date(2024, 1, 20), D(1500), 7, D(1600), D(100), "wrong"),
    (1, date(2024, 1, 26), D(1900), 7, D(1600), D(-300), "wrong"),
    (1, date(2024, 1, 30), D(1600), 5, None, None, "withdrawn"),
    (2, date(2024, 1, 1), D(1500), None, None, None, "unknown"),
    (4, date(2024, 1, 1), D(1500), None, None, None, "no_offer"),
]
EXCLUDED_CHANGES = [
    (1, None, date(2024, 1, 10)),
    (1, D(1500), None),
    (3, D(1), date(2024, 1, 10)),
]


def test_all_verdicts_with_duplicate_offers_updates_and_decisions(spark):
    changes = [
        (account, limit, day) for account, day, limit, *_ in AUDITED_CHANGES
    ] + EXCLUDED_CHANGES
    audit_df = audit_terms_in_force(
        table(spark, "base", BASE * 2),
        table(spark, "base_update", UPDATES * 2),
        table(spark, "decision", DECISIONS * 2),
        table(spark, "change_record", changes),
    )
    assert_same_rows(audit_df, AUDITED_CHANGES)
