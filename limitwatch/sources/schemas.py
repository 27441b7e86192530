"""Schemas for the campaign tables. All columns are nullable, and keys may have duplicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_MONEY = DecimalType(12, 2)
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns.

    `required` columns must be present; for the five audited tables they are all that the core
    audit needs. `optional` columns are needed only by the jobs that use them, and must have the
    declared type when they are present.
    """

    required: dict[str, DataType]
    optional: dict[str, DataType]
    date_column: str | None = None

    @property
    def columns(self) -> dict[str, DataType]:
        return self.required | self.optional

    def schema(self, *names: str) -> StructType:
        """Return the declared schema for the given columns, defaulting to all columns."""
        return StructType(
            [StructField(n, self.columns[n]) for n in names or self.columns]
        )


TABLES = {
    "base": TableSpec(
        required={"acct_num": _BIGINT, "credit_limit": _MONEY, "offer_amount": _MONEY},
        optional={
            "offer_date": _DATE,
            "segment": _TEXT,
            "open_date": _DATE,
            "balance": _MONEY,
            "risk_score": _INT,
        },
        date_column="offer_date",
    ),
    "call_record": TableSpec(
        required={"acct_num": _BIGINT, "call_date": _DATE},
        optional={"call_seconds": _INT, "call_note": _TEXT, "loaded_at": _TIME},
        date_column="call_date",
    ),
    "decision": TableSpec(
        required={
            "acct_decision_id": _BIGINT,
            "decision_status": _TEXT,
            "decision_date": _DATE,
        },
        optional={"loaded_at": _TIME},
        date_column="decision_date",
    ),
    "change_record": TableSpec(
        required={"account_number": _BIGINT, "credit_limit_after": _MONEY},
        optional={"change_date": _DATE, "loaded_at": _TIME},
        date_column="change_date",
    ),
    "letter": TableSpec(
        required={
            "account_number": _BIGINT,
            "letter_code": _TEXT,
            "language": _TEXT,
            "letter_trigger_date": _DATE,
        },
        optional={"loaded_at": _TIME},
        date_column="letter_trigger_date",
    ),
    "extract_line": TableSpec(
        required={
            "line_id": _BIGINT,
            "file_name": _TEXT,
            "feed": _TEXT,
            "line_no": _INT,
            "line_text": _TEXT,
        },
        optional={},
    ),
    "base_update": TableSpec(
        required={
            "update_id": _BIGINT,
            "acct_num": _BIGINT,
            "update_kind": _TEXT,
            "credit_limit": _MONEY,
            "offer_amount": _MONEY,
            "updated_at": _TIME,
        },
        optional={},
    ),
    "account_reissue": TableSpec(
        required={"old_account_number": _BIGINT, "new_account_number": _BIGINT},
        optional={"reissue_date": _DATE},
        date_column="reissue_date",
    ),
}

# Ordered by account lifecycle stage.
LOGS = ("call_record", "decision", "change_record", "letter")
AUDITED_TABLES = ("base", *LOGS)
