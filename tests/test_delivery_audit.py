"""Test that a corrupt file is quarantined until fixed. All lines are synthetic, some malformed."""

from limitwatch.plans.delivery_audit import (
    FILES,
    REPORT,
    open_delivery_table,
    run_audit_delivery,
)
from limitwatch.plans.extracts import QUARANTINE
from tests.support import assert_same_rows, stopped_at_commit, write_tables

LINEAGE_COLUMNS = (
    "base_line_id",
    "decision_line_id",
    "letter_line_id",
    "missing_letter_flag",
    "provisional",
)


def delivery(letter_trailer: str) -> dict[str, list[tuple]]:
    """Build the extract lines for four files, with `line_id = 10 * file_no + line_no`."""
    files = {
        "base": ["1,1000,500", "2,1000,500", ",1000,500", "3,much,500", "TRAILER,4"],
        "decision": ["1,AP,2024-01-05", "1,AP,2024-01-05", "TRAILER,2"],
        "letter": [
            "1,AE001,English,2024-01-06",
            "2,AE001",
            ",AE001,English,",
            letter_trailer,
        ],
        "call_record": ["2,2024-01-04"],
    }
    lines = [
        (10 * file_no + line_no, f"{feed}.csv", feed, line_no, text)
        for file_no, (feed, line_texts) in enumerate(files.items(), start=1)
        for line_no, text in enumerate(["header", *line_texts], start=1)
    ]
    return {"extract_line": lines}


def test_interrupted_audit_resumes_and_loads_corrected_file(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", delivery("TRAILER,40"))
    out_dir = tmp_path / "out"

    def read_output(name: str, *columns: str):
        return open_delivery_table(spark, out_dir, name).read().select(*columns)

    with stopped_at_commit("decision", 1):
        run_audit_delivery(spark, data_dir, out_dir)
    assert not open_delivery_table(spark, out_dir, REPORT).exists

    unmatched_offers = [(13, None, None, "1", False), (14, None, None, "1", False)]
    report = run_audit_delivery(spark, data_dir, out_dir).select(*LINEAGE_COLUMNS)
    assert_same_rows(
        report,
        [(12, 22, None, "1", True), (12, 23, None, "1", True), *unmatched_offers],
    )
    assert_same_rows(
        read_output(
            FILES,
            "file_name",
            "verdict",
            "loaded_lines",
            "rejected_lines",
            "held_back_lines",
        ),
        [
            ("base.csv", "ok", 3, 1, 0),
            ("decision.csv", "ok", 2, 0, 0),
            ("letter.csv", "count_differs", 0, 0, 3),
            ("call_record.csv", "bad_trailer", 0, 0, 1),
        ],
    )
    reasons = {15: "bad_value", 41: "bad_trailer", 42: "bad_trailer"}
    reasons |= dict.fromkeys(range(31, 36), "count_differs")
    text_by_id = {line[0]: line[-1] for line in delivery("TRAILER,40")["extract_line"]}
    expected_quarantine = [
        (line_id, text_by_id[line_id], reason) for line_id, reason in reasons.items()
    ]
    assert_same_rows(
        read_output(QUARANTINE, "line_id", "line_text", "reason"), expected_quarantine
    )
    assert (
        run_audit_delivery(spark, data_dir, out_dir).inputFiles() == report.inputFiles()
    )

    write_tables(tmp_path / "data", delivery("TRAILER,3"))
    report = run_audit_delivery(spark, data_dir, out_dir).select(*LINEAGE_COLUMNS)
    assert_same_rows(
        report, [(12, 22, 32, "0", False), (12, 23, 32, "0", False), *unmatched_offers]
    )
    assert_same_rows(read_output(QUARANTINE, "line_id"), [(15,), (33,), (41,), (42,)])
