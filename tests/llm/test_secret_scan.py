"""Test that SecretLedger matches Python regex results and scans incrementally. All credentials are fake."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from galewire.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretLedger, redacted
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    table,
)

HEX = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    *(
        "token = '",
        "PASSWORD:",
        'api_key": "',
        "token=token:",
        "abcdef",
        "abc",
        HEX,
        HEX[:12],
        "AKIA",
        "MADEUP00" * 2,
    ),
    *(
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "﻿",
        "ſecret=",
        "://someone:madeup@",
        "ghp_" + "x" * 20,
    ),
    "eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + "." + "c" * 9,
    "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
]


def reference_findings(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    findings = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def reference_redact(text: str | None) -> str | None:
    redacted_offsets = {
        offset
        for _, start, end in reference_findings(text)
        for offset in range(start, end)
    }
    return text and re.sub(
        "\a+",
        "[REDACTED]",
        "".join(
            "\a" if offset in redacted_offsets else char
            for offset, char in enumerate(text)
        ),
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_findings_and_redaction_match_reference(spark, request, tmp_path, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 25)))
        for doc_id in range(300)
    ]
    rows += [
        *((doc_id, HEX) for doc_id in range(300, 450)),
        (450, "é passwd=madeup " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(
        with_conflicting_columns(table(spark, rows), "secrets")
    )
    assert_conflicting_columns_preserved(scanned_df)
    result_df = scanned_df.select("doc_id", "secrets", redacted())
    expected = [
        (doc_id, reference_findings(text), reference_redact(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [
            (doc_id, list(map(tuple, spans)), text)
            for doc_id, spans, text in result_df.collect()
        ],
        expected,
    )
    assert {span[0] for row in expected for span in row[1]} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert "Python" not in get_executed_plan(result_df)


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan_and_verify(history: list[tuple], rules) -> int:
        """Run a scan, verify its findings and return the total number of scans recorded in the ledger."""
        ledger = SecretLedger(spark, str(tmp_path), rules)
        scanned_df = ledger.scan(
            spark.createDataFrame(history, "file string, commit int, text string"),
            ["file", "commit"],
        )
        expected = [(*row, reference_findings(row[2], rules)) for row in history]
        assert_rows_equal(
            [(*row[:3], list(map(tuple, row.secrets))) for row in scanned_df.collect()],
            expected,
        )
        return ledger.table.read().filter("start IS NULL").count()

    history = [
        ("a.cfg", 1, "token=madeup"),
        ("a.cfg", 2, "removed again"),
        ("copy.cfg", 2, "token=madeup"),
    ]
    extended_history = [
        *history,
        ("moved.cfg", 3, "token=madeup"),
        ("a.cfg", 3, f"secret: {HEX}"),
    ]
    stricter_rules = (replace(BASE_RULES[0], min_length=10), *BASE_RULES[1:])
    runs = [
        (history, BASE_RULES),
        (history, BASE_RULES),
        (extended_history, BASE_RULES),
        (extended_history, stricter_rules),
    ]
    assert [scan_and_verify(*args) for args in runs] == [6, 6, 9, 12]


def test_empty_input(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(table(spark, [])).collect() == []
