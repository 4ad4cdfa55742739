"""Test credential detection and linking of related findings. All keys, passwords and addresses here are fake."""

import random
import re

import pytest

from cambist.llm.secret_scan import (
    STRONG_KINDS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.rows import collect_sorted_rows

KEY_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "madeUp0Qw1Er2Ty3Ui4Op5As6Df7Gh8Jk9LzXcVb"
DATABASE_URL = "postgres://db.invalid/shop"


def scan_finding_kinds(text, **options):
    return [finding.kind for finding in scan_text(text, **options)]


def test_strong_findings_match_reference_regexes_with_length_filter():
    rng = random.Random(0)
    fragments = [
        *"Token api_key paſſword secret = 🙂 AKIA ABCDEFGH 0123456789ab".split(),
        ": ",
        '"',
        " ",
        "\n",
    ]
    rules = [
        (
            r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        (r"AKIA[A-Z0-9]+", 0, 20),
        (r"[0-9a-f]+", 0, 24),
    ]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=25))
        expected = sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        )
        assert [
            (f.start, STRONG_KINDS.index(f.kind), f.end)
            for f in scan_text(text)
            if f.kind in STRONG_KINDS
        ] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (RANDOM_KEY, []),
        (f"user=alice {DATABASE_URL}", []),
        (f"pwd=hunter {RANDOM_KEY}", []),
        (f"{KEY_ID}\n{RANDOM_KEY}", ["access", "random_key"]),
        (f"{KEY_ID} averyveryverylongbutordinaryword", ["access"]),
        (f"{KEY_ID}\n\n{RANDOM_KEY}", ["access"]),
        (f"{KEY_ID}\r\n[other profile]\r\n{RANDOM_KEY}", ["access"]),
        (f"{KEY_ID}{' ' * 200}{RANDOM_KEY}", ["access", "random_key"]),
        (f"{RANDOM_KEY}{' ' * 201}{KEY_ID}", ["access"]),
        ("Server=db.invalid;Uid=alice;Pwd=abcd;", ["host", "account", "passphrase"]),
        (f"{DATABASE_URL} token=madeup", ["service_url", "assign"]),
        ("mysql://alice:abc@db.invalid", ["service_url", "url_password"]),
    ],
)
def test_weak_findings_require_complementary_match_in_scope(text, expected):
    assert scan_finding_kinds(text) == expected


def test_interval_join_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        text = " ".join(
            rng.choices(["user=alice", "pwd=abcd", "filler words", "\n\n"], k=20)
        )
        candidates = [
            (match[1], *match.span(2))
            for match in re.finditer(r"(user|pwd)=(\w+)", text)
        ]
        expected = [
            (start, end)
            for name, start, end in candidates
            if any(
                name != other_name
                and len(gap := text[min(end, other_end) : max(start, other_start)])
                <= 20
                and "\n" not in gap
                for other_name, other_start, other_end in candidates
            )
        ]
        assert [
            (finding.start, finding.end) for finding in scan_text(text, max_gap=20)
        ] == expected


def test_dense_matches_do_not_cause_pair_explosion():
    assert len(scan_finding_kinds("user=alice pwd=abcd " * 20_000)) == 40_000


def test_preserves_edge_case_rows_and_fully_scans_long_text(spark):
    text_with_secret = "🙂 " * 400_000 + f'token = "{"0a" * 20}" end'
    df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, text_with_secret, text_with_secret],
            [None] * len(EDGE_CASE_TEXTS) + [1, 1],
        ),
        "findings",
    )
    actual = [
        [(f.kind, f.start, f.end) for f in row.findings]
        for row in find_secrets(df).collect()
    ]
    assert (
        actual
        == [[]] * len(EDGE_CASE_TEXTS)
        + [[("assign", 800_000, 800_049), ("hex", 800_009, 800_049)]] * 2
    )
    redacted = redact_secrets(df)
    assert [row.text for row in redacted.collect()] == EDGE_CASE_TEXTS + [
        text_with_secret[:800_000] + '[REDACTED]" end'
    ] * 2
    assert set(collect_sorted_rows(redacted, "findings")) == {("extra",)}
    assert find_secrets(df.limit(0)).collect() == []
