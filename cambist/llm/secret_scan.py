"""Detect and redact credentials, including multipart credentials that are only recognizable in combination.

*Strong* findings are always reported: a value assigned to a name such as ``password``, an access key
id, or a long hexadecimal string. *Weak* candidates, such as a username, a high-entropy string or a
database URL, are harmless in isolation. Every candidate has a role (identifier, secret or endpoint),
and a weak one is reported only if an interval join finds a nearby candidate with a complementary role
in the same *scope*: the same paragraph, configuration section or code block.

All parts of a credential are in the same document, so the join runs locally per document and
requires no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cambist.llm.batches import make_batched_udf, sanitize_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    ENDPOINT: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
}
MAX_GAP = 200

_MIN_ENTROPY_BITS = 3.5


class Detector(NamedTuple):
    """A regex detector that reports the ``group`` span of each leftmost, non-overlapping match passing ``accepts``."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool


class Finding(NamedTuple):
    """A span in code points, end exclusive. ``linked`` is true if a finding with a complementary role is nearby."""

    kind: str
    role: str
    start: int
    end: int
    linked: bool = False


def _looks_random(match: re.Match) -> bool:
    """Check for digits, mixed case and high entropy to distinguish generated keys from long words or paths."""
    value = match[0]
    if not all(
        re.search(char_class, value) for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS


_NAME_START_PATTERN = r"(?i)(?<![a-z])"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector("key_id", IDENTIFIER, r"A(?:SIA|IDA|ROA)[A-Z0-9]{16}\b|AC[0-9a-f]{32}\b"),
    Detector(
        "account",
        IDENTIFIER,
        rf"{_NAME_START_PATTERN}(?:user(?:_?name|_?id)?|login|uid|(?:client|app|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
        group=1,
    ),
    Detector(
        "service_url",
        ENDPOINT,
        r"\b(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?|s3)://"
        r"""|https?://(?:api|auth|login|oauth|sts|vault|s3)[.-])[^\s"'<>]+""",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"""{_NAME_START_PATTERN}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([^\s"'<>;,]{{4,}})""",
        group=1,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""{_NAME_START_PATTERN}(?:pwd|pass(?:phrase|word)?|pin){_ASSIGNMENT_PATTERN}([^\s"';,]{{4,}})""",
        group=1,
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", group=1),
    Detector(
        "random_key",
        SECRET,
        r"(?<![\w+/.:-])[\w+/-]{20,}+={0,2}",
        accepts=_looks_random,
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)

_KIND_ORDER = {
    detector.kind: i for i, detector in enumerate(STRONG_DETECTORS + WEAK_DETECTORS)
}
# A scope ends at a blank line, a section header, a horizontal rule or a code fence.
_SCOPE_END_RE = re.compile(r"\n[ \t]*+(?:\[[\w .-]+\]|-{3,}|`{3}\w*)?[ \t\r]*+(?=\n)")

_FINDINGS_TYPE = (
    "array<struct<kind: string, role: string, start: long, end: long, linked: boolean>>"
)
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "role": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
        }
    )
)


def find_secrets(
    documents: DataFrame, text: str = "text", max_gap: int = MAX_GAP
) -> DataFrame:
    """Add or replace the ``findings`` column with an array of ``Finding`` sorted by start, then kind.

    Findings are linked across at most ``max_gap`` characters. Null and empty texts have no findings;
    long texts are not truncated. Findings of different kinds may overlap. Rows are scanned
    independently, so duplicates are preserved and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(doc, max_gap) for doc in texts.to_pylist()], _ARROW_FINDINGS_TYPE
        )

    return documents.withColumn(
        "findings", make_batched_udf(scan_batch, _FINDINGS_TYPE)(sanitize_text(text))
    )


def redact_secrets(
    documents: DataFrame,
    text: str = "text",
    max_gap: int = MAX_GAP,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Redact the spans that ``find_secrets`` detects in ``text``, merging overlaps. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact(doc, scan_text(doc, max_gap), placeholder)
                for doc in texts.to_pylist()
            ],
            pa.string(),
        )

    redacted = make_batched_udf(redact_batch, "string")(sanitize_text(text))
    return documents.withColumn(text, when(col(text).isNotNull(), redacted))


def scan_text(text: str, max_gap: int = MAX_GAP) -> list[Finding]:
    """Return all strong findings and any linked weak findings in a text."""
    parts = _detect(
        text,
        [
            *STRONG_DETECTORS,
            *(detector for detector in WEAK_DETECTORS if detector.role == SECRET),
        ],
    )
    # Every link involves a secret, so skip the remaining weak detectors if none was found.
    if any(part.role == SECRET for part in parts):
        parts += _detect(
            text, [detector for detector in WEAK_DETECTORS if detector.role != SECRET]
        )
        linked_mask = _mark_linked_parts(
            parts, [match.start() for match in _SCOPE_END_RE.finditer(text)], max_gap
        )
        parts = [
            part._replace(linked=linked)
            for part, linked in zip(parts, linked_mask)
            if linked or part.kind in STRONG_KINDS
        ]
    return sorted(parts, key=lambda part: (part.start, _KIND_ORDER[part.kind]))


def _detect(text: str, detectors: list[Detector]) -> list[Finding]:
    has_assignment = ":" in text or "=" in text
    return [
        Finding(detector.kind, detector.role, *match.span(detector.group))
        for detector in detectors
        if has_assignment or _ASSIGNMENT_PATTERN not in detector.pattern
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match)
    ]


def _mark_linked_parts(
    parts: list[Finding], scope_ends: list[int], max_gap: int
) -> list[bool]:
    """Flag parts within ``max_gap`` of a complementary part, using an interval semi-join to avoid building pairs."""
    spans = np.array([(part.start, part.end) for part in parts])
    roles = np.array([part.role for part in parts])
    # Shift the scopes more than max_gap apart so a single join handles them all without cross-scope matches.
    starts, ends = spans.T + np.searchsorted(scope_ends, spans[:, 0]) * (max_gap + 1)
    linked_mask = np.zeros(len(parts), bool)
    for role, complementary_roles in COMPLEMENTARY_ROLES.items():
        role_mask = roles == role
        candidate_indices = np.flatnonzero(np.isin(roles, complementary_roles))
        candidate_indices = candidate_indices[np.argsort(starts[candidate_indices])]
        running_max_end = np.concatenate(
            [[-np.inf], np.maximum.accumulate(ends[candidate_indices])]
        )
        upper_bounds = np.searchsorted(
            starts[candidate_indices], ends[role_mask] + max_gap, "right"
        )
        linked_mask[role_mask] = (
            running_max_end[upper_bounds] >= starts[role_mask] - max_gap
        )
    return linked_mask.tolist()


def _redact(text: str, findings: list[Finding], placeholder: str) -> str:
    segments, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            segments += [text[cursor : finding.start], placeholder]
        cursor = max(cursor, finding.end)
    return "".join([*segments, text[cursor:]])
