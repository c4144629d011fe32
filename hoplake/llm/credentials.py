"""Detects secrets, including multi-part credentials whose parts are harmless on their own.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong (high-confidence)
candidates are always reported. A username, a short password or an address is weak, and is
reported only if an interval join finds a complementary part nearby in the same scope.
Scopes never span documents, so the join runs locally on each text and needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hoplake.llm.batches import as_strings
from hoplake.llm.columns import with_struct_fields


class Detector(NamedTuple):
    """Regex rule for one kind of part. The span is the last capture group, or the whole match."""

    kind: str
    role: str
    is_strong: bool
    pattern: str
    shortest: int = 1
    must_match: str = ""


class Part(NamedTuple):
    start: int
    detector: int
    end: int
    scope: int
    match_start: int


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&\[\]]+)"""

DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        shortest=6,
    ),
    Detector("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", "secret", True, r"[0-9a-f]{24,}"),
    Detector(
        "password",
        "secret",
        False,
        r"(?:\b|_)(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:access|secret)_?key)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    Detector(
        "random",
        "secret",
        False,
        r"(?:^|[\s\"'=:,])([A-Za-z0-9+][A-Za-z0-9+/]{31,}={0,2})",
        must_match=r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector("url_password", "secret", False, r"://[^\s:/@]*:([^\s/@\[\]]+)@"),
    Detector("url_user", "identifier", False, r"://([^\s:/@\[\]]+):[^\s/@]+@"),
    Detector(
        "user",
        "identifier",
        False,
        rf"(?:\b|_)(?i:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    Detector("url", "endpoint", False, r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)"),
    Detector(
        "host",
        "endpoint",
        False,
        rf"(?:\b|_)(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://)([\w.-]*\w(?::\d+)?)",
    ),
    Detector("address", "endpoint", False, r"\b\d{1,3}(?:\.\d{1,3}){3}:\d+\b"),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_strong)

# Every finding requires a strong part or a secret. RE2 filters out most texts in one linear pass.
_PREFILTER_PATTERN = "|".join(
    d.pattern for d in DETECTORS if d.is_strong or d.role == "secret"
)
# A scope ends at a blank line or a section header such as ``[production]``.
_SCOPE_END_PATTERN = re.compile(r"\n[ \t]*(?:\[[\w .-]+\][ \t]*)?(?=\r?\n)")

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "partner_start": pa.int64(),
        "match_start": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"secrets": pa.list_(_FINDING_TYPE), "redacted": pa.string()}
)


def scan_secrets(
    docs: DataFrame, max_gap: int = 200, mask: str = "[REDACTED]", text: str = "text"
) -> DataFrame:
    """Scan each full text, adding its findings as ``secrets`` and the masked text as ``redacted``.

    A finding has a ``kind``, a ``role``, a ``start`` and an exclusive ``end`` in code points, and
    the ``partner_start`` of the nearest complementary part within ``max_gap`` characters in the
    same scope. Secrets complement identifiers and endpoints. Findings are sorted by start, then
    in ``DETECTORS`` order; overlapping ones share a mask. Null text has no findings and stays null.

    ``match_start`` is the offset of the full match, including any prefix before the value, such
    as ``token = "``. The prefix is not sensitive and is not masked.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        has_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        results = [{"secrets": []}] * len(texts)
        for row, content in zip(
            pc.indices_nonzero(has_candidate), as_strings(texts.filter(has_candidate))
        ):
            if findings := list(link_parts(find_parts(content), max_gap)):
                results[row.as_py()] = {
                    "secrets": findings,
                    "redacted": _mask_findings(content, findings, mask),
                }
        return pa.array(results, _SCAN_RESULT_TYPE)

    # The UDF returns only modified texts, so unchanged ones aren't serialized back from Python.
    scan_result = scan(text)
    filled_result = scan_result.withField(
        "redacted", F.coalesce(scan_result["redacted"], text)
    )
    return with_struct_fields(docs, filled_result, _SCAN_RESULT_TYPE.names)


def find_parts(text: str) -> list[Part]:
    """Return candidates sorted by position, skipping weak ones that duplicate a matched span."""
    scope_ends = [match.start() for match in _SCOPE_END_PATTERN.finditer(text)]
    parts, seen_spans = [], set()
    for detector_idx, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = span = match.span(match.lastindex or 0)
            if end - start < detector.shortest or (
                span in seen_spans and not detector.is_strong
            ):
                continue
            if re.match(detector.must_match, text[start:end]):
                seen_spans.add(span)
                scope = bisect_right(scope_ends, start)
                parts.append(Part(start, detector_idx, end, scope, match.start()))
    return sorted(parts)


def link_parts(parts: Sequence[Part], max_gap: int) -> Iterator[dict]:
    """Yield a finding for each candidate that is strong or has a partner. Input must be sorted."""
    secrets = [part for part in parts if DETECTORS[part.detector].role == "secret"]
    non_secrets = [part for part in parts if DETECTORS[part.detector].role != "secret"]
    partners = _interval_join(secrets, non_secrets, max_gap) | _interval_join(
        non_secrets, secrets, max_gap
    )
    for part in parts:
        detector = DETECTORS[part.detector]
        partner = partners.get(part)
        if partner or detector.is_strong:
            yield {
                "kind": detector.kind,
                "role": detector.role,
                "start": part.start,
                "end": part.end,
                "partner_start": partner and partner.start,
                "match_start": part.match_start,
            }


def _interval_join(
    left: Sequence[Part], right: Sequence[Part], max_gap: int
) -> dict[Part, Part]:
    """Match each left part to the nearest right part within ``max_gap`` in the same scope.

    Ties go to the earlier part. Only two can be nearest: the next to start, and the preceding one
    with the largest end offset. This avoids a cross join on a dump of thousands of credentials.
    """
    starts = [part.start for part in right]
    max_end_parts = list(
        accumulate(right, lambda *pair: max(pair, key=attrgetter("end")))
    )
    partners = {}
    for part in left:
        idx = bisect_left(starts, part.start)
        candidates = [
            (gap, other)
            for other in (*max_end_parts[max(idx - 1, 0) : idx], *right[idx : idx + 1])
            if other.scope == part.scope
            and (gap := max(0, other.start - part.end, part.start - other.end))
            <= max_gap
        ]
        if candidates:
            partners[part] = min(candidates)[1]
    return partners


def _mask_findings(text: str, findings: Sequence[dict], mask: str) -> str:
    segments, offset = [], 0
    for finding in findings:
        if finding["start"] >= offset:
            segments.append(text[offset : finding["start"]])
        offset = max(offset, finding["end"])
    return mask.join([*segments, text[offset:]])
