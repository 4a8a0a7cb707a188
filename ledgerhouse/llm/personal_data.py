"""PII detection and redaction for plain or obfuscated e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after the transducers of `deobfuscation` have normalised it.
Matches in the normalised text are mapped back to source offsets. No rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerhouse.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from ledgerhouse.llm.deobfuscation import TRANSDUCERS, RewrittenText


class Span(NamedTuple):
    """A code point range in the source text, `end` exclusive. A `disguised` span matched only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


# Pattern and validator for each PII kind. The first two patterns are anchored to the start of a run of their leading
# characters, or the end of the previous match. This gives the same matches but avoids quadratic time on long runs.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_KINDS = tuple(_DETECTORS)

_PII_PREFILTER_PATTERN = "[0-9@]"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `pii_spans`: every `Span` in the whole text, sorted by start and then by kind in `PII_KINDS` order.

    Plain spans are the leftmost non-overlapping matches of each kind; an invalid match is dropped without
    trying a shorter one. Spans of different kinds, and obfuscated spans, may overlap. Null and empty texts have none.
    All rows are preserved, including duplicates, and an existing `pii_spans` column is overwritten.
    """
    return_type = "struct<pii_spans: array<struct<kind: string, start: int, end: int, disguised: boolean>>>"
    return with_struct_fields(
        docs,
        make_batch_udf(docs.sparkSession, _find_spans_batch, return_type)(
            text_or_empty(text)
        ),
    )


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans are merged.

    Redaction repeats as long as it exposes new matches, as when a space-separated card number follows an IP address.
    Texts without PII, null texts and all other columns are unchanged. All rows are preserved.
    """
    redact_udf = make_batch_udf(docs.sparkSession, redact, "string")
    return docs.withColumn(
        text, redact_udf(when(col(text).isNotNull(), text_or_empty(text)))
    )


def find_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans of each text."""
    spans = [[] for _ in range(len(texts))]
    for row in _find_matching_rows(texts, _PII_PREFILTER_PATTERN):
        spans[row] = _detect_spans(texts[row].as_py())
    for row, normalised in _deobfuscate_texts(texts).items():
        # Phone numbers have no check digit, so don't extend a complete one with a trailing word such as "one".
        plain_spans = set(spans[row])
        phone_starts = {span[:2] for span in spans[row] if span.kind == "phone"}
        for kind, start, end, _ in _detect_spans(normalised.text):
            span = Span(kind, *normalised.source_span(start, end), False)
            if span not in plain_spans and span[:2] not in phone_starts:
                spans[row].append(span._replace(disguised=True))
    return [
        sorted(
            row_spans,
            key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
        )
        for row_spans in spans
    ]


def redact(texts: pa.Array) -> pa.Array:
    """Replace the PII spans in each text with placeholders."""
    redacted, rows, pending = {}, range(len(texts)), texts
    while len(pending):
        detections = [
            (row, text, spans)
            for row, text, spans in zip(rows, pending, find_spans(pending))
            if spans
        ]
        changed = {
            row: _redact_spans(text.as_py(), spans) for row, text, spans in detections
        }
        redacted |= changed
        rows, pending = list(changed), pa.array(changed.values(), pa.string())
    is_changed = pa.array([row in redacted for row in range(len(texts))], pa.bool_())
    return pc.replace_with_mask(
        texts.cast(pa.string()), is_changed, pa.array(redacted.values(), pa.string())
    )


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(find_spans(texts), pa.list_(_SPAN_TYPE))], ["pii_spans"]
    )


def _find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _detect_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span(), False)
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _deobfuscate_texts(texts: pa.Array) -> dict[int, RewrittenText]:
    """Return the texts changed by any transducer, by row index. Once changed, a text bypasses the hint prefilters."""
    changed = {}
    for transducer in TRANSDUCERS:
        for row in {*_find_matching_rows(texts, transducer.hint), *changed}:
            original = texts[row].as_py()
            rewritten = changed.get(row) or RewrittenText(original)
            rewritten.apply(transducer)
            if rewritten.text != original:
                changed[row] = rewritten
    return changed


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
