"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerhouse.llm.deobfuscation import TRANSDUCERS, RewrittenText
from ledgerhouse.llm.personal_data import (
    _deobfuscate_texts,
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_added_columns,
    make_documents,
    make_edge_case_documents,
    strings,
    property_test_settings,
)

OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)example(.)org"),
    ("email", "jane dot doe at example dot com"),
    ("email", "jane.doe at example.com"),
    ("email", "jane @ example.com"),
    ("email", "jane@example dot com"),
    ("email", "ana arroba example punto es"),
    ("email", "jаne＠ex​ample。com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "４１１１ １１１１‑１１１１ ١١١١"),
    ("card", "4lll 1I11 1111 111l"),
    ("phone", "plus one two oh two five five five zero one four three"),
    ("phone", "+49 drei null fünf fünf fünf null eins vier drei"),
]
FRAGMENTS = [
    *"aé@. -+(0\n",
    "b.c",
    "x@y.z",
    "25",
    "256",
    "1.2.",
    "4111",
    "1111",
    "4111 1111 1111 1111",
    "+1 202 555",
]


def plain_spans_by_definition(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_card(value: str) -> bool:
        doubled = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(doubled)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@property_test_settings
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)))
def test_plain_spans_match_reference_implementation(texts):
    actual = [
        [span[:3] for span in spans if not span.disguised]
        for spans in find_spans(strings(texts))
    ]
    assert actual == list(map(plain_spans_by_definition, texts))


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_pii_is_detected_at_source_offsets(kind, disguise):
    prefix = "🙂 ﬁrst​ [dot] of all, try: "
    text = f"{prefix}{disguise}, and then​ stop"
    assert find_spans(strings([text])) == [
        [(kind, len(prefix), len(prefix) + len(disguise), True)]
    ]
    placeholder = f"[{kind.upper()}]"
    assert redact(strings([text, disguise])).to_pylist() == [
        text.replace(disguise, placeholder),
        placeholder,
    ]


@pytest.mark.parametrize(
    "text",
    [
        "sold at example.com since 2019",
        "we met at the dot and went home at one or two",
        "and at this point it was over",
        "look at that. Then at it",
        "chapters one two three four",
        "version 1.2.3 of 300.1.2.3",
        "4111 1111 1111 1112",
        "Привет, как дела? Καλημέρα.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(strings([text])) == [[]]


@property_test_settings
@given(
    st.lists(
        st.sampled_from(re.split("( )", " ".join(text for _, text in OBFUSCATED_PII))),
        max_size=25,
    ).map("".join)
)
def test_deobfuscation_prefilter_has_no_false_negatives(text):
    rewritten = RewrittenText(text)
    for transducer in TRANSDUCERS:
        rewritten.apply(transducer)
    assert (
        _deobfuscate_texts(strings([text])).get(0, RewrittenText(text)).text
        == rewritten.text
    )


def test_redaction_handles_overlapping_and_newly_exposed_spans():
    texts = [
        "at 192.0.2.17 4111 1111 1111 1111!",
        None,
        "to me@192.0.2.17 now",
        "clean",
    ]
    assert redact(strings(texts)).to_pylist() == [
        "at [IP] [CARD]!",
        None,
        "to [EMAIL] now",
        "clean",
    ]


def test_adjacent_numbers_are_detected_separately():
    texts = [
        "+1 (202) 555-0143 4111111111111111 1234567812345678",
        "+12025550143. 192.0.2.17",
        "+1 202 555 0143 one",
    ]
    expected = ["[PHONE] [CARD] 1234567812345678", "[PHONE]. [IP]", "[PHONE] one"]
    assert redact(strings(texts)).to_pylist() == expected


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "l", "one ", "a dot ", "a at "])
def test_repetitive_input_does_not_take_quadratic_time(unit):
    start_time = time.process_time()
    find_spans(strings([f"１ {unit * 30_000} @"]))
    assert time.process_time() - start_time < 5


def test_detection_and_redaction_handle_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, [(20, "write to jane@example.com")])
    actual = collect_added_columns(find_personal_data(docs_df), "pii_spans")
    assert [spans for (spans,) in actual.values() if spans != []] == [
        [("email", 9, 25, False)]
    ]
    assert set(collect_added_columns(redact_personal_data(docs_df))) == {
        text for _, text in EDGE_CASE_ROWS
    } | {"write to [EMAIL]"}
    assert (
        redact_personal_data(find_personal_data(make_documents(spark, []))).collect()
        == []
    )
