"""Personal data (PII) detection tests. All addresses, numbers and handles are synthetic."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from casetide.llm import queries
from casetide.llm.personal_data import CANDIDATE_RECOGNIZER, find_personal_data
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    prose,
    random_sentence,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def discovered(spark, texts, **options):
    rows = find_personal_data(frame(spark, list(enumerate(texts))), **options).collect()
    return Counter(
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.spans
        if not s.by_form
    )


def test_well_formed_spans_match_reference_patterns(spark, rng):
    fragments = [*"aZ_@@...--  ++()%0125é😀\n", "255", "256", "000000000007"]
    fragments += ["1.2.3.4", "a@b.co", "4111 1111 1111 1111", "+1 (202) 555-0147"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(4000)
    ] + ["a@b.c_d@e.f", "999.1.2.3.4"]
    for row in find_personal_data(frame(spark, list(enumerate(texts)))).collect():
        expected = reference_spans(texts[row.doc_id])
        assert [span[:3] for span in row.spans if span.by_form] == expected, texts[
            row.doc_id
        ]
        discovered_spans = [span for span in row.spans if not span.by_form]
        assert not any(
            span.start < end and start < span.end
            for span in discovered_spans
            for _, start, end in expected
        )


def test_high_confidence_contexts_discover_unseen_identifiers(spark, rng, either_join):
    texts = [
        f"{prose(rng, 9)} Please call +1 202 555 01{n:02d} {prose(rng, 9)}"
        for n in range(20)
    ]
    texts += [
        f"{prose(rng, 9)} Mailbox: user{n}@example.org {prose(rng, 9)}"
        for n in range(20)
    ]
    texts += [
        f"It sold {100_000 + n} copies, see 192.0.2.{n} or see report-{n}."
        for n in range(20)
    ]
    texts += ["😀 please call (202) 555-0199 now", "mailbox: jo [at] example [dot] org"]
    texts += ["Or (202) 555-0199.", "call mother"]
    assert discovered(spark, texts) == {
        ("phone", "(202) 555-0199"): 2,
        ("email", "jo [at] example [dot] org"): 1,
    }


def test_discovered_identifiers_induce_further_patterns(spark):
    texts = [f"please call +1 202 555 01{n:02d}" for n in range(60)]
    texts += [
        f"{context} 555-01{n:02d}"
        for n in range(10)
        for context in ("please call", "fax")
    ] + ["fax 555-0177"]
    assert ("phone", "555-0177") not in discovered(
        spark, [text for text in texts if "call 555" not in text]
    )
    assert ("phone", "555-0177") in discovered(spark, texts)


def test_contexts_match_across_long_whitespace_and_other_numbers(spark):
    texts = [
        f"{context} +1 202 555 02{n:02d}"
        for n in range(20)
        for context in ("please call", "Hotline 2:")
    ]
    texts += [f"please{' ' * 5000}call{' ' * 48}555-0100", "Hotline 2: 555-0102"]
    assert discovered(spark, texts) == {
        ("phone", "555-0100"): 1,
        ("phone", "555-0102"): 1,
    }


def reference_bootstrap(texts):
    """Return the kind and confidence of each discovered value, and the number of passes that added new values."""
    token_pattern = r"(?:[^\W\d_]+|[0-9]+)(?:[^\w\s]|_)*|(?:[^\w\s]|_)+"
    values_by_context, seeds = defaultdict(set), {}
    for text in texts:
        spans = reference_spans(text)
        seeds |= {text[start:end]: (1.0, kind) for kind, start, end in spans}
        matches = re.finditer(CANDIDATE_RECOGNIZER.pattern, text, re.ASCII)
        candidates = [match.span() for match in matches if len(match[0]) >= 6]
        non_overlapping = [
            (a, b)
            for a, b in candidates
            if not any(a < end and start < b for _, start, end in spans)
        ]
        for start, end in [span[1:] for span in spans] + non_overlapping:
            left, right = (
                re.findall(token_pattern, re.sub("[0-9]+", "0", side.lower()))
                for side in (text[:start], text[end:])
            )
            for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2)):
                if len(left) >= n_left and len(right) >= n_right:
                    values_by_context[
                        *left[len(left) - n_left :], None, *right[:n_right]
                    ].add(text[start:end])
    discovered_values = {}
    for n_passes in range(len(texts)):
        known, error_probs, previous_count = (
            discovered_values | seeds,
            defaultdict(list),
            len(discovered_values),
        )
        for values in values_by_context.values():
            for kind in REFERENCE_PATTERNS:
                support = [
                    known[value][0]
                    for value in values
                    if value in known and known[value][1] == kind
                ]
                if (
                    len(support) >= 3
                    and (confidence := sum(support) / (len(values) + 1)) >= 0.75
                ):
                    for value in values - seeds.keys():
                        error_probs[value, kind].append(1 - confidence)
        for (value, kind), probs in error_probs.items():
            discovered_values[value] = max(
                discovered_values.get(value, (0, "")), (1 - math.prod(probs), kind)
            )
        if len(discovered_values) == previous_count:
            return {
                value: (kind, pytest.approx(confidence))
                for value, (confidence, kind) in discovered_values.items()
            }, n_passes


def test_multi_pass_bootstrap_converges_to_reference_result(spark, rng):
    numbers = [f"+1 202 555 01{n:02d}" for n in range(20)] + [
        f"555-0{n}" for n in range(100, 118)
    ]
    texts = [
        f"Room {step} {random_sentence(rng, 2)} {cue}s {cue}: {number}{rng.choice(['', f' {cue}é 7, 8'])}"
        for step, cue in enumerate(["call", "ring", "dial", "fax", "text", "page"])
        for number in numbers[3 * step : 3 * step + 23]
    ]
    expected, n_passes = reference_bootstrap(texts)
    assert (len(expected), n_passes) == (18, 6)
    rows = find_personal_data(frame(spark, list(enumerate(texts)))).collect()
    discovered_spans = [
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if not span.by_form
    ]
    assert {
        text[span.start : span.end]: (span.kind, span.confidence)
        for text, span in discovered_spans
    } == expected


def test_duplicate_documents_do_not_induce_a_pattern(spark):
    assert not discovered(spark, ["order a@example.org"] * 300 + ["order A-123456"])


def test_custom_seeds_add_a_new_identifier_kind(spark):
    seed_rows = [(f"P-1000{n}", "patient") for n in range(8)] + [(None, "patient")]
    seeds = frame(spark, seed_rows, "value string, kind string")
    actual = discovered(
        spark, [f"admitted P-1000{n} today" for n in range(9)], seeds=seeds
    )
    assert actual == {("patient", f"P-1000{n}"): 1 for n in range(9)}


def test_edge_case_rows_and_pathological_regex_inputs(spark, rng):
    pathological_texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + "(" * 300_000,
        "a-" * 150_000,
    ]
    rows = make_edge_case_rows(rng) + list(enumerate(pathological_texts))
    rows += [(50, "a@b.co"), (50, "a@b.co"), (50, "x"), (None, "c@d.eu " * 20_000)]
    actual = find_personal_data(with_conflicting_columns(frame(spark, rows))).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert Counter((row.doc_id, len(row.spans)) for row in actual if row.spans) == {
        (50, 1): 2,
        (None, 20_000): 1,
    }


def test_empty_table(spark):
    assert find_personal_data(frame(spark, [])).count() == 0


def test_query_matches_reference_patterns_and_does_not_flag_clean_documents(
    spark, medium_data
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", texts[row.doc_id])
