"""Tests for regex-based and context-based PII detection. All addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

from priceloom.llm.personal_data import BootstrapConfig, find_personal_data
from priceloom.llm.queries import personal_data_spans
from tests.builders import collect_by_key, read_rows
from tests.llm.corpora import make_corpus


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    matches = (
        (m, kind, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((*m.span(), kind) for m, kind, is_valid in matches if is_valid(m[0])),
        key=lambda span: span[0],
    )


def find_bootstrapped_pii(spark, texts, **config_kwargs):
    rows = find_personal_data(
        make_corpus(spark, texts), bootstrap=BootstrapConfig(**config_kwargs)
    ).collect()
    assert all(set(row.seed_spans) <= set(row.spans) for row in rows)
    return {
        (texts[r.doc_id][s.start : s.end], s.kind)
        for r in rows
        for s in r.spans
        if s not in r.seed_spans
    }


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "1",
        "25",
        "300",
        "0000",
        "b@c.d",
        "1.2.3",
    ]
    fragments += ["+1 555 010 0199", "4111 1111 1111 1111", "4111111111111112"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    rows = find_personal_data(make_corpus(spark, texts)).collect()
    assert {row.doc_id: list(map(tuple, row.seed_spans)) for row in rows} == dict(
        enumerate(map(plain_spans, texts))
    )
    assert {span.kind for row in rows for span in row.seed_spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_inputs_and_many_matches_do_not_hang_or_overflow_the_stack(spark):
    texts = [
        "a" * 300_000,
        "1 " * 150_000,
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "me@home.example, " * 5000,
    ]
    counts = [
        len(row.seed_spans)
        for row in sorted(find_personal_data(make_corpus(spark, texts)).collect())
    ]
    assert counts == [0, 0, 0, 1, 5000]


def test_bootstrap_iteratively_discovers_identifiers_from_seed_contexts(spark):
    seeds = [f"Please ring +1 555 010 {number:04d} tomorrow" for number in range(200)]
    local_numbers = [f"555-01{number:02d}" for number in range(12)]
    texts = [
        *seeds,
        *(f"😀 Please ring {number}" for number in local_numbers),
        *(f"Fax to {number}" for number in local_numbers),
    ]
    texts += ["Fax to (030) 7946 0000", "Invoice 2024-0117 is due", "Please ring twice"]
    without_second_context = [
        text for text in texts if not text.startswith("Fax to 555")
    ]
    assert find_bootstrapped_pii(spark, without_second_context) == {
        (number, "likely_phone") for number in local_numbers
    }
    assert find_bootstrapped_pii(spark, texts) == {
        (number, "likely_phone") for number in [*local_numbers, "(030) 7946 0000"]
    }


def reference_bootstrap(
    values_by_pattern: dict[str, set[str]],
    seeds: dict[str, str],
    config: BootstrapConfig,
) -> set[tuple[str, str]]:
    """Return the non-seed identifiers bootstrapped from each pattern's matches. Confidences are tracked in thousandths."""
    known, previous = {value: (1000, kind) for value, kind in seeds.items()}, None
    while known != previous:
        previous = dict(known)
        for values in values_by_pattern.values():
            support = Counter()
            for confidence, kind in (
                previous[value] for value in values & previous.keys()
            ):
                support[kind] += confidence
            unknown = 1000 * len(values) - support.total()
            max_support, kind = max(
                ((total, kind) for kind, total in support.items()), default=(0, "")
            )
            confidence = int(
                1000
                * max_support
                / (
                    support.total()
                    + config.unknown_weight * unknown
                    + 1000 * config.doubt
                )
            )
            if confidence >= 1000 * config.min_confidence:
                known |= {
                    value: max(known.get(value, (0, "")), (confidence, kind))
                    for value in values
                }
    return {
        (value, f"likely_{kind}")
        for value, (_, kind) in known.items()
        if value not in seeds
    }


def test_bootstrap_matches_reference_across_a_six_pattern_chain(spark):
    seeds = {f"+1 555 010 {n:04d}": "phone" for n in range(30)} | {
        f"10.0.0.{n}": "ip" for n in range(30)
    }
    phones, ip_addresses = (
        {value for value in seeds if seeds[value] == kind} for kind in ("phone", "ip")
    )
    groups = [
        phones,
        *({f"55{step}-01{n:02d}" for n in range(30)} for step in range(6)),
    ]
    values_by_pattern = {
        word: groups[step] | groups[step + 1]
        for step, word in enumerate("ring fax dial page text call".split())
    }
    values_by_pattern |= {
        "host": ip_addresses | {"node-0042"},
        "see": phones | ip_addresses | {"1999-2024"},
    }
    values_by_pattern["room"] = {"555-0100", "12-345"}
    actual = find_bootstrapped_pii(
        spark,
        [
            f"{word} {value}"
            for word, values in values_by_pattern.items()
            for value in values
        ],
    )
    assert actual == reference_bootstrap(values_by_pattern, seeds, BootstrapConfig())
    assert actual == {
        ("node-0042", "likely_ip"),
        *((value, "likely_phone") for group in groups[1:] for value in group),
    }


def test_duplicate_seeds_and_mixed_type_contexts_stay_below_confidence_threshold(spark):
    duplicates = (
        ["Write to ann@example.org"] * 50
        + ["Write to room 123456"]
        + ["Write to 99-1234"]
    )
    mixed_types = [
        f"See the {value}"
        for n in range(20)
        for value in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    assert (
        find_bootstrapped_pii(spark, [*duplicates, *mixed_types, "See the 1999-2024"])
        == set()
    )


def test_sample_document_report_matches_reference_spans(spark, sample_dir):
    report = collect_by_key(personal_data_spans(spark, sample_dir), "doc_id")
    for document in read_rows(sample_dir, "documents"):
        spans, row = plain_spans(document["text"]), report[document["doc_id"]]
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row["base_sha256"] == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[2] for span in spans].count(kind)
            for kind in REFERENCE_PII_RULES
        )
