"""Tests for PII detection, pattern bootstrapping and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from lendmart.llm import pii, queries
from lendmart.operators import skew
from tests.llm.samples import (
    CLASHING_COLUMNS,
    collect_row_counts,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = list(map(int, re.findall("[0-9]", value)))
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 16 <= len(digits) <= 19 and sum([*digits[::-2], *luhn_doubled]) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_pii_report(doc_id, text):
    spans_by_kind = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(kind, m[0])
        ]
        for kind, pattern in PII_PATTERNS.items()
    }
    serialized_spans = ",".join(
        span for spans in spans_by_kind.values() for span in spans
    )
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_known_formats_match_reference_regexes(spark, corpus, tmp_path):
    rng = random.Random(7)
    fragments = [
        *"a@@..+-( )_é\U0001f600",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "x.y",
        "+49 30",
        "4111111111111111",
        "9" * 12,
    ]
    rows = corpus + [
        (1000 + i, "".join(rng.choices(fragments, k=i % 60))) for i in range(1500)
    ]
    rows += [
        (3000, "a@b.c_d@e.f"),
        (3001, "1.2.3.4 " * 3000),
        (3002, "0000000000001.2.3.4 99999999999.1.1.1"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.personal_data(spark, str(tmp_path))
    assert collect_row_counts(report_df, *report_df.columns[:6]) == Counter(
        reference_pii_report(*row) for row in rows
    )
    assert report_df.filter(
        "n_discovered = 0 AND sha2(spans, 256) != base_sha256"
    ).isEmpty()


def make_text_with_identifier(seed, prefix, identifier):
    return f"the {generate_text(12, seed)} the the the {prefix} {identifier}. The {generate_text(12, -seed)} the the the"


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ENTRIES, 0])
def test_bootstrapping_discovers_unseen_identifiers_from_seeds(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ENTRIES", broadcast_rows)
    handles = [f"@kim_{i}x" for i in range(8)]
    mentions = [("reach me", f"user{i}@example.org") for i in range(30)]
    mentions += [("reach me", handle) for handle in handles] + [
        ("ping via", handle) for handle in handles
    ]
    mentions += [
        ("ping via", "(020) 7946 0018"),
        ("part number", "XK-20931"),
        ("and the", "ZZ-77120"),
    ]
    mentions += [("and the", f"10.0.0.{i}") for i in range(12)]
    texts = [
        make_text_with_identifier(i, *mention) for i, mention in enumerate(mentions)
    ] + ["and the rest " * 100]
    texts += ["copied line ann@example.org"] * 20 + ["copied line QQ-55021"]
    docs_df = make_documents_from_texts(spark, texts)

    spans_by_doc = collect_by_doc_id(pii.find_personal_data(docs_df), "discovered")
    values = Counter(
        texts[doc_id][span.start : span.end]
        for doc_id, spans in spans_by_doc.items()
        for span in spans
    )
    assert values == Counter([*handles, *handles, "(020) 7946 0018"])


def test_returns_trusted_patterns_with_scores(spark):
    docs_df = make_documents_from_texts(
        spark,
        [f"Write to: user{i}@example.org" for i in range(6)] + ["Write to: box-1234"],
    )
    patterns_df = pii.learn_trusted_patterns(docs_df, pii.BootstrapConfig(max_hops=1))
    assert dict(patterns_df.collect()) == {"write to _": 6 / 8.5, "to _": 6 / 8.5}


def test_redaction_replaces_only_detected_pii(spark):
    expected_by_text = {
        "\ufeff\U0001f600 ann@example.org,\ufeff é 10.0.0.1": "\ufeff\U0001f600 [EMAIL],\ufeff é [IP]",
        "x +10.20.30.40 y 4111111111111111@example.org z": "x [PHONE] y [CARD] z",
        "version 2.0, order 4111111111111112": "version 2.0, order 4111111111111112",
        "id: AB-123456.": "id: [IDENTIFIER].",
        "": "",
        None: None,
    } | {f"id: 10.0.0.{i}": "id: [IP]" for i in range(5)}
    docs_df = make_documents_df(spark, [(None, text) for text in expected_by_text] * 2)
    redacted_df = pii.redact_personal_data(docs_df)
    assert collect_row_counts(redacted_df, "text") == Counter(
        [(text,) for text in expected_by_text.values()] * 2
    )
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and redacted_df.first()[4:] == CLASHING_COLUMNS
    )
