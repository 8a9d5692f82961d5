"""Tests for regex- and entropy-based secret detection. All keys and passwords are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lendmart.llm import queries, secret_scan
from tests.llm.samples import (
    collect_row_counts,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Zp2LxV9mKd4TfB8wRn1YhC6sJg3UeA"


def reference_secret_report(doc_id, text):
    findings = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in findings
    )
    counts = Counter(f[1] for f in findings)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def collect_detected_secrets(spark, texts, **options):
    spans_by_doc = collect_by_doc_id(
        secret_scan.find_secrets(make_documents_from_texts(spark, texts), **options),
        "discovered",
    )
    return [
        [text[span.start : span.end] for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_known_formats_match_reference_regexes(spark, corpus, tmp_path):
    rng = random.Random(7)
    fragments = [
        *"=: \"'.é\U0001f600",
        "token",
        "API_KEY",
        "ſecret",
        "passwd=",
        "AKIA",
        "ABCDEF12",
        "abcdef012345",
        "ab",
    ]
    rows = corpus + [
        (1000 + i, "".join(rng.choices(fragments, k=i % 70))) for i in range(1500)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secrets(spark, str(tmp_path))
    assert collect_row_counts(report_df, *report_df.columns[:5]) == Counter(
        reference_secret_report(*row) for row in rows
    )
    for row in report_df.collect():
        regex_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("entropy")
        )
        assert hashlib.sha256(regex_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.parametrize("characters", secret_scan.CHARACTER_CLASSES)
def test_peak_entropy_matches_max_over_sliding_windows(spark, characters):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(2)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: i + 1], k=window_size + i))
        for i in range(70)
    ]
    peak_col = secret_scan.peak_entropy(col("text"), characters)
    expected = [
        max(
            entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        for text in texts
    ]
    actual = collect_by_doc_id(
        make_documents_from_texts(spark, texts).withColumn("peak", peak_col), "peak"
    )
    assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-6)


def test_detects_high_entropy_strings_even_with_low_entropy_padding(spark):
    secrets = [
        RANDOM_KEY + "==",
        RANDOM_KEY.center(432, "A"),
        "9F3A7C1E5B08D264E7A1C93B",
        "K7QZ2MXW4TB9RJ5NHV3D",
    ]
    secrets.append("live_qZpLxVmKdTfBwRnYhCsJgUeA")
    assert collect_detected_secrets(
        spark, [f"use {secret} now" for secret in secrets]
    ) == [[secret] for secret in secrets]


def test_allowlist_suppresses_false_positives(spark):
    ignored_texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "getXMLHttpRequest2FromUrlById",
        "3f2b8c1e-9d47-4a65-b0e3-7c5d1f8a2e96",
        f"sha256-{RANDOM_KEY}",
        "docs/v2/quick-jumping_wolves/2019/ZebraMix7",
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "X1X1X1X1X1X1X1X1X1X1X1X1X1X1",
        f"token={RANDOM_KEY}",
    ]
    assert collect_detected_secrets(spark, ignored_texts) == [[]] * len(ignored_texts)
    assert collect_detected_secrets(spark, [RANDOM_KEY], allowed=["^q7Zp"]) == [[]]
    assert collect_detected_secrets(spark, [f"sha256-{RANDOM_KEY}"], allowed=[]) == [
        [f"sha256-{RANDOM_KEY}"]
    ]
