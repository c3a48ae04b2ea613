"""Compare secret detection with a Python reference using regexes and Shannon entropy."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from martwright.llm import secrets
from martwright.llm.secrets import find_secrets, peak_entropy, redact_secrets
from tests.llm.support import make_df, random_text, with_conflicting_columns
from tests.support import collect_rows

# All credentials in this file are synthetic test data.
RANDOM_TOKEN = "q7Vd2LxZ9pRk4Tn8YbW3mHc6JfS1uGaE"
HEX = "9f2c4e7a1b8d3f6c0a5e9d2b7c41"
TEXTS = [
    None,
    "",
    f"😀é token = \"{HEX}\" and Api_Key:'abc.def-1' PASSWD=short",
    "token=token: abcdefgh, secret =\tnothing, paſſword=abcdefgh",
    "AKIA" + "Z7Q2" * 4 + " AKIAZ7Q2 " + "a" * 23 + " " + "a" * 24,
    f"{RANDOM_TOKEN}\nkey_{HEX.upper()} {RANDOM_TOKEN}==",
    "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a usr/share/QuickBrownFoxJumpsOverLazyDog",
    f"example{RANDOM_TOKEN} {string.ascii_letters}",
    " ".join(f"{random_text(i, 30)} secret={i:06}" for i in range(1500)),
]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def max_window_entropy(text, window_size):
    return max(
        entropy(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    )


def looks_like_secret(candidate):
    return not any(
        re.search(pattern, candidate) for pattern in secrets.ALLOW_LIST
    ) and any(
        max_window_entropy(substring, window_size) >= min_entropy
        for char_class, window_size, min_entropy in secrets.CHARACTER_CLASSES
        for substring in re.findall(f"[{char_class}]{{{window_size},}}", candidate)
    )


def brute_force(text):
    rules = [
        (secrets.ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
        ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
        (secrets.CANDIDATE_PATTERN, lambda match: looks_like_secret(match[0])),
    ]
    findings = [
        (match.start(), kind, match.end())
        for kind, (pattern, predicate) in enumerate(rules)
        for match in filter(predicate, re.finditer(pattern, text or "", re.ASCII))
    ]
    return [
        (secrets.SECRET_KINDS[kind], start, end)
        for start, kind, end in sorted(findings)
    ]


def test_findings_match_brute_force(spark):
    rows = [*enumerate(TEXTS), (None, TEXTS[2]), (2, TEXTS[2])]
    scanned_rows = find_secrets(
        with_conflicting_columns(make_df(spark, rows), "secrets", "start", "kind")
    ).collect()
    assert [list(map(tuple, row.secrets)) for row in scanned_rows] == [
        brute_force(text) for _, text in rows
    ]
    assert [span.kind for span in scanned_rows[5].secrets] == ["entropy"] * 3
    assert scanned_rows[6].secrets == scanned_rows[7].secrets == []


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    alphabets = ["a", "ab", string.hexdigits, string.ascii_letters + "+/"]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (20, 21, 300)
    ]
    entropy_df = make_df(spark, list(enumerate(texts))).select(
        peak_entropy(col("text"), 20)
    )
    assert [value for (value,) in collect_rows(entropy_df)] == pytest.approx(
        [max_window_entropy(t, 20) for t in texts], abs=1e-9
    )


def test_allow_list_does_not_suppress_pattern_matches(spark):
    [row] = find_secrets(
        make_df(spark, [(1, f"{HEX} {RANDOM_TOKEN}")]), allow_list=["."]
    ).collect()
    assert [span.kind for span in row.secrets] == ["hex"]


def test_redaction_merges_overlapping_findings_and_removes_all_secrets(spark):
    redacted_df = redact_secrets(make_df(spark, list(enumerate(TEXTS))), mask="#")
    texts = [row.text for row in redacted_df.collect()]
    assert texts[:3] == [None, "", "😀é #\" and #' PASSWD=short"]
    assert texts[5:7] == ["#\n# #", TEXTS[6]]
    assert not any(map(brute_force, texts))


def test_handles_empty_table_and_plan_has_no_python_udf_or_shuffle(spark, capsys):
    scanned_df = find_secrets(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    scanned_df.explain()
    assert scanned_df.isEmpty() and not re.search(
        "Python|Arrow|Exchange", capsys.readouterr().out
    )
