"""Credential detection and redaction using only SQL expressions.

Three regular expressions detect secrets with known formats. In addition, every long run of token
characters is a candidate. It is reported if it is not on the allow-list and contains a window,
within one character class, whose Shannon entropy is close to that of random text. No shuffle is
needed, and the cost per text is nearly linear in its length, regardless of the number of secrets.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


class CharacterClass(NamedTuple):
    """An ASCII character set with its window size and entropy threshold in bits per character."""

    characters: str
    window: int
    min_entropy: float


# Known credential formats: an assignment to a sensitive name, an access key id, a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Hexadecimal, upper-case base 32 or 36, and base 62 or 64.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 3.1),
    CharacterClass("0-9A-Z", 20, 3.6),
    CharacterClass("0-9A-Za-z+/_-", 24, 4.0),
)

# High-entropy false positives: UUIDs, numbers, identifiers and paths made of words, alphabets,
# placeholders and integrity hashes.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+/_-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]{1,4}+(?![A-Za-z0-9])|[+/_-])++$",
    r"^[A-Z/_-]+$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"^sha(1|256|384|512)-",
)

SECRET_KINDS = ("assign", "access", "hex", "entropy")


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: each finding in ``text`` as (kind, start, end), sorted by start and kind.

    Offsets are zero-based code point indices, and the end is exclusive. A pattern's span covers its
    full match. Spans of the same kind never overlap; spans of different kinds may. The allow-list
    contains regular expressions and suppresses only ``entropy`` findings. Null or empty text has no
    findings, each row is scanned independently, and an existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(col("text"), classes, allow_list)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each ``find_secrets`` finding in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without findings are unchanged.
    """
    text = col("text")
    redacted = _let(
        _find_secret_spans(text, classes, allow_list),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def peak_entropy(text: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over sliding windows of ASCII text.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Each step decrements one count and increments one, so the sum is updated incrementally.
    The text must be at least ``window`` characters long.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    term_lookup = F.array(*map(lit, terms))

    def update_count(state: Column, code: Column, delta: int) -> Column:
        old_count = state["counts"][code]
        # Update the minimum only on eviction, when the sum is known to cover a full window.
        min_total = (
            least(state["least"], state["total"]) if delta < 0 else state["least"]
        )
        return struct(
            concat(
                F.slice(state["counts"], 1, code),
                F.array(old_count + delta),
                F.slice(state["counts"], code + 2, 128),
            ).alias("counts"),
            (
                state["total"] + term_lookup[old_count + delta] - term_lookup[old_count]
            ).alias("total"),
            min_total.alias("least"),
        )

    def find_min_total(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            without_oldest = update_count(state, codes[i - window], -1)
            trimmed = when(i >= window, without_oldest).otherwise(state)
            return _let(trimmed, lambda acc: update_count(acc, codes[i], 1))

        initial_state = struct(
            array_repeat(lit(0), 128).alias("counts"),
            lit(0.0).alias("total"),
            lit(terms[window]).alias("least"),
        )
        indices = sequence(lit(0), size(codes) - 1)
        return aggregate(
            indices, initial_state, step, lambda acc: least(acc["least"], acc["total"])
        )

    codes = transform(split(text, ""), lambda character: F.ascii(character))
    return math.log2(window) - _let(codes, find_min_total) / window


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def has_high_entropy(candidate: Column, charset: CharacterClass) -> Column:
        parts = regexp_extract_all(
            candidate, lit(f"[{charset.characters}]{{{charset.window},}}"), 0
        )
        return exists(
            parts,
            lambda part: peak_entropy(part, charset.window) >= charset.min_entropy,
        )

    def looks_like_secret(candidate: Column) -> Column:
        allowed = reduce(or_, map(candidate.rlike, allow_list), lit(False))
        high_entropy = reduce(
            or_,
            (has_high_entropy(candidate, charset) for charset in classes),
            lit(False),
        )
        return ~allowed & high_entropy

    findings = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN, isnotnull),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN, isnotnull),
        _find_match_spans(text, "entropy", CANDIDATE_PATTERN, looks_like_secret),
    )
    return transform(
        sort_array(findings),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the matches of ``pattern`` that satisfy ``predicate``.

    End offsets are the cumulative sum of the gap and match lengths.
    """

    def build_spans(matches: Column, ends: Column) -> Column:
        def to_span(match: Column, i: Column) -> Column:
            span = struct(
                (ends[i] - length(match)).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("precedence"),
                ends[i].alias("end"),
                lit(kind).alias("kind"),
            )
            return when(predicate(match), span)

        return F.filter(transform(matches, to_span), isnotnull)

    def locate_matches(matches: Column) -> Column:
        strides = _let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: transform(matches, lambda m, i: length(gaps[i]) + length(m)),
        )
        return _let(
            _prefix_scan(strides, lambda a, b: a + b),
            lambda ends: build_spans(matches, ends),
        )

    return _let(
        regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0), locate_matches
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def redact(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def emit_gap_and_mask(span: Column, i: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, i - 1), lit(0))
            starts_new_mask = (i == 0) | (span["start"] > prev_max_end)
            return when(
                starts_new_mask,
                concat(substring(prev_max_end, span["start"]), lit(mask)),
            )

        suffix = substring(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, emit_gap_and_mask), ""), suffix)

    max_ends = _prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return _let(
        split(text, ""), lambda chars: _let(max_ends, lambda ends: redact(chars, ends))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of an array in O(log n) passes."""

    def run_pass(partial: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            partial,
            lambda x, i: when(i >= stride, combine(partial[i - stride], x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(passes, array, run_pass)

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]
