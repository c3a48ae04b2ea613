"""Test that license scans detect every template at any offset and ignore ordinary text."""

import pyarrow as pa
import pytest

from martwright.llm.license_templates import TEMPLATES
from martwright.llm.licenses import (
    ROWS_PER_BAND,
    LicenseIndex,
    compute_band_count,
    scan_licenses,
)
from tests.llm.support import (
    replace_random_words,
    make_df,
    random_text,
    get_shingles,
    with_conflicting_columns,
)


def scan(texts, templates=TEMPLATES):
    return LicenseIndex(templates, 0.8, 3, 0.9999).scan(pa.array(texts)).to_pylist()


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_template_matches_only_its_own_license_at_any_offset(name):
    for template in TEMPLATES[name]:
        prefixes = [
            random_text(num_words, num_words) + " "
            for num_words in (0, 1, 7, 31, 127, 200)
        ]
        for prefix, matches in zip(
            prefixes,
            scan(
                [
                    f"{prefix}{template.upper()} {random_text(1, 9)}"
                    for prefix in prefixes
                ]
            ),
        ):
            start = len(prefix.encode())
            end = start + len(template.rstrip("."))
            assert matches == [
                {"license": name, "start": start, "end": end, "containment": 1.0}
            ]


def test_modified_notice_detection_matches_brute_force():
    template = random_text(5, 60)
    template_shingles = get_shingles(template, 3)
    texts = [
        f"{random_text(i + 9, i)} {replace_random_words(template, i, i % 9)} {random_text(i + 900, 50)}"
        for i in range(300)
    ]
    containment_scores = [
        len(template_shingles & get_shingles(text, 3)) / len(template_shingles)
        for text in texts
    ]
    actual = [
        [match["containment"] for match in matches]
        for matches in scan(texts, {"X": [template]})
    ]
    assert actual == [[score] if score >= 0.8 else [] for score in containment_scores]
    assert 100 < sum(map(len, actual)) < 250


def test_band_count_is_minimal_for_target_recall():
    num_bands = compute_band_count(0.2, 0.999)
    band_miss_probability = 1 - 0.2**ROWS_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 0.001
        < band_miss_probability ** (num_bands - 1)
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(1, 100_000)}\nReleased under the MIT License.\nAll rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "All rights"),
        (4, "reserved"),
        (None, long_text),
        (None, long_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_df(spark, rows), "licenses", "license_matches", "note"
        )
    )
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    actual = [(row.licenses, row.note) for row in scanned_df.collect()]
    assert actual == [([], "extra")] * 4 + [(expected_licenses, "extra")] * 2
    assert scan_licenses(make_df(spark, [])).isEmpty()


def test_rejects_template_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan([""], {"X": ["too short"]})
