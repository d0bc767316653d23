import re

import pytest

from roughselect import SettingsError
from roughselect.llm import jobs
from roughselect.llm.license_templates import TEMPLATES
from roughselect.llm.licenses import LshSettings, scan_licenses
from tests.llm.corpus import edge_case_documents, generate_text, table
from tests.support import get_physical_plan, read_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(rows, templates=TEMPLATES):
    matches = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for name, variants in templates.items():
            containment = max(
                len(doc_shingles & template) / len(template)
                for template in map(shingles, variants)
            )
            if containment >= 0.8:
                matches[doc_id, name] = containment
    return matches


@pytest.mark.parametrize(
    "banding", [LshSettings(), LshSettings(3, 2, 2, rows_per_band=2)]
)
def test_detects_every_template_at_every_offset(spark, banding):
    collision_probability = banding.worst_similarity**banding.rows_per_band
    assert (1 - collision_probability) ** banding.n_bands <= banding.miss_probability
    variants = [
        variant
        for license_variants in TEMPLATES.values()
        for variant in license_variants
    ]
    texts = [
        f"{generate_text(n, n)} {variant} {generate_text(n, 7 - n)}"
        for variant in variants
        for n in range(8)
    ]
    texts += [variant.upper().replace(" ", "\n * ") for variant in variants]
    texts += [re.sub(r" \w+ ", " edited ", variant, count=1) for variant in variants]
    texts += [variant[: len(variant) // 2] for variant in variants]
    texts += [f"{generate_text('long', 20_000)} All rights reserved"]
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        (None, "CC BY 4.0"),
        (0, texts[0]),
    ]
    result_df = scan_licenses(table(spark, rows), banding=banding)
    assert {
        (i, name): containment for i, name, containment in result_df.collect()
    } == brute_force_license_matches(rows)


def test_scattered_shingles_do_not_match(spark):
    words = [f"term{n}" for n in range(12)]
    scattered_text = f" {generate_text(1, 200)} ".join(
        " ".join(words[n : n + 3]) for n in range(10)
    )
    docs_df = table(spark, [(1, scattered_text), (2, " ".join(words))])
    assert scan_licenses(docs_df, {"made-up": [" ".join(words)]}).collect() == [
        (2, "made-up", 1.0)
    ]


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    with pytest.raises(SettingsError):
        scan_licenses(table(spark, []), {"short": ["two words"]})


def test_job_matches_brute_force_without_python_udfs(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    result_df = jobs.document_licenses(spark, medium_data)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    assert {(row.doc_id, name) for row in actual for name in row.licenses} == set(
        brute_force_license_matches(rows)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
