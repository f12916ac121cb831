import random
import re
from itertools import pairwise

import pytest

from riskframe.llm.license_texts import TEMPLATES
from riskframe.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings


def extract_bigrams(text):
    return list(
        pairwise(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))
    )


def brute_force_template_matches(rows, stride, min_containment_pct):
    for doc_id, text in rows:
        bigrams = extract_bigrams(text)
        for start in range(0, len(bigrams), stride):
            for label, template in (
                (label, text) for label, texts in TEMPLATES.items() for text in texts
            ):
                template_bigrams = set(extract_bigrams(template))
                overlap = len(
                    template_bigrams.intersection(bigrams[start : start + 2 * stride])
                )
                if 100 * overlap >= min_containment_pct * len(template_bigrams):
                    yield doc_id, start, label, template, overlap / len(
                        template_bigrams
                    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    # Randomly perturb the license notices and embed them in synthetic text.
    rng = random.Random(percent)
    notices = [text for texts in TEMPLATES.values() for text in texts]
    texts = [
        " ".join(
            f"{generate_text(seed, rng.randint(0, 70))} {replace_random_words(rng.choice(notices), seed, rng.randint(0, 2))}"
            for _ in range(rng.randint(1, 3))
        )
        for seed in range(300)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    with settings(spark, LARGE_DATA_SETTINGS):
        scanner = LicenseScanner(documents(spark, rows), containment=percent / 100)
        expected = row_multiset(
            brute_force_template_matches(rows, scanner.stride, percent)
        )
        assert len(expected) > 100 and row_multiset(scanner.matches()) == expected


def test_report_matches_known_examples(spark):
    wrapped_notice = "* Redistribution and use in source and binary\n* forms, with or without CHANGE, are permitted\n"
    examples = [
        ("Licensed under CC BY-NC 4.0.", (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0)),
        (
            "cc cc_by; ALL rights\nreserved - cc-by",
            (8, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 1.0),
        ),
        ("Released under the MIT License.", (5, 0, None, None, "", "mit", 1.0)),
        (
            f"{wrapped_notice}* provided that the following conditions are met",
            (21, 0, None, None, "", "bsd", 0.9),
        ),
        (
            "écc by, all rights reservedé, cc by, general public",
            (8, 0, None, None, "", "", 0.0),
        ),
        (
            "x " * 300_000 + "General Public License",
            (300_003, 1, 300_000, 300_000, "gpl", "gpl", 1.0),
        ),
        (None, (0, 0, None, None, "", "", 0.0)),
    ]
    rows = [
        *enumerate(examples),
        (2, examples[2]),
        (2, examples[0]),
        (None, examples[2]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in rows]),
        "words",
        "labels",
        "hits",
    )
    assert row_multiset(LicenseScanner(docs_df).report()) == row_multiset(
        (doc_id, *expected) for doc_id, (_, expected) in rows
    )


def test_custom_templates_do_not_require_phrases(spark):
    scanner = LicenseScanner(
        documents(spark, [(1, "It's for MEMBERS only!")]),
        {"club": ["for members only"]},
        phrases={},
    )
    assert scanner.report().select("labels", "n_base").collect() == [("club", 0)]
    with pytest.raises(ValueError, match="two words"):
        LicenseScanner(documents(spark, []), {"club": ["members"]})


def test_empty_input_returns_empty_report(spark):
    assert LicenseScanner(documents(spark, [])).report().collect() == []
