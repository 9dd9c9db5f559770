import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from lotline.llm import queries
from lotline.llm.licenses import (
    BASE_PHRASES,
    detect_licenses,
    parse_rules,
    scan_licenses,
    load_default_rules,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, lower_ascii, prose
from tests.support import physical_plan, collect_sorted_tuples

NOTICES = {
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0-or-later",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "under the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "GPL-2.0 with the Classpath exception": "classpath-exception",
    "Dual: MIT licence or GPLv2. Copyright (c) 2011": "copyright,gpl-2.0,mit",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software": "mit",
    "Tous droits réservés.": "all-rights-reserved",
    "Er kam mit der Lizenz. Submit licenses to the Apache helicopter, acc by noon.": "",
}


def brute_force_license_summary(doc_id, text, rules):
    """Compute a text's license summary without the keyword prefilter, comparing all pairs of matches."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    joined = f" {' '.join(words)} "
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    base_matches = [
        (i, label)
        for phrase, label in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    matches = [
        (*match.span(), rule_index, rule)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", joined)
    ]

    def suppresses(other, match):
        (a, b, other_index, other_rule), (c, d, rule_index, rule) = other, match
        contains = a <= c and d <= b and ((a, b) != (c, d) or other_index < rule_index)
        return (other_rule.priority > rule.priority and a < d and c < b) or (
            other_rule.priority == rule.priority and contains
        )

    unsuppressed_rules = [
        match[3]
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    starts = [start for start, _ in base_matches]
    labels = {label for _, label in base_matches}
    return (
        *(
            doc_id,
            len(words),
            len(base_matches),
            min(starts, default=None),
            max(starts, default=None),
        ),
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {rule.label for rule in unsuppressed_rules})),
        max(
            [
                0.5 * bool(base_matches),
                *(rule.confidence for rule in unsuppressed_rules),
            ]
        ),
    )


def test_labels_well_known_notices(documents):
    rows = collect_by_id(scan_licenses(documents(list(NOTICES))))
    assert [rows[doc_id].labels for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )


def test_keyword_prefilter_and_overlap_sweep_match_brute_force(documents):
    rules = load_default_rules()
    rng = random.Random(1)
    generate_only = settings(database=None, phases=[Phase.generate])
    samples = [
        find(st.from_regex(rule.pattern, fullmatch=True), bool, settings=generate_only)
        for rule in rules
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *samples,
        *(" ".join(rng.choices(samples, k=4)) for _ in range(100)),
    ]
    texts += [
        "CC BY cc_by, cc-by",
        "MİT license émit license mit licenseé",
        f"{prose(100_000, 2)} Apache\nLicense",
    ]
    assert len(rules) > 300
    expected = [brute_force_license_summary(*row, rules) for row in enumerate(texts)]
    assert collect_sorted_tuples(scan_licenses(documents(texts))) == expected


def test_sample_corpus_matches_brute_force_without_udfs_or_joins(spark, small):
    docs = queries.read_corpus_table(spark, small).orderBy("doc_id").collect()
    rules = load_default_rules()
    licenses_df = queries.document_licenses(spark, small)
    assert not re.search("Python|Arrow|Pandas|Join", physical_plan(licenses_df))
    assert (
        physical_plan(licenses_df).count("translate(")
        == physical_plan(licenses_df).count("array_intersect(")
        == 1
    )
    assert collect_sorted_tuples(licenses_df) == [
        brute_force_license_summary(row.doc_id, row.text, rules) for row in docs
    ]


def test_custom_rules_report_unsuppressed_match_spans(documents):
    tiers = [
        "[strong 1]",
        "first b <c>",
        "[weak 0.5]",
        "left <a> b",
        "right c <d>",
        "long <e> f",
        "short <f>",
    ]
    rules = parse_rules("\n".join([*tiers, "twin e <f>"]))
    matches_df = detect_licenses(documents(["a b c d e f"]), rules).where(
        "NOT suppressed"
    )
    assert collect_sorted_tuples(matches_df.select("label", "start", "end")) == [
        ("first", 1, 3),
        ("long", 4, 6),
    ]


def test_handles_text_with_many_matches(documents):
    (row,) = scan_licenses(documents(["MIT License. " * 30_000])).collect()
    assert row[1:5] == (60_000, 30_000, 0, 59_998)


@pytest.mark.parametrize(
    "pattern", ["no keyword", "<one> <two>", "part<word>", "<word>s"]
)
def test_rule_requires_exactly_one_whole_word_keyword(pattern):
    with pytest.raises(ValueError, match="keyword"):
        parse_rules(f"[tier 1]\nlabel {pattern}")
