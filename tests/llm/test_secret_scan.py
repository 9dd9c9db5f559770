"""Tests for secret detection and redaction. All credentials in this file are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest

from lotline.llm import queries
from lotline.llm.automata import learn_automaton
from lotline.llm.credential_formats import (
    CREDENTIAL_FORMATS,
    generate_credential,
    generate_synthetic_credentials,
)
from lotline.llm.secret_scan import find_secrets, fit_secret_formats, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose

CREDENTIAL_SCHEMA = "label string, credential string"


def rule_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automaton_learns_prefix_as_chain_and_random_body_as_loop():
    rng = random.Random(1)
    automaton = learn_automaton(
        [generate_credential("shopify_token", rng) for _ in range(500)]
    )
    assert len(automaton.moves) <= len("shpat_") + 3
    assert all(
        sum(2**log_prob for _, log_prob in transitions.values()) == pytest.approx(1)
        for transitions in automaton.moves
    )
    body = rng.randbytes(16).hex()
    assert automaton.log_likelihood(f"shpat_{body}") == pytest.approx(-4 * 32, abs=10)
    for invalid_token in (
        f"shpot_{body}",
        f"shpat_{body[1:]}x",
        f"shpat_{body}00",
        body,
    ):
        assert automaton.log_likelihood(invalid_token) == -math.inf


def test_detects_held_out_credentials_without_false_positives(spark, documents):
    rng = random.Random(99)
    credentials = [
        (label, generate_credential(label, rng))
        for label in CREDENTIAL_FORMATS
        for _ in range(25)
    ]
    texts = [
        f"é {token}. {prose(40, seed)}" for seed, (_, token) in enumerate(credentials)
    ]
    non_secrets = [
        "internationalisation",
        "src/main/resources/app.properties",
        "ghp_short",
        "2017-01-05T10-15-30.000Z",
    ]
    non_secrets += [
        "".join(rng.choices(string.ascii_letters + string.digits, k=size))
        for size in range(16, 80)
    ]
    docs = documents([*texts, " ".join(non_secrets)])
    rows = collect_by_id(
        find_secrets(
            docs, fit_secret_formats(generate_synthetic_credentials(spark), docs)
        )
    )
    format_spans = [
        [secret[:3] for secret in rows[i].secrets if secret.kind != "hex"]
        for i in range(len(credentials))
    ]
    hits = [
        spans == [(f"format_{label}", 2, 2 + len(token))]
        for spans, (label, token) in zip(format_spans, credentials)
    ]
    assert sum(hits) >= 0.99 * len(hits)
    assert rows[len(texts)].secrets == []


def test_format_learned_from_assignments_detects_standalone_keys(documents):
    rng = random.Random(2)
    keys = [
        f"acme-{''.join(rng.choices(string.ascii_uppercase + string.digits, k=18))}"
        for _ in range(201)
    ]
    docs = documents(
        [
            f"paste {keys[0]} here",
            *(f"{prose(30, i)} api_key: {key}" for i, key in enumerate(keys[1:])),
        ]
    )
    rows = collect_by_id(redact_secrets(docs, queries.fit_corpus_secret_formats(docs)))
    assert rows[0].text == "paste [REDACTED] here"
    assert all(rows[i + 1].text == f"{prose(30, i)} [REDACTED]" for i in range(200))


@pytest.mark.parametrize(
    ("prefix", "size", "padding"),
    [("pk_", 7, ""), ("pk_", 7, "=="), ("eyJhbGciOi.", 400, "")],
)
def test_detects_standalone_keys_of_short_and_long_formats(
    documents, prefix, size, padding
):
    rng = random.Random(4)
    keys = [
        prefix
        + "".join(rng.choices(string.ascii_letters + string.digits, k=size))
        + padding
        for _ in range(320)
    ]
    texts = [
        f"{prose(30, i)} {'token: ' * (i >= 20)}{key} here"
        for i, key in enumerate(keys)
    ]
    docs = documents(texts)
    rows = collect_by_id(redact_secrets(docs, queries.fit_corpus_secret_formats(docs)))
    assert [rows[i].text for i in range(320)] == [
        f"{prose(30, i)} [REDACTED] here" for i in range(320)
    ]


def test_short_credentials_are_sampled_separately_within_label(frame, documents):
    rng = random.Random(5)
    keys = [generate_credential("github_token", rng) for _ in range(100)]
    rows = [
        ("mixed", value)
        for value in (*keys, *(f"{number:06d}" for number in range(5000)))
    ]
    short_automaton, key_automaton = fit_secret_formats(
        frame(CREDENTIAL_SCHEMA, rows), documents([]), max_examples=100
    ).automata["mixed"]
    assert list(short_automaton.lengths) == [6] and key_automaton == learn_automaton(
        keys
    )


def test_report_matches_reference_regex_rules(spark, documents, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0001f600 PassWord\" = 'abcdef' token=abc secret:12345 toKen=abcdefgh",
        "token=token=abcdef",
    ]
    texts += [
        f"AKIA{'7' * 15} AKIA{'7' * 24}",
        f"{'a' * 23} {'a' * 24}pikey=x{'0' * 30}",
    ]
    texts += [f"{prose(200_000, 1)} passwd=abcdef", "b" * 100_000]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans, row = rule_spans(text or ""), rows[doc_id]
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("format_")
        ] == serialized_spans


def test_fitting_samples_deterministically_and_ignores_invalid_examples(
    frame, documents
):
    rows = [("key", f"{number:020d}") for number in range(50)] + [
        (None, "x" * 20),
        ("none", None),
        ("long", "x" * 999),
    ]
    rows.append(("empty", ""))
    fitted = fit_secret_formats(
        frame(CREDENTIAL_SCHEMA, rows * 2), documents([]), max_examples=10
    )
    refitted = fit_secret_formats(
        frame(CREDENTIAL_SCHEMA, rows[::-1]), documents([]), max_examples=10
    )
    assert (
        sorted(fitted.automata) == ["key", "long"]
        and fitted.automata == refitted.automata
    )
