"""Secret detection and redaction using regex rules and formats learned from labelled credentials.

The rules rely on a known keyword or prefix. The learned formats do not: each candidate token is
scored by its log-likelihood ratio under a format against prose and random-character baselines.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import require_columns
from lotline.llm.automata import Automaton, learn_automaton
from lotline.llm.batches import (
    Columns,
    split_batches,
    flatten_to_bytes,
    flat_map,
    map_batches,
    rows_to_columns,
    sanitize_text,
    with_arrow_columns,
)
from lotline.llm.spans import merge_spans, split_around_spans

# Rule name -> (regex whose capture group is the credential, minimum credential length).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
MAX_LABELS = 200

# Each label gets separate formats for credentials below, within and above this length range, so
# that a large number of passwords cannot displace its keys or signed tokens from the sample.
_KEY_LENGTH_RANGE = (16, 256)
# A candidate is a run of these 67 characters plus optional padding, excluding a trailing period.
# The lookahead's placeholder is the minimum number of characters required after the first.
_CANDIDATE_PATTERN = r"""[A-Za-z0-9+/_-](?=[A-Za-z0-9+/_.=-]{%d})(?:[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])?(?:=+(?![\w"']))?"""
_RANDOM_BITS_PER_CHAR = math.log2(67)
_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long, bits: double>>"

Secret = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class SecretFormats:
    """Learned automata per label, and a byte bigram model where ``prose[a, b]`` is log2 P(b | a)."""

    automata: dict[str, list[Automaton]]
    prose: np.ndarray

    @cached_property
    def candidates(self) -> re.Pattern:
        """Regex matching every token that is long enough for at least one format."""
        min_length = min(
            (
                automaton.lengths.start
                for group in self.automata.values()
                for automaton in group
            ),
            default=1,
        )
        return re.compile(_CANDIDATE_PATTERN % max(min_length - 1, 0))

    @cached_property
    def _by_initial(self) -> dict[str, list[tuple[str, Automaton]]]:
        formats = {}
        for label, group in self.automata.items():
            for automaton in group:
                for first_char in automaton.moves[0]:
                    formats.setdefault(first_char, []).append((label, automaton))
        return formats

    def best(self, token: str) -> tuple[str, float]:
        """Return the most likely label and its log2 likelihood ratio against the stronger baseline."""
        scores = (
            (automaton.log_likelihood(token), label)
            for label, automaton in self._by_initial.get(token[:1], ())
        )
        log_likelihood, label = max(scores, default=(-math.inf, ""))
        if log_likelihood == -math.inf:
            return label, log_likelihood
        codes = np.frombuffer(f" {token}".encode(), np.uint8)
        return label, log_likelihood - max(
            self.prose[codes[:-1], codes[1:]].sum(), -_RANDOM_BITS_PER_CHAR * len(token)
        )


def extract_rule_credentials(docs: DataFrame) -> DataFrame:
    """Extract the regex rule matches in ``docs`` as ``(label, credential)`` training rows."""

    def extract_batch(texts: pa.Array) -> Columns:
        return rows_to_columns(
            [
                (kind, m[1])
                for text in texts.to_pylist()
                for kind, m in _find_rule_matches(text)
            ],
            2,
        )

    return flat_map(
        docs.select(sanitize_text()), extract_batch, "label string, credential string"
    )


def fit_secret_formats(
    credentials: DataFrame, docs: DataFrame, max_examples: int = 500
) -> SecretFormats:
    """Fit formats for each ``label`` in ``credentials``, and a prose baseline on all ``docs``.

    Each label's credentials, whatever their length, are bucketed into short, key-sized and long.
    One format is fitted per bucket on at most ``max_examples`` distinct ``credential`` values,
    sampled by hash. Rows with a null or an empty credential are ignored, and more than 200 labels
    raise ``ValueError``. With no examples, no formats are fitted and only the rules detect secrets.
    """
    require_columns(credentials, ["label", "credential"])
    length = F.length("credential")
    band = (
        F.when(length < _KEY_LENGTH_RANGE[0], 0)
        .when(length <= _KEY_LENGTH_RANGE[1], 1)
        .otherwise(2)
    )
    valid_df = (
        credentials.select("label", "credential")
        .dropna()
        .filter(length > 0)
        .distinct()
        .withColumn("band", band)
    )
    # Spark also applies the row-number limit before the shuffle, so a skewed label cannot overload a task.
    row_num = F.row_number().over(
        Window.partitionBy("label", "band").orderBy(
            F.xxhash64("credential"), "credential"
        )
    )
    sampled_df = valid_df.withColumn("place", row_num).filter(
        F.col("place") <= max_examples
    )
    bands_df = sampled_df.groupBy("label", "band").agg(
        F.collect_list("credential").alias("examples")
    )
    labels_df = bands_df.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("band", "examples")))
    )
    samples = labels_df.limit(MAX_LABELS + 1).collect()
    if len(samples) > MAX_LABELS:
        raise ValueError(f"the credentials have more than {MAX_LABELS} labels")
    automata = {
        label: [learn_automaton(bucket.examples) for bucket in buckets]
        for label, buckets in samples
    }
    return SecretFormats(automata, _fit_prose_model(docs))


def find_secrets(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 10.0
) -> DataFrame:
    """Add a ``secrets`` array with each match's ``kind`` and ``start``/``end`` code point offsets.

    ``kind`` is a key of :data:`SECRET_RULES`, or ``format_<label>`` for a token whose log-likelihood
    ratio, ``bits``, is at least ``min_bits``. Matches are sorted by ``start``, and different kinds
    may overlap; on ties, rule matches come first, in rule order. Each row is scanned independently
    of its id, and a null or empty text has no secrets.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return (list(_scan_texts(texts.to_pylist(), formats, min_bits)),)

    return with_arrow_columns(
        docs, [sanitize_text()], scan_batch, f"secrets {_SECRETS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    min_bits: float = 10.0,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each merged span of :func:`find_secrets` matches with ``mask``. Null text becomes empty."""

    def redact_batch(batch: pa.Array) -> Columns:
        texts = batch.to_pylist()
        merged = (
            merge_spans((s[1], s[2]) for s in secrets)
            for secrets in _scan_texts(texts, formats, min_bits)
        )
        return (
            [
                mask.join(split_around_spans(text, spans))
                for text, spans in zip(texts, merged, strict=True)
            ],
        )

    return with_arrow_columns(docs, [sanitize_text()], redact_batch, "text string")


def _find_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in SECRET_RULES.items():
        yield from (
            (kind, match)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )


def _scan_texts(
    texts: list[str], formats: SecretFormats, min_bits: float
) -> Iterator[list[Secret]]:
    # Cache scores: a short format makes ordinary words candidates, and those repeat often.
    score_token = cache(formats.best)
    for text in texts:
        secrets: list[Secret] = [
            (kind, *match.span(), None) for kind, match in _find_rule_matches(text)
        ]
        for candidate in formats.candidates.finditer(text):
            label, bits = score_token(candidate[0])
            if bits >= min_bits:
                secrets.append((f"format_{label}", *candidate.span(), bits))
        yield sorted(secrets, key=lambda secret: secret[1])


def _fit_prose_model(docs: DataFrame) -> np.ndarray:
    task_counts_df = map_batches(
        docs.select(sanitize_text()), _count_byte_pairs, "pair int, count long"
    )
    pairs, totals = (
        column.to_numpy()
        for column in task_counts_df.groupBy("pair").sum("count").toArrow().columns
    )
    counts = np.ones((256, 256))
    counts.flat[pairs] += totals
    return np.log2(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _count_byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in split_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        prev_bytes = np.concatenate([[0], data])
        prev_bytes[offsets] = ord(" ")
        counts += np.bincount(prev_bytes[:-1] << 8 | data, minlength=len(counts))
    yield np.flatnonzero(counts), counts[counts > 0]
