"""License detection with prioritized signature rules, in pure Spark SQL.

Each text is normalized to words once. A single set intersection finds the rule keywords it contains,
and only the rules with those keywords are evaluated. Only detections are shuffled, never the texts.
"""

import re
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions import sql
from lotline.llm.batches import sanitize_text
from lotline.llm.grouping import deduplicate_by_key

# Phrases that are always reported, regardless of overlapping matches.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_PRIORITY, BASE_CONFIDENCE = 0, 0.5

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_KEYWORD = re.compile(r"(?:^|(?<= )|(?<=\)\?))<([\w|]+)>(?=$| |\(\?: )")
_PATTERN_MACROS = {
    "{license}": "licen[cs]e",
    "{v}": "(?:version |ver |v ?)?",
    "{skip}": "(?: [^ ]+){0,8}?",
    "{later}": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "{spdx}": "spdx license identifier",
    "{nc}": "non ?commercial",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{sa}": "share ?alike",
}


class LicenseRule(NamedTuple):
    """A regex over normalized words, evaluated only if the text contains one of ``keywords``."""

    label: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse rules in the format described in ``license_rules.txt``. The last tier has priority 1."""
    lines = [
        line
        for line in map(str.strip, text.splitlines())
        if line and not line.startswith("#")
    ]
    rules = []
    priority = 1 + sum(line.startswith("[") for line in lines)
    confidence = 1.0
    for line in lines:
        if line.startswith("["):
            priority = priority - 1
            confidence = float(line.strip("[]").split()[1])
            continue
        label, pattern = line.split(maxsplit=1)
        keywords = _KEYWORD.findall(pattern)
        if len(keywords) != 1:
            raise ValueError(f"a rule needs one keyword that is a whole word: {line}")
        pattern = re.sub(
            r"\{[a-z]+\}",
            lambda macro: _PATTERN_MACROS[macro[0]],
            _KEYWORD.sub(r"(?:\1)", pattern),
        )
        rules.append(
            LicenseRule(
                label, priority, confidence, tuple(keywords[0].split("|")), pattern
            )
        )
    return rules


def load_default_rules() -> list[LicenseRule]:
    """Load the rules bundled with the package."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def detect_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return one row per rule or base phrase match, with its ``label`` and word span ``[start, end)``.

    A rule match is ``suppressed`` if it overlaps a higher-priority match or is contained in one of
    equal priority; for identical spans, the earlier rule takes precedence. Base phrases neither
    suppress nor are suppressed. A document with no matches yields one row with its ``n_words`` and
    null match fields. Rows with a null id are dropped, duplicate ids count once, null text has
    zero words, and other columns are ignored.
    """
    base = [
        LicenseRule(label, BASE_PRIORITY, BASE_CONFIDENCE, (p.split()[0],), p)
        for p, label in BASE_PHRASES.items()
    ]
    rules = [*(load_default_rules() if rules is None else rules), *base]
    matches = _find_matches(
        deduplicate_by_key(docs.select("doc_id", "text")), rules
    ).repartition("doc_id")
    end = F.sum(F.col("skipped") + F.col("length")).over(
        Window.partitionBy("doc_id", "rule").orderBy("number")
    )
    spans = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    return spans.select(
        *("doc_id", "n_words", "label", "start", "end", "confidence"),
        (F.col("priority") == BASE_PRIORITY).alias("is_base"),
        _is_suppressed({rule.priority for rule in rules} - {BASE_PRIORITY}).alias(
            "suppressed"
        ),
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Aggregate the output of :func:`detect_licenses` to one row per document.

    ``n_base`` counts base phrase matches, ``first_word`` and ``last_word`` are their minimum and maximum
    start positions, and ``base_labels`` lists their labels. ``labels`` also includes unsuppressed rule
    matches, and ``score`` is the highest confidence of any unsuppressed match, or 0 if there is none.
    """

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    base_start = F.when(F.col("is_base"), F.col("start"))
    not_suppressed = ~F.col("suppressed")
    return (
        detect_licenses(docs, rules)
        .groupBy("doc_id", "n_words")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            collect_labels(F.col("is_base")).alias("base_labels"),
            collect_labels(not_suppressed).alias("labels"),
            F.coalesce(
                F.max(F.when(not_suppressed, F.col("confidence"))), F.lit(0.0)
            ).alias("score"),
        )
    )


def _find_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, with its ``length`` and the words ``skipped`` since the rule's previous match."""

    def count_words(words: Column) -> Column:
        return (
            F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))
        ).cast("long")

    def extract_matches(rule: Column) -> Column:
        gaps = F.split("words", rule.pattern)
        pairs = F.arrays_zip(
            F.regexp_extract_all("words", rule.pattern, 0).alias("match"),
            gaps.alias("before"),
        )
        return F.transform(
            F.filter(pairs, lambda pair: pair.match.isNotNull()),
            lambda pair, match_index: F.struct(
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
                match_index.alias("number"),
                count_words(pair.before).alias("skipped"),
                count_words(pair.match).alias("length"),
            ),
        )

    # Normalize so that exactly one space precedes each word and the text ends with a space.
    lowercased = F.translate(sanitize_text(), _LETTERS.upper(), _LETTERS)
    words = F.regexp_replace(
        F.concat(F.lit(" "), lowercased, F.lit(" ")), _SEPARATORS, " "
    )
    keywords = F.expr(
        sql.array(
            map(sql.text, sorted({word for rule in rules for word in rule.keywords}))
        )
    )
    normalized_df = docs.select("doc_id", words.alias("words")).withColumns(
        {
            "n_words": count_words(F.col("words")) - 1,
            "keywords": F.array_intersect(F.split("words", " "), keywords),
        }
    )
    candidate_rules = F.filter(
        _rules_to_array(rules), lambda rule: F.arrays_overlap(rule.keywords, "keywords")
    )
    matches = F.when(
        F.size("keywords") > 0, F.flatten(F.transform(candidate_rules, extract_matches))
    )
    return normalized_df.select("doc_id", "n_words", F.inline_outer(matches))


def _rules_to_array(rules: Sequence[LicenseRule]) -> Column:
    """Convert the rules to a literal array of structs."""
    return F.expr(
        sql.array(
            f"struct({rule_index} AS rule, {sql.text(rule.label)} AS label, {rule.priority} AS priority, "
            f"double({rule.confidence}) AS confidence, {sql.array(map(sql.text, rule.keywords))} AS keywords, "
            f"{sql.text(f' (?:{rule.pattern})(?= )')} AS pattern)"
            for rule_index, rule in enumerate(rules)
        )
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed matches using forward and backward windows per document, which avoids a self-join."""
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    preceding = doc_window.orderBy("start", F.desc("end"), "rule")
    following = doc_window.orderBy(F.desc("start"), "end", F.desc("rule"))
    priority = F.col("priority")
    start = F.col("start")
    end = F.col("end")
    suppressed = F.lit(False)
    for level in sorted(priorities):
        is_contained = F.max(F.when(priority == level, end)).over(preceding) >= end
        overlaps_left = F.max(F.when(priority > level, end)).over(preceding) > start
        overlaps_right = F.min(F.when(priority > level, start)).over(following) < end
        suppressed |= (priority == level) & (
            is_contained | overlaps_left | overlaps_right
        )
    return F.coalesce(suppressed, F.lit(False))
