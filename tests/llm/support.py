"""Synthetic text and reference implementations of shared steps for the corpus operator tests."""

import random
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r",
    "a",
    "\x00",
    "naïve 東京 \U0001f600 x y\x1cz",
    "ÄÖÜ İ K",
]
CLASHING_COLUMNS = "kept n_words secrets ids removed start count others a.b _place _spans _computed _trusted".split()

_SYLLABLES = "an be cho da el fü gi ho is jé ku lo mi ny or pa ré st".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edge_case_documents(frame: Callable[..., DataFrame]) -> DataFrame:
    """Build documents with a duplicate row, two texts sharing an id, a null id, and a row with only an id."""
    texts = [
        (1, prose(80, 1)),
        (1, prose(80, 1)),
        (2, prose(80, 2)),
        (2, prose(80, 3)),
        (None, prose(80, 4)),
    ]
    rows = [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in texts] + [
        (3, None, *[None] * len(CLASHING_COLUMNS))
    ]
    return frame(
        ", ".join(
            [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CLASHING_COLUMNS)]
        ),
        rows,
    ).coalesce(2)
