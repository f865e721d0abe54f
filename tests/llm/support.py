"""Synthetic test data and brute-force reference implementations of several operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow.parquet as pq


def random_text(num_words: int, seed: int) -> str:
    """Generate a text of random words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(num_words)
    )


LONG_TEXT = random_text(60_000, -1) + " " + "z" * 100_000
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r"),
    (4, LONG_TEXT),
    (5, "the very same row comes twice here"),
    (5, "the very same row comes twice here"),
    (None, "a text without any id"),
    (-7, "«Größe» — 漢字 😀 \x00 İ"),
]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_duplicate_groups(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 0 < threshold_pct * max(len(x), len(y)) <= 100 * min(len(x), len(y))
        and (100 + threshold_pct) * len(x & y) >= threshold_pct * (len(x) + len(y))
    ]
    return reference_connected_components(shingle_sets, edges)


def reference_remove_repeated_lines(
    texts: Sequence[str], corpus: Sequence[str], min_documents: int
) -> list[str]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(
        x for text in corpus for x in set(map(normalize, text.split("\n"))) if x
    )
    return [
        "\n".join(
            x for x in text.split("\n") if doc_counts[normalize(x)] < min_documents
        )
        for text in texts
    ]
