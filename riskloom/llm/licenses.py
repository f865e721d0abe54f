"""Licence detection for a file tree, using each file's own notice or the nearest licence file.

Passages of legal text are matched to templates by cosine similarity of sparse TF-IDF vectors. The
whole text is scanned, since notices appear in footers as often as in headers.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.functions.names import literal
from riskloom.llm.batches import map_texts
from riskloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from riskloom.operators.joins import skewed_join
from riskloom.sources.storage import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_LEGAL_TEXT_PATTERN = (
    "(?i)licen[cs]|rights reserved|permission|redistribut|public domain"
    "|(released|distributed) under"
)
_COMMENT_MARKERS = re.compile(r"(?m)^[ \t/*#;%!<>-]+|\r")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=\D)")
_TERM = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_VERSION_PADDING = re.compile(r"v(?:ersion|\.)? ?(?=\d)|(?<=\d)\.0\b")


class LicenseMatch(NamedTuple):
    """A detected licence. Matches compare in field order, so more informative ones rank higher."""

    grants: bool
    """False for a bare "All rights reserved" notice, which also precedes many licence texts."""
    evidence: float
    similarity: float
    license: str


class LicenseMatcher:
    """Match text to licence templates using an inverted index of their TF-IDF vectors."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
    ) -> None:
        self._licenses = [license_id for license_id, _ in templates]
        self._min_similarity = min_similarity
        licenses_by_term = defaultdict(set)
        for license_id, template in templates:
            for term in _extract_terms(template):
                licenses_by_term[term].add(license_id)
        n_licenses = len(set(self._licenses))
        self._rarity = {
            term: math.log((n_licenses + 1) / len(licenses_by_term[term]))
            for term in licenses_by_term
        }
        self._unknown_rarity = math.log(n_licenses + 1) / 2

        self._lengths = []
        self._postings = defaultdict(list)
        for template_idx, (_, template) in enumerate(templates):
            vector = self.vector(template)
            self._lengths.append(math.hypot(*vector.values()))
            for term, weight in vector.items():
                self._postings[term].append(
                    (template_idx, weight / self._lengths[template_idx])
                )

    def vector(self, passage: str) -> dict[str, float]:
        """Return the passage's TF-IDF vector, using sublinear TF and IDF computed over licences.

        Out-of-vocabulary terms, such as a copyright holder's name, get half the maximum IDF.
        """
        return {
            term: (1 + math.log(count)) * self._rarity.get(term, self._unknown_rarity)
            for term, count in Counter(_extract_terms(passage)).items()
        }

    def match(self, text: str) -> LicenseMatch | None:
        """Return the highest-ranked match across the text's legal passages, or None."""
        return max(
            filter(None, map(self._nearest, set(_extract_legal_passages(text)))),
            default=None,
        )

    def _nearest(self, passage: str) -> LicenseMatch | None:
        vector = self.vector(passage)
        dot_products = defaultdict(float)
        for term, weight in vector.items():
            for template_idx, template_weight in self._postings.get(term, ()):
                dot_products[template_idx] += weight * template_weight
        if not dot_products:
            return None
        best_idx = max(sorted(dot_products), key=dot_products.get)
        cosine = min(dot_products[best_idx] / math.hypot(*vector.values()), 1.0)
        if cosine < self._min_similarity:
            return None
        license_id = self._licenses[best_idx]
        return LicenseMatch(
            license_id != ALL_RIGHTS_RESERVED,
            cosine * self._lengths[best_idx],
            cosine,
            license_id,
        )


def scan_licenses(files: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Scan each file's `text` and return its `doc_id`, `path` and effective `license`.

    A file's own notice takes precedence. Otherwise it inherits from the nearest ancestor directory
    with licence files, such as LICENSE or COPYING; `inherited_from` is that directory. Multiple
    licences in one directory are joined with OR. A licence file that matches no template yields
    NOASSERTION and still overrides those in parent directories. `similarity` is the cosine
    similarity to the template, and `origin` is `license_file`, `notice`, `inherited`, or `none`
    when the licence is null.

    Null or empty text has no notice, and a null path inherits nothing. Consecutive slashes are
    treated as one. Each input row yields one output row, so null and duplicate IDs are preserved.
    """
    scanned_df = materialize(_detect_file_licenses(files, matcher or LicenseMatcher()))
    directory_licenses = (
        scanned_df.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            expr("array_join(sort_array(collect_set(license)), ' OR ') AS granted"),
            F.min("similarity").alias("grant_similarity"),
        )
    )
    ancestors = materialize(
        scanned_df.select("directory").dropna().distinct()
    ).selectExpr(
        "directory",
        """posexplode(transform(
            sequence(1, size(split(directory, '/')) - 1),
            n -> substring_index(directory, '/', n) || '/'
        )) AS (depth, ancestor)""",
    )
    inherited_licenses = (
        skewed_join(ancestors, directory_licenses, ["ancestor"])
        .filter("granted IS NOT NULL")
        .groupBy("directory")
        .agg(
            expr(
                "max_by(struct(ancestor, granted, grant_similarity), depth) AS nearest"
            )
        )
        .select("directory", "nearest.*")
    )
    return skewed_join(scanned_df, inherited_licenses, ["directory"]).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, granted) AS license",
        "if(license IS NULL, grant_similarity, similarity) AS similarity",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'notice'
            WHEN granted IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "if(license IS NULL, ancestor, NULL) AS inherited_from",
    )


def _detect_file_licenses(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Detect each file's own licence and add its `directory`, with leading and trailing slashes."""

    def scan_batch(batch: pa.RecordBatch) -> list:
        legal_text_mask = pc.match_substring_regex(
            batch["text"], _LEGAL_TEXT_PATTERN
        ).to_pylist()
        matches = [
            matcher.match(text.as_py()) if has_legal_text else None
            for text, has_legal_text in zip(batch["text"], legal_text_mask)
        ]
        return [
            batch["doc_id"],
            batch["path"],
            [match and match.license for match in matches],
            [match and match.similarity for match in matches],
        ]

    ddl = "doc_id long, path string, recognised string, similarity double"
    return map_texts(files, ["doc_id", "path"], scan_batch, ddl).selectExpr(
        *("doc_id", "path", "similarity"),
        f"coalesce(path RLIKE {literal(_LICENSE_FILE_PATTERN)}, false) AS is_license_file",
        f"coalesce(recognised, if(is_license_file, '{UNRECOGNISED}', NULL)) AS license",
        "regexp_replace('/' || path, '/+([^/]*$)?', '/') AS directory",
    )


def _extract_legal_passages(text: str) -> Iterator[str]:
    """Yield the sentences, lines, paragraphs and contiguous blocks that contain legal text."""
    has_legal_text = re.compile(_LEGAL_TEXT_PATTERN).search
    cleaned_text = _COMMENT_MARKERS.sub("", text)
    for separator in ("\n\n", "\n"):
        block = []
        for part in [*cleaned_text.split(separator), ""]:
            if has_legal_text(part):
                block.append(part)
                yield part
                yield from filter(has_legal_text, _SENTENCE_END.split(part))
            elif block:
                yield separator.join(block)
                block = []


def _extract_terms(passage: str) -> list[str]:
    """Tokenize a passage into words and version numbers.

    `GPLv3`, `GPL-3.0` and `GPL version 3` normalize to the same terms.
    """
    return _TERM.findall(
        _VERSION_PADDING.sub(" ", passage.lower().replace("licenc", "licens"))
    )
