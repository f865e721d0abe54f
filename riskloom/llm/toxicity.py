"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Each word that matches a lexicon term adds evidence: the probability that the term is abusive, times
the term's fuzzy match weight if the word is misspelled, times the score of its context window. A
logistic regression on the total evidence and its density converts it to a probability.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr, xxhash64

from riskloom.functions.names import literal
from riskloom.llm.batches import map_texts, text_score_column
from riskloom.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from riskloom.llm.tokens import Tokens, hash_strings, splitmix64, split_tokens
from riskloom.runtime import collect_bounded
from riskloom.sources.storage import materialize

MAX_LABELLED_ROWS = 50_000
EXPECTED_TERMS = 200
THRESHOLD = 0.5

# Cues that a term is quoted, reported or directed at someone (English, German, French, Spanish).
QUOTATION_MARKS = '" “ ” „ « »'.split()
REPORTING_WORDS = """
    said says called calls calling wrote quoted word words term slur insult
    sagte nannte schrieb wort begriff dit appelé écrit mot terme dijo llamó escribió palabra término
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dein ihr tu toi vous tú eres usted".split()
)
QUOTED, REPORTED, ADDRESSED = 0.15, 0.4, 2.0
CUE_WINDOW = 5
QUOTATION_WINDOW = 40

_OBFUSCATION_CHARS = b"*@$!"
_TERM_TOXIC_RATE = 0.95
_MIN_TERM_PROBABILITY = 0.5
_STEM_LENGTH = 5
_STEMS_PER_TERM = 0.02
_PRIOR_FUZZY_WEIGHT = 0.8
_PRIOR_COEFFICIENTS = (-5.0, 3.0, 2.0)
_MAX_SPELLING_VARIANTS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms, an allowlist of similar benign words, and logistic regression coefficients."""

    terms: Sequence[str]
    lexicon: FuzzyLexicon
    probabilities: np.ndarray
    trust_in_misspellings: np.ndarray
    ordinary_words: pa.Array
    curve: Sequence[float] = _PRIOR_COEFFICIENTS

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.features(texts) @ np.asarray(self.curve))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a row per text: intercept, log1p(evidence) and log1p(evidence per 100 tokens)."""
        tokens = split_tokens(texts, _OBFUSCATION_CHARS)
        weights = self._word_weights(tokens.vocabulary)
        matches = np.flatnonzero((weights > 0).take(tokens.ids))
        rows = tokens.bounds.searchsorted(matches, "right") - 1
        match_scores = weights[tokens.ids[matches]] * _context_scores(
            tokens, matches, rows
        )
        evidence = np.bincount(rows, match_scores, len(texts))
        density = 100 * evidence / (tokens.lengths + 20)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(evidence), np.log1p(density)]
        )

    def _word_weights(self, words: pa.Array) -> np.ndarray:
        term_ids, edit_distances = self.lexicon.match(words)
        matched = np.flatnonzero(term_ids != NO_TERM)
        confidence = np.where(
            edit_distances[matched] > 0,
            self.trust_in_misspellings[term_ids[matched]],
            1.0,
        )
        confidence[_is_in(words.take(matched), self.ordinary_words)] = 0.0
        weights = np.zeros(len(words))
        weights[matched] = self.probabilities[term_ids[matched]] * confidence
        return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    expected_terms: int = EXPECTED_TERMS,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a 0/1 `toxic` label in `labels`.

    At most `max_labelled_rows` labels are used, sampled by a hash of the id. Null ids and labels
    are ignored, and an id with conflicting labels counts as toxic. `expected_terms` is the prior
    estimate of the number of abusive words in the vocabulary. `known_terms` are treated as abusive
    regardless of the labels, and make up the entire lexicon if either class has no examples.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    word_counts = materialize(_word_counts(labelled_docs))
    vocab_size, toxic_total, clean_total = word_counts.selectExpr(
        "count(1)", "sum(toxic)", "sum(clean)"
    ).first()
    base_odds = toxic_total / clean_total if toxic_total and clean_total else 0.0

    terms = dict.fromkeys((term.lower() for term in known_terms), 1.0)
    if base_odds:
        terms = (
            _learn_terms(word_counts, base_odds, min(expected_terms / vocab_size, 0.01))
            | terms
        )
    model = _fit_spelling_variants(terms, word_counts, base_odds)
    return (
        replace(model, curve=_fit_logistic_regression(model, labelled_docs))
        if base_odds
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full `text` is toxic.

    Null and empty texts get the same score as any text with no evidence. Rows are scored
    independently, so null and duplicate ids are passed through unchanged.
    """
    return docs.select("doc_id", text_score_column(model.score).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score below `threshold`, keeping all columns. Requires no shuffle."""
    return docs.filter(text_score_column(model.score) < threshold)


def _context_scores(
    tokens: Tokens, matches: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a multiplier per match: low if quoted or reported, high if directed at someone."""
    starts = tokens.bounds[rows]
    ends = tokens.bounds[rows + 1]

    def find_positions(words: Collection[str]) -> np.ndarray:
        return np.flatnonzero(
            _is_in(tokens.vocabulary, pa.array(words)).take(tokens.ids)
        )

    def count_in_window(
        cue_positions: np.ndarray, before: int | np.ndarray, after: int
    ) -> np.ndarray:
        first = cue_positions.searchsorted(np.maximum(matches - before, starts))
        return cue_positions.searchsorted(np.minimum(matches + after + 1, ends)) - first

    quotes = find_positions(QUOTATION_MARKS)
    has_open_quote = (count_in_window(quotes, matches - starts, 0) % 2 == 1) & (
        count_in_window(quotes, QUOTATION_WINDOW, 0) > 0
    )
    is_quoted = has_open_quote & (count_in_window(quotes, 0, QUOTATION_WINDOW) > 0)
    is_reported = (
        count_in_window(find_positions(REPORTING_WORDS), CUE_WINDOW, CUE_WINDOW) > 0
    )
    is_addressed = (
        count_in_window(find_positions(SECOND_PERSON_WORDS), CUE_WINDOW, CUE_WINDOW) > 0
    )
    return (
        QUOTED**is_quoted
        * REPORTED**is_reported
        * ADDRESSED ** (is_addressed & ~is_quoted & ~is_reported)
    )


def _word_counts(labelled_docs: DataFrame) -> DataFrame:
    """Count each word's `clean` document frequency and its distinct contexts in `toxic` documents.

    A context is the pair of tokens around a word's first occurrence in a document. Counting distinct
    contexts stops duplicates and near-duplicates of one toxic text from making all its words look
    abusive.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        tokens = split_tokens(batch["text"], _OBFUSCATION_CHARS)
        vocab_size = len(tokens.vocabulary)
        rows = tokens.rows()
        first_positions = np.unique(rows * vocab_size + tokens.ids, return_index=True)[
            1
        ]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows[first_positions]]
        clean_counts = np.bincount(
            tokens.ids[first_positions[~is_toxic]], minlength=vocab_size
        )
        toxic_positions = first_positions[is_toxic]
        clean_word_ids = np.flatnonzero(clean_counts)

        padded_hashes = np.insert(
            hash_strings(tokens.vocabulary)[tokens.ids], tokens.bounds, 0
        )
        prev_positions = toxic_positions + rows[toxic_positions]
        contexts = (
            splitmix64(padded_hashes[prev_positions])
            ^ padded_hashes[prev_positions + 2]
        ).view(np.int64)
        return [
            tokens.vocabulary.take(
                np.concatenate([tokens.ids[toxic_positions], clean_word_ids])
            ),
            pa.concat_arrays(
                [pa.array(contexts), pa.nulls(len(clean_word_ids), pa.int64())]
            ),
            np.concatenate(
                [np.zeros(len(toxic_positions), np.int64), clean_counts[clean_word_ids]]
            ),
        ]

    return (
        map_texts(
            labelled_docs,
            ["toxic"],
            count_batch,
            "word string, context long, clean long",
        )
        .groupBy("word")
        .agg(count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _learn_terms(
    word_counts: DataFrame, base_odds: float, prior: float
) -> dict[str, float]:
    """Return the likely abusive terms with their posterior probabilities, highest first.

    Applies Bayes' rule, assuming that non-abusive words occur in toxic documents at `base_odds`. A
    word that appears in no clean document can also use the pooled counts of all words with the same
    stem, so a term is detected even if each of its inflections is rare.
    """
    toxic_log_ratio = math.log(_TERM_TOXIC_RATE * (1 + base_odds) / base_odds)
    clean_log_ratio = math.log((1 - _TERM_TOXIC_RATE) * (1 + base_odds))
    evidence_expr = (
        f"{literal(toxic_log_ratio)} * toxic + {literal(clean_log_ratio)} * clean"
    )
    scored_words = word_counts.filter(r"word RLIKE '\\p{L}'").selectExpr(
        "*", f"{evidence_expr} AS own", f"left(word, {_STEM_LENGTH}) AS stem"
    )
    stem_scores = scored_words.groupBy("stem").agg(F.sum("own").alias("pooled"))
    best_evidence_expr = (
        f"if(clean = 0, greatest(own, pooled + ln({_STEMS_PER_TERM})), own)"
    )
    likely_terms = (
        scored_words.filter("toxic > 0")
        .join(stem_scores, "stem")
        .selectExpr(
            "word",
            f"(1 + tanh((ln({literal(prior)}) + {best_evidence_expr}) / 2)) / 2 AS probability",
        )
        .filter(f"probability >= {_MIN_TERM_PROBABILITY}")
    )
    rows = collect_bounded(likely_terms, "abusive terms")
    return dict(sorted(rows, key=lambda row: (-row.probability, row.word)))


def _fit_spelling_variants(
    terms: dict[str, float], word_counts: DataFrame, base_odds: float
) -> ToxicityModel:
    """Allowlist benign spelling variants and fit each term's fuzzy match weight from the rest."""
    lexicon = FuzzyLexicon(list(terms))
    term_array = pa.array(list(terms), pa.string())

    def find_variants(batch: pa.RecordBatch) -> list:
        term_ids = lexicon.match(batch["text"])[0]
        is_variant = (term_ids != NO_TERM) & ~_is_in(batch["text"], term_array)
        return [*batch.filter(is_variant).columns, term_ids[is_variant]]

    texts = word_counts.withColumnRenamed("word", "text")
    schema = "toxic long, clean long, word string, term int"
    variants = map_texts(texts, ["toxic", "clean"], find_variants, schema)
    benign_words = []
    counts = np.zeros((len(terms), 2))
    for row in collect_bounded(
        variants, "near spellings of terms", _MAX_SPELLING_VARIANTS
    ):
        if row.clean > 1:
            benign_words.append(row.word)
        else:
            counts[row.term] += row.toxic, row.clean
    toxic, clean = counts.T
    fuzzy_weights = (np.maximum(toxic - base_odds * clean, 0) + _PRIOR_FUZZY_WEIGHT) / (
        toxic + clean + 1
    )
    probabilities = np.array(list(terms.values()))
    allowlist = pa.array(benign_words, pa.string())
    return ToxicityModel(list(terms), lexicon, probabilities, fuzzy_weights, allowlist)


def _fit_logistic_regression(
    model: ToxicityModel, labelled_docs: DataFrame
) -> list[float]:
    """Fit the coefficients by damped Newton steps, with a unit normal prior around the defaults.

    Rows are grouped by rounded feature values, so only a small histogram is collected to the driver.
    """

    def extract_features(batch: pa.RecordBatch) -> list:
        return [*model.features(batch["text"]).round(1).T, batch["toxic"]]

    schema = "constant double, amount double, density double, toxic double"
    features_df = map_texts(labelled_docs, ["toxic"], extract_features, schema)
    histogram = np.array(
        collect_bounded(
            features_df.groupBy(features_df.columns).count(), "feature values"
        )
    )
    features = histogram[:, :3]
    labels = histogram[:, 3]
    counts = histogram[:, 4]
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (counts * (predicted - labels))
            + coefficients
            - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return coefficients.tolist()


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set.cast(words.type)).to_numpy(zero_copy_only=False)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
