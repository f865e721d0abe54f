"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020) under a corpus-trained model.

A document's score is the sum of each token's log-probability given its left and right context. The
probability uses a class-based factorisation (Goodman, 2001): a window network predicts the token's
class, and corpus counts give the token's probability within that class. The most frequent tokens
each have their own class, and the rest are classified by their two-character suffix. This gives
every corpus token its own probability without a softmax over the full vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr

from riskloom.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    build_list_array,
    map_texts,
    sum_vectors,
)
from riskloom.llm.tokens import hash_strings, split_tokens
from riskloom.llm.window_network import WindowNetwork, ContextWindows
from riskloom.sources.storage import materialize

_SUFFIX_BUCKETS = 1024
_SLICE_BYTES = 4 << 20
_SYMBOL_BYTES = 1 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters."""

    radius: int = 2
    embedding: int = 8
    hidden: int = 32
    token_symbols: int = 1024
    """Number of most frequent tokens with their own embedding. Others use their suffix embedding."""
    token_classes: int = 24
    ending_classes: int = 40
    head_tokens: int = 1 << 18
    """Number of token counts serialized with the tasks. The rest are looked up by a shuffle join."""
    shard_tokens: int = 1 << 20
    syncs: int = 6
    """Weight averaging rounds per epoch. Shards of `shard_tokens` tokens train independently."""
    epochs: int = 1
    batch_size: int = 1024
    learning_rate: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class HeadVocabulary:
    """Sorted hashes of the most frequent tokens, with their counts and frequency ranks."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    token_symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash, network input symbol and count (0 if not in the head)."""
        hashes, suffix_buckets = _hash_words_and_suffixes(words)
        positions = self.hashes.searchsorted(hashes)
        matched = np.flatnonzero(positions < len(self.hashes))
        matched = matched[self.hashes[positions[matched]] == hashes[matched]]
        counts = np.zeros(len(words))
        ranks = np.full(len(words), self.token_symbols)
        counts[matched], ranks[matched] = (
            self.counts[positions[matched]],
            self.ranks[positions[matched]],
        )
        symbols = 1 + np.where(
            ranks < self.token_symbols, _SUFFIX_BUCKETS + ranks, suffix_buckets
        )
        return hashes, symbols.astype(np.uint16), counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and a materialized DataFrame of corpus counts per `token` hash."""

    counts: DataFrame
    head: HeadVocabulary
    class_sizes: np.ndarray
    """Corpus token count per class, plus one to account for unseen tokens."""
    network: WindowNetwork
    weights: np.ndarray
    corpus: DataFrame
    """The training documents, already tokenised."""


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Compute token counts and train the model on every token in the `text` column.

    Documents are sharded by a hash of `doc_id` and text, so the model depends only on the data and
    settings, not on the cluster or partitioning. A corpus with no tokens yields a uniform model.
    """
    counts = materialize(_count_tokens(docs))
    top_tokens = _most_frequent_tokens(counts, settings.head_tokens)
    hashes, suffix_buckets, head_counts = (
        top_tokens[name].to_numpy() for name in ("token", "ending", "n")
    )
    order = np.argsort(hashes)
    head = HeadVocabulary(
        hashes[order], head_counts[order], order, settings.token_symbols
    )

    suffix_to_class = (
        settings.token_classes + np.arange(_SUFFIX_BUCKETS) % settings.ending_classes
    )
    class_sizes = np.ones(settings.token_classes + settings.ending_classes)
    for suffix_bucket, token_count in counts.groupBy("ending").sum("n").collect():
        class_sizes[suffix_to_class[suffix_bucket]] += token_count
    token_to_class = suffix_to_class[suffix_buckets[: settings.token_symbols]]
    for rank in range(min(settings.token_classes, len(token_to_class))):
        class_sizes[[token_to_class[rank], rank]] += (
            -head_counts[rank],
            head_counts[rank],
        )
        token_to_class[rank] = rank

    symbol_to_class = np.concatenate([[0], suffix_to_class, token_to_class])
    network = WindowNetwork(
        symbol_to_class,
        len(class_sizes),
        settings.radius,
        settings.embedding,
        settings.hidden,
    )
    weights = network.initial_weights(class_sizes / class_sizes.sum(), settings.seed)
    num_shards = -(-int(class_sizes.sum()) // settings.shard_tokens)
    num_syncs = min(settings.syncs, num_shards)
    sharded_docs = _encode_documents(
        docs, head, class_sizes[symbol_to_class]
    ).selectExpr(
        "*", f"pmod(draw, {num_shards}) AS shard", f"int(shard % {num_syncs}) AS sync"
    )
    corpus = materialize(sharded_docs, partition_by=["sync"])
    for step in range(settings.epochs * num_syncs):
        step_docs = corpus.filter(f"sync = {step % num_syncs}").select(
            "shard", "draw", "symbols"
        )
        weights = _train_shards(step_docs, network, weights, settings, step)
    return LanguageModel(counts, head, class_sizes, network, weights, corpus)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, the total `log_likelihood` and the `perplexity` for each `doc_id`.

    Uses natural logarithms. Unseen tokens are given a count of 1. A null or blank text has no
    tokens, a log-likelihood of 0 and a null perplexity. Rows with the same id, including null, are
    aggregated into one document.
    """
    symbol_class_sizes = model.class_sizes[model.network.class_of_symbol]
    return _score(
        materialize(_encode_documents(docs, model.head, symbol_class_sizes)), model
    )


def score_corpus(model: LanguageModel) -> DataFrame:
    """Score the training documents as `score_documents` would, without re-reading the source."""
    return _score(model.corpus, model)


def _score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    network, weights = model.network, model.weights

    @arrow_udf("double")
    def class_log_likelihood(packed_symbols: pa.Array) -> pa.Array:
        sums = []
        for row_slice in slice_by_bytes(packed_symbols, _SYMBOL_BYTES):
            windows, offsets = _unpack_windows(
                packed_symbols[row_slice], network.radius
            )
            log_probs_by_doc = np.split(
                network.log_probabilities(weights, windows), offsets[1:-1]
            )
            sums += [log_probs.sum() for log_probs in log_probs_by_doc]
        return pa.array(sums, pa.float64())

    # Tail tokens were encoded with a count of 1, so join in their actual counts. They are rare, so
    # the join has no hot keys.
    tail_terms = (
        encoded.selectExpr("doc_id", "explode(tail) AS token")
        .join(model.counts.filter("n > 1"), "token")
        .selectExpr("doc_id", "0L AS n_tokens", "ln(n) AS log_likelihood")
    )
    base_terms = (class_log_likelihood("symbols") + col("within_classes")).alias(
        "log_likelihood"
    )
    return (
        encoded.select("doc_id", "n_tokens", base_terms)
        .union(tail_terms)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_tokens", "log_likelihood")))
        .selectExpr("*", "exp(-try_divide(log_likelihood, n_tokens)) AS perplexity")
    )


def _hash_words_and_suffixes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the hash bucket of its two-character suffix."""
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    buckets = (hash_strings(suffixes.dictionary) % np.uint64(_SUFFIX_BUCKETS)).astype(
        np.int32
    )
    return hash_strings(words).view(np.int64), buckets[suffixes.indices.to_numpy()]


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        tokens = split_tokens(batch["text"])
        return [*_hash_words_and_suffixes(tokens.vocabulary), np.bincount(tokens.ids)]

    partial_counts = map_texts(
        docs, [], count_batch, "token long, ending int, n long", _SLICE_BYTES
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n"))


def _most_frequent_tokens(counts: DataFrame, size: int) -> pa.Table:
    """Return the top `size` tokens, pre-filtered by a count histogram so tasks emit few candidates."""
    min_count, num_candidates = 0, 0
    histogram = counts.groupBy(expr("length(bin(n))")).count().collect()
    for bit_length, bin_size in sorted(histogram, reverse=True):
        if num_candidates < size:
            min_count = 1 << (bit_length - 1)
            num_candidates = num_candidates + bin_size
    return (
        counts.filter(f"n >= {min_count}")
        .orderBy(desc("n"), "token")
        .limit(size)
        .toArrow()
    )


def _encode_documents(
    docs: DataFrame, head: HeadVocabulary, symbol_class_sizes: np.ndarray
) -> DataFrame:
    """Encode each text as packed symbols, a within-class log-likelihood and its tail token hashes."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        tokens = split_tokens(batch["text"])
        hashes, symbols, counts = head.look_up(tokens.vocabulary)
        within_class_log_probs = np.log(
            np.maximum(counts, 1) / symbol_class_sizes[symbols]
        )
        ids_by_doc = np.split(tokens.ids, tokens.bounds[1:-1])
        is_tail = counts == 0
        tail_positions = np.flatnonzero(is_tail.take(tokens.ids))
        return [
            *(batch["doc_id"], batch["draw"], tokens.lengths),
            [symbols.take(ids).tobytes() for ids in ids_by_doc],
            [within_class_log_probs.take(ids).sum() for ids in ids_by_doc],
            build_list_array(
                hashes[tokens.ids[tail_positions]],
                np.diff(tail_positions.searchsorted(tokens.bounds)),
            ),
        ]

    base_schema = (
        "doc_id long, draw long, n_tokens long, symbols binary, within_classes double"
    )
    columns = ["doc_id", "xxhash64(doc_id, text) AS draw"]
    return map_texts(
        docs, columns, encode_batch, f"{base_schema}, tail array<long>", _SLICE_BYTES
    )


def _unpack_windows(
    packed_symbols: pa.Array | pa.ChunkedArray, radius: int
) -> tuple[ContextWindows, np.ndarray]:
    """Return the context windows and document offsets for texts packed as uint16 symbols."""
    buffers = packed_symbols.to_pylist()
    offsets = lengths_to_offsets([len(buffer) // 2 for buffer in buffers])
    return (
        ContextWindows(np.frombuffer(b"".join(buffers), np.uint16), offsets, radius),
        offsets,
    )


def _train_shards(
    corpus: DataFrame,
    network: WindowNetwork,
    weights: np.ndarray,
    settings: ModelSettings,
    step: int,
) -> np.ndarray:
    """Train a copy of the weights on each shard and return their average, weighted by token count."""
    learning_rate = settings.learning_rate / (1 + step) ** 0.5

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        windows, offsets = _unpack_windows(
            shard.sort_by("draw")["symbols"], network.radius
        )
        seed = [settings.seed, step, key[0].as_py()]
        trained_weights = network.train(
            weights, windows, learning_rate, settings.batch_size, seed
        )
        return pa.table(
            {"step": [step], "vector": [np.append(trained_weights, 1.0) * offsets[-1]]}
        )

    shard_weights = corpus.groupBy("shard").applyInArrow(
        train_shard, "step long, vector array<double>"
    )
    for _, (*weighted_sums, total_tokens) in sum_vectors(
        shard_weights, "step"
    ).collect():
        if total_tokens:
            return (np.array(weighted_sums) / total_tokens).astype(np.float32)
    return weights
