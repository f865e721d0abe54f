"""Incremental, reversible deduplication of lines that occur in many documents.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's key is its
128-bit hash after trimming ASCII whitespace and lowercasing ASCII letters. Blank lines have no key
and are never removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from riskloom.errors import DataError
from riskloom.functions.names import quoted
from riskloom.llm.batches import ddl_to_arrow_schema, lengths_to_offsets, map_texts
from riskloom.llm.cuckoo import BUCKET_BYTES, CuckooFilter
from riskloom.operators.joins import BROADCAST_BYTES, broadcast_if_small, skewed_join
from riskloom.sources.layered_tables import LayeredTable
from riskloom.sources.storage import (
    list_complete_dirs,
    mark_complete,
    materialize,
    save_table,
)

MIN_DOCUMENTS = 10
_KEY_COLUMNS = ["key_high", "key_low"]
_FILTERS_SCHEMA = "shard long, shards long, min_documents long, slots binary"
_MIN_SHARDS = 8
_MIN_BUCKETS_PER_SHARD = 1 << 4
_MAX_BUCKETS_PER_SHARD = 1 << 19
_ROW_KEY = ("coalesce(doc_id, 0) AS id", "xxhash64(text) AS text_hash")


@dataclass(frozen=True)
class LineIndex:
    """An incrementally updated index of document lines, stored under `path` on shared storage.

    A counts table holds the exact document frequency of each key. Keys that reach `min_documents`
    are also stored in cuckoo filters, sharded by key, which rule out nearly all other lines
    map-side. An update writes only the changed counts, and updates the filters with the keys that
    crossed the threshold in either direction. It becomes visible only once fully written.

    Every row counts as a document, including duplicate rows and rows with a null `doc_id`.
    """

    spark: SparkSession
    path: str
    min_documents: int = MIN_DOCUMENTS
    broadcast_bytes: int = BROADCAST_BYTES

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of each row's `text` to the index."""
        return self._update(docs, +1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove inserted documents. Lines that fall below the threshold are no longer dropped."""
        return self._update(docs, -1)

    def counts(self) -> DataFrame:
        """Return each key (`key_high`, `key_low`) with its `documents` count, if positive."""
        return (
            self._counts.read(self._version())
            .filter("documents > 0")
            .select(*_KEY_COLUMNS, "documents")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove repeated lines, returning each row's `doc_id`, `n_lines`, `text` and `dropped`.

        `dropped` lists each removed line with its position, so `restore_original_text` can rebuild
        the input. `text` is unchanged if no lines are removed, even if null, and empty if all are.
        """
        return self._split(docs.select("doc_id", "text")).selectExpr(
            "original.doc_id AS doc_id",
            "bigint(size(lines)) AS n_lines",
            "kept AS text",
            "transform(positions, at -> struct(at AS position, lines[at] AS line)) AS dropped",
        )

    def drop_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Remove repeated lines from `text`, keeping all columns. Drop rows that become blank."""
        columns = [
            f"kept AS {name}" if name.lower() == "text" else f"original.{quoted(name)}"
            for name in docs.columns
        ]
        keep_condition = r"size(positions) = 0 OR kept RLIKE '\\S'"
        return self._split(docs).filter(keep_condition).selectExpr(columns)

    def _update(self, docs: DataFrame, sign: int) -> "LineIndex":
        version = self._version(default=-1) + 1
        deltas = _count_documents_per_line(docs).selectExpr(
            *_KEY_COLUMNS, f"{sign} * documents AS change"
        )
        if version:
            deltas = materialize(deltas)
            changed_keys = broadcast_if_small(
                deltas.select(*_KEY_COLUMNS), self.broadcast_bytes
            )
            deltas = deltas.join(
                self.counts().join(changed_keys, _KEY_COLUMNS, "left_semi"),
                _KEY_COLUMNS,
                "left",
            )
        prev_count = "coalesce(documents, 0)" if version else "0L"
        columns = [
            *_KEY_COLUMNS,
            f"{prev_count} + change AS documents",
            f"{prev_count} AS documents_before",
        ]
        self._counts.write(
            version, deltas.selectExpr(*columns, f"{version} AS version")
        )

        counts = self._counts.read(version)
        changed_counts = counts.filter(f"version = {version}")
        if sign < 0 and not changed_counts.filter("documents < 0").isEmpty():
            raise DataError("some of the deleted documents were never inserted")
        filter_dir = self._filter_folder(version)
        if not (version and self._edit_filters(changed_counts, filter_dir)):
            self._build_filters(
                counts.filter(f"documents >= {self.min_documents}"), filter_dir
            )
        mark_complete(self.spark, filter_dir)
        return self

    def _edit_filters(self, changed_counts: DataFrame, filter_dir: str) -> bool:
        """Save filters updated with keys that crossed the threshold. Return False on overflow."""
        threshold = self.min_documents
        crossed_keys = changed_counts.filter(
            f"(documents >= {threshold}) != (documents_before >= {threshold})"
        )
        updates = crossed_keys.selectExpr(
            *_KEY_COLUMNS, f"documents >= {threshold} AS enters"
        )
        filters = self._filters()
        saved_filters = save_table(
            _update_filters(filters, updates, filters.count()), filter_dir
        )
        return saved_filters.filter("slots IS NULL").isEmpty()

    def _build_filters(self, repeated_keys: DataFrame, filter_dir: str) -> None:
        """Build and save new filters with at least one bucket per key, for nearly 4x capacity."""
        n_buckets = max(
            1 << repeated_keys.count().bit_length(),
            _MIN_SHARDS * _MIN_BUCKETS_PER_SHARD,
        )
        n_shards = max(_MIN_SHARDS, n_buckets // _MAX_BUCKETS_PER_SHARD)
        empty_filters = self.spark.range(n_shards).selectExpr(
            "id AS shard",
            f"{n_shards}L AS shards",
            f"{self.min_documents}L AS min_documents",
            f"rpad(X'', {n_buckets // n_shards * BUCKET_BYTES}, X'00') AS slots",
        )
        updates = repeated_keys.selectExpr(*_KEY_COLUMNS, "true AS enters")
        save_table(_update_filters(empty_filters, updates, n_shards), filter_dir)

    def _split(self, docs: DataFrame) -> DataFrame:
        """Return each `original` row with its `lines`, repeated-line `positions` and `kept` text."""
        repeated_keys = self.counts().filter(f"documents >= {self.min_documents}")
        candidates = materialize(self._suspects(docs))
        positions = (
            skewed_join(candidates, repeated_keys, _KEY_COLUMNS, self.broadcast_bytes)
            .filter("documents IS NOT NULL")
            .groupBy("id", "text_hash")
            .agg(expr("sort_array(collect_set(position)) AS positions"))
        )
        positions = broadcast_if_small(materialize(positions), self.broadcast_bytes)
        kept_lines = "transform(array_except(sequence(0, size(lines) - 1), positions), n -> lines[n])"
        return (
            docs.selectExpr("struct(*) AS original", *_ROW_KEY)
            .join(positions, ["id", "text_hash"], "left")
            # Use explode as an optimizer barrier: filter pushdown would inline a plain projection
            # and re-split the text once per line.
            .selectExpr(
                "*",
                r"explode(array(split(coalesce(original.text, ''), '\n'))) AS lines",
            )
            .selectExpr(
                "original",
                "lines",
                "coalesce(positions, array()) AS positions",
                rf"if(positions IS NULL, original.text, array_join({kept_lines}, '\n')) AS kept",
            )
        )

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the candidate repeated lines that the cuckoo filters cannot rule out.

        As many shards as fit in `broadcast_bytes` are shipped in the task closure. Lines in the
        remaining shards are always candidates, to be checked against the exact counts table.
        """
        filters_df = self._filters()
        n_shards = filters_df.count()
        broadcastable_df = filters_df.filter(
            f"(shard + 1) * length(slots) <= {self.broadcast_bytes}"
        )
        filters = {
            row.shard: CuckooFilter(row.slots) for row in broadcastable_df.collect()
        }

        def find_candidates(batch: pa.RecordBatch) -> list:
            row_indices, positions, high, low = _hash_lines(batch["text"])
            shard_ids = high % n_shards
            is_candidate = np.ones(len(row_indices), bool)
            for shard, cuckoo_filter in filters.items():
                line_indices = np.flatnonzero(shard_ids == shard)
                is_candidate[line_indices] = cuckoo_filter.contains(low[line_indices])
            row_keys = batch.select(["id", "text_hash"]).take(row_indices[is_candidate])
            return [
                *row_keys.columns,
                positions[is_candidate],
                high[is_candidate],
                low[is_candidate],
            ]

        ddl = "id long, text_hash long, position int, key_high long, key_low long"
        return map_texts(docs, _ROW_KEY, find_candidates, ddl)

    def _filters(self) -> DataFrame:
        filters = self.spark.read.schema(_FILTERS_SCHEMA).parquet(
            self._filter_folder(self._version())
        )
        if (
            stored_threshold := filters.select("min_documents").first()[0]
        ) != self.min_documents:
            raise DataError(
                f"{self.path} was built for lines in {stored_threshold} documents"
            )
        return filters

    def _version(self, default: int | None = None) -> int:
        filter_dirs = list_complete_dirs(self.spark, self._filter_folder("*"))
        if not filter_dirs and default is None:
            raise FileNotFoundError(f"nothing has been inserted into {self.path}")
        return max(
            (int(filter_dir.rpartition("-")[2]) for filter_dir in filter_dirs),
            default=default,
        )

    def _filter_folder(self, version: int | str) -> str:
        return f"{self.path}/filters-{version}"

    @property
    def _counts(self) -> LayeredTable:
        return LayeredTable(self.spark, f"{self.path}/counts", _KEY_COLUMNS)


def restore_original_text(deduplicated: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and original `text` from the output of `LineIndex.deduplicate`."""
    return deduplicated.selectExpr(
        "doc_id",
        r"""if(size(dropped) = 0, text, array_join(array_sort(concat(dropped, zip_with(
            array_except(sequence(0, int(n_lines) - 1), dropped.position),
            slice(split(text, '\n'), 1, int(n_lines) - size(dropped)),
            (position, line) -> struct(position, line)
        ))).line, '\n')) AS text""",
    )


def _hash_lines(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line position, and high and low key halves of each non-blank line."""
    lines_per_text = [
        text.lower().split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    stripped = [line.strip() for lines in lines_per_text for line in lines]
    keys = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, filter(None, stripped))), "<i8"
    )
    line_indices = np.flatnonzero(
        np.fromiter(map(len, stripped), np.int64, len(stripped))
    )
    offsets = lengths_to_offsets([len(lines) for lines in lines_per_text])
    row_indices = offsets.searchsorted(line_indices, "right") - 1
    return row_indices, line_indices - offsets[row_indices], keys[0::2], keys[1::2]


def _count_documents_per_line(docs: DataFrame) -> DataFrame:
    def get_distinct_keys_per_doc(batch: pa.RecordBatch) -> list:
        row_indices, _, high, low = _hash_lines(batch["text"])
        order = np.lexsort((low, high))
        keys = np.column_stack([high, low, row_indices])[order]
        is_first = np.diff(keys, axis=0, prepend=[[0, 0, -1]]).any(axis=1)
        return [keys[is_first, 0], keys[is_first, 1]]

    keys = map_texts(docs, [], get_distinct_keys_per_doc, "key_high long, key_low long")
    return keys.groupBy(*_KEY_COLUMNS).agg(count("*").alias("documents"))


def _update_filters(filters: DataFrame, updates: DataFrame, n_shards: int) -> DataFrame:
    """Insert keys where `enters` is true and delete the rest. Overflowed shards get null `slots`."""
    schema = ddl_to_arrow_schema(_FILTERS_SCHEMA)

    def update_shard(shard_table: pa.Table, keys: pa.Table) -> pa.Table:
        (shard,) = shard_table.to_pylist()
        low = keys["key_low"].to_numpy()
        is_insert = keys["enters"].to_numpy()
        if shard["slots"] is not None:
            cuckoo_filter = CuckooFilter(shard["slots"])
            cuckoo_filter.delete(low[~is_insert])
            shard["slots"] = (
                cuckoo_filter.to_bytes()
                if cuckoo_filter.insert(low[is_insert])
                else None
            )
        return pa.Table.from_pylist([shard], schema)

    shard_updates = updates.selectExpr(
        f"pmod(key_high, {n_shards}) AS shard", "key_low", "enters"
    )
    return (
        filters.groupBy("shard")
        .cogroup(shard_updates.groupBy("shard"))
        .applyInArrow(update_shard, _FILTERS_SCHEMA)
    )
