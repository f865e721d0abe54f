"""Readers for zipped CSV deliveries, stored as rows of `archive_id`, `file_name` and `content`.

Spark can't read zip files, so tasks decompress the archives and split them at record boundaries
into chunks of bounded size. The chunks are repartitioned so that even a single large archive is
parsed on all cores. Fields are split, cast and validated with Spark expressions.
"""

import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FractionalType, NumericType, StructField, StructType

from riskloom.functions.names import aliased, literal, quoted
from riskloom.operators.arrays import constant_array
from riskloom.operators.joins import lookup_join
from riskloom.runtime import estimate_shuffle_partitions
from riskloom.sources.csv_files import NUMBER_PATTERN, text_or_null
from riskloom.sources.schemas import ID_COLUMNS

RECORD_KEY = ("archive_id", "record_no")
QUARANTINE_COLUMNS = (*RECORD_KEY, "file_name", "reason")
DAMAGED_ARCHIVE_REASON = "damaged_archive"
CHUNK_CHARACTERS = 2 << 20

# A quote opens a quoted field only at the start of a field. Elsewhere it is a literal character.
_RECORD_PATTERN = re.compile(r'(?:[^"\r\n]++|"(?<![^,\r\n]")(?:[^"]++|"")*+"?|")++')
_FIELD_PATTERN = ',(?:"((?:[^"]++|"")*+)"?)?+([^,]*+)'
_CHUNKS_PER_BATCH = 20_000
_READ_BATCH_BYTES = 32 << 20
_MAX_FIELD_SIZE = 2**31 - 1
_UNZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_STRING_LIST_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "header": _STRING_LIST_TYPE,
        "first_record": pa.int64(),
        "records": _STRING_LIST_TYPE,
    }
)


def archive_name(table: str) -> str:
    """Return the archive file name for a table."""
    return f"{table}.csv.zip"


def read_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read a directory's `.csv.zip` files as archive rows with lowercase file names.

    `archive_id` increases with file modification time, with ties broken by path.
    """
    reader = spark.read.options(pathGlobFilter="*.csv.zip", recursiveFileLookup=True)
    files = reader.load(directory, "binaryFile")
    tiebreaker = "row_number() OVER (PARTITION BY modificationTime ORDER BY path)"
    archive_ids = files.selectExpr(
        "path",
        f"shiftleft(unix_millis(modificationTime), 20) + {tiebreaker} AS archive_id",
    )
    return lookup_join(files, archive_ids, ["path"]).selectExpr(
        "archive_id", "lower(substring_index(path, '/', -1)) AS file_name", "content"
    )


def parse_archive_records(
    archives: DataFrame, schema: StructType, piece_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Parse one table's archives into a typed row per record, setting `reason` on invalid records.

    Headers are matched to the schema case-insensitively, in any order. `record_no` starts at 1 and
    excludes the header and blank lines. An archive that isn't a single readable UTF-8 file with the
    schema's columns produces one row with `record_no` 0. Supports batch and streaming DataFrames.
    """
    column_names = constant_array(name.lower() for name in schema.names)
    header_positions = (
        f"transform({column_names}, name -> array_position(header, name))"
    )
    field_exprs = {
        name: f"get(fields, int(places[{i}]) - 1)"
        for i, name in enumerate(schema.names)
    }
    raw_df = (
        _split_archives_into_chunks(archives, piece_characters)
        .selectExpr(
            "*", f"{header_positions} AS places", "array_contains(places, 0) AS damaged"
        )
        .where("NOT damaged OR first_record = 1")
        .selectExpr(
            *("archive_id", "file_name", "first_record", "places", "damaged"),
            "size(header) AS width",
            f"posexplode(if(damaged, array(NULL), {_split('records')})) AS (at, fields)",
        )
        .selectExpr(
            *(
                "archive_id",
                "if(damaged, 0, first_record + at) AS record_no",
                "file_name",
            ),
            f"if(damaged, '{DAMAGED_ARCHIVE_REASON}', if(size(fields) = width, NULL, 'field_count')) AS reason",
            *aliased(field_exprs),
        )
    )
    normalized_exprs = {name: text_or_null(quoted(name)) for name in schema.names}
    cast_exprs = {f"_typed_{field.name}": _cast_field_expr(field) for field in schema}
    missing_id_checks = [
        f"{quoted(name)} IS NULL" for name in schema.names if name in ID_COLUMNS
    ]
    failed_cast_checks = [
        f"({quoted(name)} IS NOT NULL AND {quoted(typed_name)} IS NULL)"
        for name, typed_name in zip(schema.names, cast_exprs)
    ]
    reason_expr = f"""CASE WHEN reason IS NOT NULL THEN reason
        WHEN {" OR ".join(missing_id_checks) or "false"} THEN 'missing_id'
        WHEN {" OR ".join(failed_cast_checks)} THEN 'bad_number' END AS reason"""
    output_exprs = dict(zip(schema.names, map(quoted, cast_exprs)))
    return (
        raw_df.selectExpr(*QUARANTINE_COLUMNS, *aliased(normalized_exprs))
        .selectExpr("*", *aliased(cast_exprs))
        .selectExpr(*RECORD_KEY, "file_name", reason_expr, *aliased(output_exprs))
    )


def explode_archive_fields(archives: DataFrame) -> DataFrame:
    """Explode well-formed records into one row of `file_name`, `column_name` and `text` per field.

    A column with no records produces a row with null `text`.
    """
    well_formed = f"filter({_split('records')}, fields -> size(fields) = size(header))"
    return (
        _split_archives_into_chunks(archives, CHUNK_CHARACTERS)
        .selectExpr("file_name", "header", f"explode_outer({well_formed}) AS fields")
        .selectExpr("file_name", "fields", "posexplode(header) AS (at, column_name)")
        .selectExpr("file_name", "column_name", "fields[at] AS text")
    )


def _split(records_column: str) -> str:
    """Build a SQL expression that splits each CSV record into an array of fields.

    A field is an optional quoted part followed by unquoted text.
    """
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(',' || record, {literal(_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unescaped_fields = f"""zip_with({quoted_parts}, {unquoted_parts}, (a, b) -> replace(a, '""', '"') || b)"""
    fields = f"""if(contains(record, '"'), {unescaped_fields}, split(record, ','))"""
    return f"transform({records_column}, record -> {fields})"


def _cast_field_expr(field: StructField) -> str:
    column = quoted(field.name)
    if not isinstance(field.dataType, NumericType):
        return column
    cast_expr = f"try_cast({column} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, FractionalType):
        # Check the format first: the cast also accepts Java literals such as 12d or 0x1p3.
        return f"if({column} RLIKE {literal(f'^ *{NUMBER_PATTERN} *$')}, {cast_expr}, NULL)"
    return cast_expr


def _split_archives_into_chunks(archives: DataFrame, size: int) -> DataFrame:
    archives = archives.selectExpr("archive_id", "file_name", "content")
    chunks = archives.mapInArrow(
        partial(_unzip_batches, size=size), from_arrow_schema(_CHUNK_SCHEMA)
    )
    return chunks.repartition(
        estimate_shuffle_partitions(archives), "archive_id", "first_record"
    )


def _unzip_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    chunks, buffered_chars = [], 0
    for batch in batches:
        for archive_id, file_name, content in zip(*batch.columns):
            header, first_record = None, 1
            for records in _iter_record_chunks(_open_archive(content.as_py()), size):
                if header is None:
                    header = [
                        name.lower() for name in next(csv.reader(records[:1]), [])
                    ]
                    del records[:1]
                chunks.append((archive_id, file_name, header, first_record, records))
                first_record += len(records)
                buffered_chars += sum(map(len, records))
                if buffered_chars >= size or len(chunks) == _CHUNKS_PER_BATCH:
                    yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)
                    chunks, buffered_chars = [], 0
    if chunks:
        yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)


def _open_archive(content: bytes | None) -> io.TextIOBase:
    """Open the archive's only file as a text stream, which is empty if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        (member,) = (entry for entry in archive.infolist() if not entry.is_dir())
        if member.file_size <= _READ_BATCH_BYTES:
            return io.StringIO(archive.read(member).decode("utf-8-sig"), newline="")
        # The checksum is only verified at EOF, so read the whole file before emitting any records.
        with io.TextIOWrapper(archive.open(member), "utf-8", newline="") as stream:
            while stream.read(CHUNK_CHARACTERS):
                pass
    except _UNZIP_ERRORS:
        return io.StringIO()
    return io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="")


def _iter_record_chunks(stream: io.TextIOBase, size: int) -> Iterator[list[str]]:
    """Yield chunks of complete records. Every chunk except the last has at least two records."""
    buffer = ""
    while block := stream.read(max(size, len(buffer))):
        buffer += block
        if len(block) >= size and len(records := _RECORD_PATTERN.findall(buffer)) > 2:
            # Keep the last record in the buffer because it may continue in the next block.
            buffer = buffer[buffer.rindex(records.pop()) :]
            yield records
    yield _RECORD_PATTERN.findall(buffer)
