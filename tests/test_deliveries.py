import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.plans.features.credits import aggregate_credit_statistics, read_credits
from riskloom.plans.ingestion import deliveries
from riskloom.plans.ingestion.refresh import CreditStore, refresh_credit_features
from riskloom.sources.archives import parse_archive_records, read_archive_files
from riskloom.sources.schemas import HISTORY_TABLES, SCHEMAS
from riskloom.sources.tables import read_table
from tests.support import (
    NULL_STRINGS,
    assert_same_table,
    reference_parse_archives,
    collect_sorted_rows,
    corrupt_buckets_without_key,
    sql_of,
    unzip_records,
    zip_text,
)

ARCHIVES_SCHEMA = "archive_id long, file_name string, content binary"
BALANCE_ARCHIVE_NAME = "bureau_balance.csv.zip"


@pytest.fixture
def archives(duck):
    return duck.sql("FROM csv_archives ORDER BY archive_id").fetchall()


def test_invalid_records_and_corrupt_archives_are_quarantined(spark, table, tmp_path):
    # Synthetic test data, deliberately corrupted.
    lines = [
        "\ufeffStatus,MONTHS_BALANCE,sk_id_bureau",
        '" a,""b""\r\nc",-1,7',
        "",
        "NA,,8",
        "C,1",
        "C,x,NULL",
        "C,1.5,9",
        "C,3000000000,9",
    ]
    intact_zip = zip_text("\r\n".join(lines))
    corrupt_zips = [
        intact_zip[:-9],
        intact_zip.replace(b"3000", b"4000"),
        None,
        zip_text(b"status,months_balance,sk_id_bureau\n\xff,1,1"),
        zip_text("status\nC"),
    ]
    rows = [
        (1, BALANCE_ARCHIVE_NAME, intact_zip),
        (2, BALANCE_ARCHIVE_NAME, zip_text(lines[0])),
        (3, "other.csv.zip", intact_zip),
    ]
    rows += [
        (4 + n, BALANCE_ARCHIVE_NAME, content) for n, content in enumerate(corrupt_zips)
    ]
    for _ in range(2):
        staged = deliveries.stage_archives(table(ARCHIVES_SCHEMA, rows), str(tmp_path))
    valid_rows = [(1, 1, 7, -1, ' a,"b"\r\nc'), (1, 2, 8, None, None)]
    assert collect_sorted_rows(staged["bureau_balance"]) == valid_rows
    assert collect_sorted_rows(staged["bureau"]) == []
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("file_name")
    ) == [
        (1, 3, "field_count"),
        (1, 4, "missing_id"),
        (1, 5, "bad_number"),
        (1, 6, "bad_number"),
        *((archive_id, 0, "damaged_archive") for archive_id in range(3, 9)),
    ]


@pytest.mark.parametrize("piece_characters", [1, 50])
def test_chunked_parsing_matches_unchunked_parsing(table, piece_characters):
    # Synthetic records whose boundaries can't be found by splitting on line breaks.
    records = [
        '1,1,"a\n\n2,2,b"\n',
        '3,3,5" disk\r\n',
        "\n\r\n",
        "4,4\r",
        '5,5,""""\n',
    ] * 20
    headers = ["sk_id_bureau,months_balance,status\n", "wrong,header\n"]
    body = "".join(records)
    archives_df = table(
        ARCHIVES_SCHEMA,
        [
            (n, BALANCE_ARCHIVE_NAME, zip_text(header + body))
            for n, header in enumerate(headers)
        ],
    )
    expected = collect_sorted_rows(
        parse_archive_records(archives_df, SCHEMAS["bureau_balance"])
    )
    assert len(expected) == 81
    assert (
        collect_sorted_rows(
            parse_archive_records(
                archives_df, SCHEMAS["bureau_balance"], piece_characters
            )
        )
        == expected
    )


def test_field_splitting_matches_csv_module(table):
    rng = random.Random(0)
    schema = StructType.fromDDL("a string, b string")
    texts = ["a,b\n" + "".join(rng.choices('x é,,""\r\n', k=40)) for _ in range(400)]
    expected = [
        (
            (n, row_number, None, *(x or None for x in fields))
            if len(fields) == 2
            else (n, row_number, "field_count")
        )
        for n, text in enumerate(texts)
        for row_number, fields in enumerate(unzip_records(zip_text(text))[1:], 1)
    ]
    archives_df = table(
        ARCHIVES_SCHEMA, [(n, "", zip_text(text)) for n, text in enumerate(texts)]
    )
    actual = collect_sorted_rows(
        parse_archive_records(archives_df, schema, piece_characters=7).drop("file_name")
    )
    assert [row[:3] if row[2] else row for row in actual] == expected


def test_every_declared_table_is_staged(spark, table, tmp_path):
    schemas = {**deliveries.INGEST_SCHEMAS, "own": StructType.fromDDL("Amount double")}
    rows = [
        (
            n,
            f"{name}.csv.zip",
            zip_text(",".join(schema.names) + "\n" + ",".join("1" * len(schema))),
        )
        for n, (name, schema) in enumerate(schemas.items())
    ]
    staged = deliveries.stage_archives(
        table(ARCHIVES_SCHEMA, rows), str(tmp_path), schemas
    )
    assert {name: df.count() for name, df in staged.items()} == dict.fromkeys(
        schemas, 1
    )
    assert {"application_train", "application_test", *HISTORY_TABLES} < set(staged)
    assert spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()


def test_staging_matches_reference_parser(spark, data_dir, archives, tmp_path):
    table_names = ("bureau", "bureau_balance", "installments_payments")
    expected = {name: reference_parse_archives(archives, name) for name in table_names}
    credits = deliveries.ingest_zipped_csv(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(credits) == expected["bureau"][0]
    for name, (valid_rows, _) in expected.items():
        assert (
            collect_sorted_rows(
                deliveries.accepted(spark.read.parquet(f"{tmp_path}/staged/{name}"))
            )
            == valid_rows
        )
    quarantined = sorted(entry for _, entries in expected.values() for entry in entries)
    assert (
        collect_sorted_rows(deliveries.archive_quarantine(spark, data_dir))
        == quarantined
    )


def test_schema_inference_matches_brute_force_parsing(spark, data_dir, archives):
    column_values = defaultdict(list)
    for _, file_name, content in archives:
        header, *lines = unzip_records(content) or [[]]
        for line in lines:
            for name, text in zip(header, line) if len(line) == len(header) else ():
                column_values[file_name, name.lower()].append(text)

    def profile_column(texts):
        non_null = [text for text in texts if text not in NULL_STRINGS]
        for data_type, parse, values in [
            ("bigint", int, texts),
            ("double", float, non_null),
        ]:
            try:
                list(map(parse, values))
                break
            except ValueError:
                data_type = "string"
        return data_type, len(non_null), len(texts) - len(non_null)

    expected = sorted(
        (*column, *profile_column(texts)) for column, texts in column_values.items()
    )
    assert collect_sorted_rows(deliveries.infer_csv_schema(spark, data_dir)) == expected


def test_header_only_file_adds_columns_without_affecting_types(spark, table, tmp_path):
    rows = [(1, "t", zip_text("A,B\n")), (2, "t", zip_text("a\n1\n")), (3, "u", None)]
    table(ARCHIVES_SCHEMA, rows).write.parquet(f"{tmp_path}/csv_archives.parquet")
    inferred = collect_sorted_rows(deliveries.infer_csv_schema(spark, str(tmp_path)))
    assert inferred == [("t", "a", "bigint", 1, 0), ("t", "b", "double", 0, 0)]


def test_import_zip_folder_writes_source_tables(spark, tmp_path):
    text = "EXTRA,SK_ID_BUREAU,MONTHS_BALANCE,STATUS\nx,1,-2,0\n"
    (tmp_path / "Bureau_Balance.csv.zip").write_bytes(zip_text(text))
    deliveries.import_zip_folder(spark, str(tmp_path), f"{tmp_path}/data")
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/data", "bureau_balance")
    ) == [(1, -2, "0")]


def test_archive_ids_increase_with_modification_time(spark, tmp_path):
    for name, mtime in [("c", 1), ("a", 2), ("b", 2)]:
        (tmp_path / f"{name}.csv.zip").write_bytes(zip_text(""))
        os.utime(tmp_path / f"{name}.csv.zip", (mtime, mtime))
    files = collect_sorted_rows(read_archive_files(spark, str(tmp_path)))
    assert [name[0] for _, name, _ in files] == ["c", "a", "b"] and files[1][0] < files[
        2
    ][0]


def test_incremental_refresh_matches_full_recompute(spark, data_dir, duck, archives):
    unique_archives = sorted(
        {archive[2]: archive for archive in reversed(archives)}.values()
    )
    for name in ("bureau", "bureau_balance"):
        rows = duck.sql(f"FROM {name}").fetchall()
        rows += [
            record[2:] for record in reference_parse_archives(unique_archives, name)[0]
        ]
        if name == "bureau":
            rows = {row[0]: row for row in rows}.values()
        duck.register(
            name, pa.table(list(zip(*rows)), schema=to_arrow_schema(SCHEMAS[name]))
        )
    expected = duck.sql(sql_of("external_credit_stats"))
    assert_same_table(refresh_credit_features(spark, data_dir), expected)


def make_correction_archive(archive_id, *id_pairs):
    lines = [
        f"{credit_id},{applicant_id},Active" + "," * 13
        for credit_id, applicant_id in id_pairs
    ]
    header = ",".join(SCHEMAS["bureau"].names)
    return archive_id, "bureau.csv.zip", zip_text("\n".join([header, *lines]))


def test_credit_store_reassigns_credits_and_recovers_from_failed_commit(
    spark, table, tmp_path, monkeypatch
):
    def verified_applicant_ids():
        current_stats = collect_sorted_rows(store.statistics())
        assert current_stats == collect_sorted_rows(
            aggregate_credit_statistics(store.credits(), store.reports())
        )
        return {row[0] for row in current_stats}

    store = CreditStore(spark, str(tmp_path))
    credits = [(credit_id, credit_id * 10, *[None] * 14) for credit_id in (1, 2, 3)]
    store.create(
        table(SCHEMAS["bureau"].toDDL(), credits),
        table(SCHEMAS["bureau_balance"].toDDL(), []),
    )
    reports_zip = zip_text("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n3,-1,C\n3,-1,C")
    batch = [
        make_correction_archive(1, (1, 50)),
        make_correction_archive(2, (1, 60), (1, 20)),
    ]
    batch += [
        (3, BALANCE_ARCHIVE_NAME, reports_zip),
        (4, BALANCE_ARCHIVE_NAME, reports_zip),
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CreditStore, "_commit", lambda *_: 1 / 0)
        store.apply(table(ARCHIVES_SCHEMA, batch))
    assert verified_applicant_ids() == {10, 20, 30}

    store.apply(table(ARCHIVES_SCHEMA, batch))
    store.apply(table(ARCHIVES_SCHEMA, [*batch, make_correction_archive(5, (1, 50))]))
    assert (verified_applicant_ids(), store.version(), store.reports().count()) == (
        {20, 30},
        1,
        2,
    )

    store.apply(table(ARCHIVES_SCHEMA, [*batch, make_correction_archive(6, (4, 10))]))
    assert verified_applicant_ids() == {10, 20, 30}
    assert collect_sorted_rows(store.applied().select("archive_id")) == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]

    store.apply(table(ARCHIVES_SCHEMA, [make_correction_archive(9, (4, 90))]))
    store.apply(table(ARCHIVES_SCHEMA, [make_correction_archive(7, (4, 70))]))
    assert verified_applicant_ids() == {20, 30, 90}


def test_upsert_reads_only_affected_buckets(spark, table, data_dir, tmp_path):
    credits, reports = read_credits(spark, data_dir)
    rekeyed_credits = credits.withColumn("sk_id_curr", credits.sk_id_bureau)
    store = CreditStore(spark, str(tmp_path))
    store.create(rekeyed_credits, reports, bucket_bytes=20_000)
    credit_id = rekeyed_credits.join(reports, "sk_id_bureau").first().sk_id_bureau
    assert corrupt_buckets_without_key(tmp_path, "sk_id_bureau", credit_id) >= 8
    store.apply(
        table(ARCHIVES_SCHEMA, [make_correction_archive(1, (credit_id, credit_id))])
    )
    active_stats = (
        store.statistics()
        .where(f"sk_id_curr = {credit_id} AND segment = 'act'")
        .first()
    )
    assert (
        active_stats.months_balance_size_sum
        == reports.where(f"sk_id_bureau = {credit_id}").count()
    )
