"""Check the feature matrices against each feature block's SQL and a NumPy scaling reference."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskloom.plans.features.applications import DOUBLE_COLUMNS
from riskloom.plans.features.categories import oof_target_encode
from riskloom.plans.features.screening import find_redundant
from tests.support import connect_duckdb, collect_sorted_rows, sql_of

LONG_BLOCKS = (
    """one_hot_shared external_credit_means prior_application_means pos_balance_means
    card_balance_means credit_status_profile external_credit_shares card_balance_stats
    pairwise_ratios""".split()
)
WIDE_BLOCKS = """installment_means missing_block_flags annuity_burden application_ratios
    application_derived external_score_stats installment_stats external_credit_stats
    prior_application_stats""".split()
IS_FLAG = "regexp_matches(feature, '^flag_|_flag_missing$')"
IS_EXEMPT = "regexp_matches(feature, '^(avg|buro|act|cls|prev|apr|ref|instal|cc)_')"


@pytest.fixture(scope="module")
def duck_cells(data_dir):
    """Yield a DuckDB connection with a long-format `cells` table, excluding target encodings."""
    conn = connect_duckdb(data_dir)
    raw_columns = ", ".join(
        ["sk_id_curr", *(c for c in DOUBLE_COLUMNS if c != "days_employed")]
    )
    union_sql = f"SELECT {raw_columns} FROM application_train UNION ALL SELECT {raw_columns} FROM application_test"
    block_queries = [
        f"SELECT sk_id_curr, feature, value FROM ({sql_of(name)})"
        for name in LONG_BLOCKS
    ]
    for wide_sql in [union_sql, *map(sql_of, WIDE_BLOCKS)]:
        columns = conn.sql(wide_sql).columns
        value_columns = ", ".join(
            c for c in columns if c not in ("split", "sk_id_curr", "segment")
        )
        name = "segment || '_' || name" if "segment" in columns else "name"
        unpivot = f"UNPIVOT INCLUDE NULLS (value FOR name IN ({value_columns}))"
        block_queries.append(
            f"SELECT sk_id_curr, {name}, value FROM ({wide_sql}) {unpivot}"
        )
    conn.sql(f"CREATE TABLE blocks AS {' UNION ALL '.join(block_queries)}")
    conn.sql(f"""CREATE TABLE cells AS
        SELECT split, sk_id_curr, feature, value::FLOAT AS value
        FROM ({sql_of("annuity_burden")})
        CROSS JOIN (SELECT DISTINCT feature FROM blocks)
        LEFT JOIN blocks USING (sk_id_curr, feature)
        WHERE feature NOT IN ('days_registration', 'cnt_fam_members', 'nonlivingapartments_avg')
            AND NOT contains(feature, 'amt_req_')""")
    yield conn
    conn.close()


def test_find_redundant_flags_constant_and_duplicate_columns_but_not_permutations(
    table,
):
    columns = {
        "first": [1, 2, None],
        "permuted": [2, 1, None],
        "copy": [1, 2, None],
        "with a gap": [5, 5, None],
        "constant": [0.0, -0.0, 0.0],
        "empty": [None] * 3,
    }
    df = table(
        "sk_id_curr long, features array<float>", enumerate(zip(*columns.values()))
    )
    assert collect_sorted_rows(find_redundant(df, list(columns))) == [
        ("constant", "constant", None),
        ("copy", "copy", "first"),
        ("empty", "constant", None),
    ]
