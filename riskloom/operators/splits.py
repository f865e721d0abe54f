"""Union and split train and test sets."""

from pyspark.sql import DataFrame

from riskloom.functions.names import literal, quoted
from riskloom.sources.schemas import SPLIT, TEST, TRAIN

IS_TRAIN = f"{SPLIT} = '{TRAIN}'"
IS_TEST = f"{SPLIT} = '{TEST}'"


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both sets by name and add a `split` column. Missing columns are filled with null."""
    return train_df.selectExpr(f"'{TRAIN}' AS {SPLIT}", "*").unionByName(
        test_df.selectExpr(f"'{TEST}' AS {SPLIT}", "*"), allowMissingColumns=True
    )


def split_rows(
    df: DataFrame, column: str, value: str | int
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where `column` equals `value` and all other rows, including nulls."""
    condition = f"{quoted(column)} <=> {literal(value)}"
    return df.filter(condition), df.filter(f"NOT ({condition})")
