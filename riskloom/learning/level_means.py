"""A baseline classifier that predicts the target mean for each level of a categorical column."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.names import quoted
from riskloom.learning.cross_validation import FoldedRows, fold_column
from riskloom.operators.splits import IS_TRAIN
from riskloom.operators.target_encoding import (
    TARGET_MEAN_PREFIX,
    apply_target_maps,
    fit_target_maps,
)
from riskloom.sources.schemas import FOLD, ROW_KEY, TARGET

_GROUPINGS = ["level", "everyone"]


@dataclass(frozen=True)
class LevelMeanLearner:
    """Fits all folds in one aggregation. Null or unseen levels fall back to the global mean."""

    column: str

    def __call__(self, folded: FoldedRows) -> Callable[[int], DataFrame]:
        levels = [f"{quoted(self.column)} AS level", "'' AS everyone"]
        input_df = folded.rows.selectExpr(
            *ROW_KEY, TARGET, *map(fold_column, folded.runs), *levels
        )
        return partial(_predict, folded.cache(input_df), folded.folds)


def _predict(rows: DataFrame, folds: int, run: int) -> DataFrame:
    rows = rows.withColumnRenamed(fold_column(run), FOLD)
    target_maps = fit_target_maps(rows.filter(IS_TRAIN), _GROUPINGS, folds, min_count=0)
    scoring_folds = f"if({IS_TRAIN}, array({FOLD}), sequence(0, {folds - 1}))"
    scoring_df = rows.selectExpr(
        *ROW_KEY, *_GROUPINGS, f"explode({scoring_folds}) AS {FOLD}"
    )
    return apply_target_maps(scoring_df, target_maps, _GROUPINGS).selectExpr(
        *ROW_KEY,
        FOLD,
        f"coalesce({TARGET_MEAN_PREFIX}level, {TARGET_MEAN_PREFIX}everyone) AS prediction",
    )
