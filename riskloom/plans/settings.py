"""Settings for the scoring pipeline, with presets for production and trial runs."""

from dataclasses import dataclass, replace

from riskloom.learning.autoencoder import AutoencoderSettings
from riskloom.learning.cross_validation import Validation
from riskloom.learning.neural_classifier import NeuralSettings
from riskloom.learning.trees import TreeSettings
from riskloom.operators.columns import DropList

TREES, ENCODED_TREES, ENCODED_NET = MODELS = ("trees", "encoded_trees", "encoded_net")

DROP_LIST = DropList(
    names=("days_registration", "cnt_fam_members", "nonlivingapartments_avg"),
    containing=("amt_req_",),
)

# Previous-application columns that may contain the `DAYS_PLACEHOLDER` sentinel.
LOAN_DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


@dataclass(frozen=True)
class BlockOptions:
    """Options for the features derived from the history tables."""

    null_level: bool = True
    """Whether null counts as its own category in the credit and card statistics."""
    placeholder_columns: tuple[str, ...] = LOAN_DATE_COLUMNS
    """Previous-application columns whose sentinel value is treated as null when averaging."""
    pos_prefix: str = ""
    """Column name prefix for point-of-sale (POS) and cash loan features."""
    pos_flag: bool = False
    """Whether to add `pos_flag_missing`, which flags applicants with no POS or cash loans."""


@dataclass(frozen=True)
class Settings:
    """Configuration for feature engineering and the three models."""

    drop_list: DropList = DROP_LIST
    blocks: BlockOptions = BlockOptions()
    validation: Validation = Validation()
    trees: TreeSettings = TreeSettings()
    autoencoder: AutoencoderSettings = AutoencoderSettings()
    encoded_trees: TreeSettings = TreeSettings(
        learning_rate=0.02, depth=5, min_leaf_rows=32, input_share=0.6
    )
    encoded_net: NeuralSettings = NeuralSettings(dropout=(0.6, 0.2), l2_penalty=0.001)

    def with_runs(self, runs: int) -> "Settings":
        """Return a copy with the given number of cross-validation runs."""
        return replace(self, validation=replace(self.validation, runs=runs))

    def also_dropping(self, extra_drops: DropList) -> "Settings":
        """Return a copy with `extra_drops` merged into the drop list."""
        names = dict.fromkeys([*self.drop_list.names, *extra_drops.names])
        substrings = dict.fromkeys(
            [*self.drop_list.containing, *extra_drops.containing]
        )
        return replace(self, drop_list=DropList(tuple(names), tuple(substrings)))


PRODUCTION_SETTINGS = Settings()

TRIAL_SETTINGS = Settings(
    validation=Validation(runs=1),
    trees=replace(PRODUCTION_SETTINGS.trees, max_trees=10, min_leaf_rows=64),
    autoencoder=replace(PRODUCTION_SETTINGS.autoencoder, hidden=(32, 32, 32), epochs=6),
    encoded_trees=replace(PRODUCTION_SETTINGS.encoded_trees, max_trees=10),
    encoded_net=replace(
        PRODUCTION_SETTINGS.encoded_net, hidden=(32, 32), max_epochs=25
    ),
)
"""One run with fewer trees, units and epochs, so the pipeline takes minutes on one machine."""
