"""The command line: import zipped CSV tables, and score applicants from source tables."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from riskloom.operators.columns import DropList
from riskloom.plans.end_to_end import raw_to_submission
from riskloom.plans.features.matrix import build_feature_matrix
from riskloom.plans.features.screening import load_drop_list
from riskloom.plans.ingestion.deliveries import import_zip_folder
from riskloom.plans.settings import PRODUCTION_SETTINGS, TRIAL_SETTINGS, Settings
from riskloom.plans.training.diagnostics import feature_importance
from riskloom.plans.training.scorer import apply_scorer, fit_scorer
from riskloom.session import build_session
from riskloom.sources.storage import save_table

PRESETS = {"production": PRODUCTION_SETTINGS, "trial": TRIAL_SETTINGS}

COMMANDS = {
    "import": "turn a folder of <table>.csv.zip files into Parquet source tables",
    "features": "build the feature matrix from the source tables",
    "score": "run everything up to the exported scores, resuming an unfinished run",
    "importance": "rank the features by their use in the trees, and save the unused as a drop list",
    "fit-scorer": "fit features and trees on the training applicants, and save them",
    "apply-scorer": "score the test applicants with a saved scorer",
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, help_text in COMMANDS.items():
        command = commands.add_parser(name, help=help_text, description=help_text)
        command.add_argument("input", help="folder to read")
        command.add_argument(
            "output", help="folder to write, which all executors can reach"
        )
        command.set_defaults(
            preset="production", runs=None, drop_list=None, saved_drop_list=None
        )
        if name == "apply-scorer":
            command.add_argument(
                "--scorer", required=True, help="output folder of fit-scorer"
            )
        elif name != "import":
            command.add_argument(
                "--drop-list", type=Path, help="more features to drop, one a line"
            )
            command.add_argument(
                "--saved-drop-list", help="drop list saved by importance"
            )
        if name in ("score", "importance", "fit-scorer"):
            command.add_argument("--preset", choices=PRESETS, help="size of the models")
        if name == "score":
            command.add_argument(
                "--runs", type=int, help="number of cross-validation runs"
            )
    return parser.parse_args(argv)


def build_settings(args: argparse.Namespace) -> Settings:
    """Return the selected preset with command-line overrides applied."""
    settings = PRESETS[args.preset]
    if args.runs is not None:
        settings = settings.with_runs(args.runs)
    if args.drop_list is not None:
        features_to_drop = filter(
            None, args.drop_list.read_text(encoding="utf-8").split("\n")
        )
        settings = settings.also_dropping(DropList(tuple(features_to_drop)))
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, logging to stderr."""
    args = parse_arguments(argv)
    settings = build_settings(args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    if args.saved_drop_list:
        settings = settings.also_dropping(load_drop_list(spark, args.saved_drop_list))
    job_args = (spark, args.input, args.output)
    match args.command:
        case "import":
            import_zip_folder(*job_args)
        case "features":
            build_feature_matrix(*job_args, settings.drop_list)
        case "score":
            raw_to_submission(*job_args, settings)
        case "importance":
            feature_importance(*job_args, settings)
        case "fit-scorer":
            fit_scorer(*job_args, settings)
        case "apply-scorer":
            save_table(apply_scorer(spark, args.input, args.scorer), args.output)
