from riskloom import cli
from riskloom.operators.columns import DropList
from riskloom.plans.features.screening import save_drop_list
from riskloom.plans.settings import DROP_LIST, PRODUCTION_SETTINGS


def test_scoring_uses_production_preset_by_default():
    assert (
        cli.build_settings(cli.parse_arguments(["score", "in", "out"]))
        == PRODUCTION_SETTINGS
    )


def test_saved_drop_list_is_passed_to_fit_scorer(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(cli, "fit_scorer", lambda *args: calls.append(args))
    drop_list = DropList((*DROP_LIST.names, "two\nlines"), DROP_LIST.containing)
    save_drop_list(spark, drop_list, str(tmp_path))
    cli.main(["fit-scorer", "in", "out", "--saved-drop-list", str(tmp_path)])
    assert calls[0][-1].drop_list == drop_list
