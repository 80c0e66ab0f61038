import inspect
import json

import pytest

from txrisk.cli import main
from txrisk.jobs import JOBS
from txrisk.settings import Boosting, Settings
from txrisk.sources.store import TableStore


def test_report_job_writes_and_prints_result(spark, tiny_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    out_dir = str(tmp_path / "out")
    settings_path.write_text(json.dumps({"cuts": [50]}))
    main(
        [
            "temporal_folds",
            "--input",
            tiny_dir,
            "--output",
            out_dir,
            "--settings",
            str(settings_path),
            "--show",
            "2",
        ]
    )
    assert "modelled" in capsys.readouterr().out
    assert {
        row.cut for row in TableStore(spark, out_dir).read("temporal_folds").collect()
    } == {50}


def test_table_job_writes_to_output_directory(spark, tiny_dir, tmp_path, capsys):
    main(["pair_profile_table", "--input", tiny_dir, "--output", str(tmp_path)])
    assert (
        TableStore(spark, str(tmp_path)).snapshot().location("pair_profile")
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "text",
    ['{"cut": 3}', '{"short_window": 30}', '{"boosting": {"trees": 0}}', "not json"],
)
def test_invalid_settings_are_rejected_before_job_runs(tmp_path, capsys, text):
    (tmp_path / "settings.json").write_text(text)
    with pytest.raises(SystemExit):
        main(
            [
                "temporal_folds",
                "--input",
                "nowhere",
                "--settings",
                str(tmp_path / "settings.json"),
            ]
        )
    assert "cannot use the settings" in capsys.readouterr().err


def test_settings_from_mapping_matches_constructor():
    parsed = Settings.from_mapping({"cuts": [10, 20], "boosting": {"seeds_a": [1]}})
    assert parsed == Settings(cuts=(10, 20), boosting=Boosting(seeds_a=(1,)))


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        required_params = [
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]
        assert job.__doc__ and required_params == ["spark", "data_dir"]
