import json

import pytest

from tests.support.catalog import REFERENCE_SQL
from touchline import cli


def test_discovers_all_entry_points_and_shows_descriptions_in_help(capsys):
    assert set(REFERENCE_SQL) <= set(cli.discover_jobs().values())
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "highest-scoring legal eleven" in " ".join(capsys.readouterr().out.split())


def test_job_uses_supported_settings_with_cli_overrides(spark, small_season, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {
                "source": small_season,
                "target": str(tmp_path),
                "element": 1,
                "leagues": [1],
            }
        )
    )
    cli.main(
        [
            "player_ownership_timeline",
            "--settings",
            str(settings_path),
            "--set",
            "element=31",
        ]
    )
    cli.main(["game_records", "--settings", str(settings_path)])
    for output_path in ("timelines/player_31", "reports/game_records"):
        assert not spark.read.parquet(str(tmp_path / output_path)).isEmpty()


@pytest.mark.parametrize(
    "arguments, complaint",
    [([], "source"), (["--source", "x", "--set", "colour=1"], "colour")],
)
def test_rejects_invalid_settings_before_spark_starts(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["bench_points", *arguments])
    assert complaint in capsys.readouterr().err
