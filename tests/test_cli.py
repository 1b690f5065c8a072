import pandas as pd
import pytest

from fieldops.cli import main
from fieldops.jobs import STREAMS, discover_jobs


def test_generate_then_refresh_then_query(spark, tmp_path, capsys):
    source = str(tmp_path / "source")
    warehouse = str(tmp_path / "warehouse")
    main(["generate", source, "--scale", "0.5"])
    main(["refresh", source, warehouse])
    assert "worst_region" in capsys.readouterr().out

    main(["sql", warehouse, "SELECT sum(total_orders) AS n FROM vw_sla_compliance"])
    assert "|1500|" in capsys.readouterr().out


def test_run_accepts_parameters_and_saves_result(spark, tmp_path, small_sample):
    output_dir = tmp_path / "page"
    save_args = ["--save", str(output_dir), "--format", "csv"]
    main(["run", "slice_by_team", small_sample, 'teams=["Repair"]', *save_args])
    assert set(pd.concat(map(pd.read_csv, output_dir.glob("*.csv"))).team) == {"Repair"}


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(discover_jobs())
    assert {name for name in discover_jobs() if name.startswith("stream_")} == set(
        STREAMS
    )


def test_rejects_parameter_without_value(capsys):
    with pytest.raises(SystemExit):
        main(["run", "slice_by_team", "somewhere", "teams"])
    assert "NAME=VALUE" in capsys.readouterr().err
