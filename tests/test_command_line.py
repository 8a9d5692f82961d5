import pytest

from lendmart.__main__ import main
from tests.support import assert_tables_equal, compute_expected


def test_list_prints_plans_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("build_marts ") for line in lines) and all(
        line.endswith(".") for line in lines
    )


def test_run_writes_full_result_to_parquet(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "portfolio_monthly",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "out")),
        compute_expected(tiny_dir, "portfolio_monthly"),
    )


@pytest.mark.usefixtures("spark")
def test_load_and_show_bulk_file(tmp_path, warehouse_dir, capsys):
    (tmp_path / "shops.csv").write_text("Shop Name\nbakery\n")
    main(["load", f"raw_shops={tmp_path / 'shops.csv'}", "--warehouse", warehouse_dir])
    main(["show", "raw_shops", "--warehouse", warehouse_dir])
    stdout = capsys.readouterr().out
    assert "shop_name" in stdout and "bakery" in stdout


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "clean_rate_workbooks", "--data", str(tmp_path)])
    assert exc_info.value.code == 1 and "no workbooks" in capsys.readouterr().err
