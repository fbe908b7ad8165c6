"""The command-line runner lists and runs named queries."""

from buzzcube import __main__ as cli
from buzzcube import config


def test_list_names_every_query(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "language_category_report" in names and "monthly_mention_cube" in names
    assert not any(n.startswith("_") for n in names)


def test_run_writes_parquet(spark, data_root):
    out = config.new_run_dir(spark, "test_cli")
    assert cli.main(["language_rate_report", f"{data_root}/sf0.001", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["lang", "lang_num", "num", "percentage", "position"] and back.count() > 0


def test_unknown_query_is_a_usage_error(capsys):
    assert cli.main(["no_such_query", "/nowhere"]) == 2
