"""The shared working folder and the command line."""

from tenurelens.__main__ import main
from tenurelens.session import shared_dir, work_path


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert work_path(spark, "a", "b") == configured.rstrip("/") + "/a/b"


def test_command_line_builds_the_feature_table(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "features")
    main(["features", "--data", f"{data_root}/sf0.001", "--out", out])
    assert "feature rows written" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0
