"""Results of one job stay readable and apart from those of others."""

from tenurelens import entrypoints as ep
from tenurelens.operators.cells import cells_to_profile
from tenurelens.streaming.sinks import read_batches, write_batch


def test_earlier_results_outlive_later_runs(spark, sf):
    first = ep.prepare_features(spark, sf)
    expected = first.count()
    ep.assemble_features(spark, sf)
    assert len(first.collect()) == expected


def test_folders_with_a_common_tail_have_their_own_names():
    tail = "/a_long_common_tail_of_more_than_forty_characters/data"
    names = {ep._slug(p) for p in ("/one" + tail, "/two" + tail, "/one_a" + tail, "/one/a" + tail)}
    assert len(names) == 4


def test_a_batch_without_its_marker_is_not_read(spark, tmp_path):
    root = str(tmp_path / "sink")
    for n in (0, 1):
        write_batch(spark.createDataFrame([(n,)], "x long"), root, n)
    (tmp_path / "sink" / "batch=1" / "_SUCCESS").unlink()
    assert [r.x for r in read_batches(spark, root, "x long").collect()] == [0]


def test_text_that_is_no_number_gives_null(spark):
    texts = ["12d", "NaN", "Infinity", "5.0E-4", "-3"]
    cells = spark.createDataFrame([(str(i), "content", "urgent", t, 1) for i, t in enumerate(texts)],
                                  "row_key string, family string, qualifier string, value string, version long")
    got = {r.row_key: r.urgent for r in cells_to_profile(cells).collect()}
    assert got == {"0": None, "1": None, "2": None, "3": 0.0005, "4": -3.0}
