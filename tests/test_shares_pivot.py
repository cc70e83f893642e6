"""Pivot of priority and issue-type shares on the two known pivot cases."""

from tenurelens.operators import shares as sh

PAIRS = "staff string, priority string, percentage_priority float, issuetype int, percentage_issuetype float"

CASES = {
    "abc": ([("abc", "Normal", 1.0, 16, 0.5555556), ("abc", "Normal", 1.0, 19, 0.44444445)],
            {4: 1.0, 18: 0.5555556, 21: 0.44444445}),
    "def1": ([(p, pp, t, tt) for p, pp in (("Normal", 0.9285714), ("Very low", 0.071428575))
              for t, tt in ((12, 0.035714287), (30, 0.035714287), (31, 0.9285714))],
             {4: 0.9285714, 6: 0.071428575, 14: 0.035714287, 32: 0.035714287, 33: 0.9285714}),
}


def test_pivot_goldens(spark):
    import numpy as np
    for staff, (rows, nonzero) in CASES.items():
        rows = [r if len(r) == 5 else (staff, *r) for r in rows]
        pairs = spark.createDataFrame(rows, PAIRS)
        melted = sh.melt_share_pairs(pairs)
        assert melted.count() == 2 * len(rows)
        (out,) = sh.pivot_shares(sh.distinct_shares(melted)).collect()
        assert len(out) == 41
        assert out[0] == staff
        for pos in range(2, 42):
            want = nonzero.get(pos, 0.0)
            assert np.float32(out[pos - 1]) == np.float32(want), (staff, pos)
