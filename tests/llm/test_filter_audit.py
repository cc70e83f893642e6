import re
from itertools import permutations

from tenurelens.llm.filter_audit import audit_orders, failure_counts

from .texts import prose

# Made up: short, repetitive, shouting and marked texts, copies in other parts, missing values.
SHOUT = " ".join(f"LOUD{i}" for i in range(250))
CLEAN = prose(1, 260)
TEXTS = [(1, CLEAN, "en"), (2, CLEAN, "fr"), (3, CLEAN, "en"), (4, None, "en"), (5, "", None), (6, "short", ""), (7, SHOUT, "en"),
         (8, "same word " * 300, "fr"), (9, "a#b " + prose(2, 250), "fr"), (10, "\tOne two  one\n" * 3, None), (11, SHOUT.lower(), "de"),
         (12, "É" * 300 + " x", "de"), (0, "short", "de")]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 0, 1), (7, 1, None), (9, None, 1), (99, 1, 1)]


def expected(rows, labels):
    """Every order, run document by document."""
    quality = {i: (q == 1, t == 1) for i, q, t in labels}
    fails = {}
    for i, text, _ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails[i] = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                    "D": bool(re.search("[#$%&*|]", t)), "E": any((u or "") == t and j < i for j, u, _ in rows)}
    out, totals = {}, {}
    for part in {p or "" for *_, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(fails[i][f] for i in ids) - len(gone), sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                    *[sum(quality.get(i, (False, False))[k] for i in gone) for k in (0, 1)])
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, mask int")
    counts = failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return {tuple(r)[:3]: tuple(r)[3:] for r in audit_orders(counts).collect()}


def test_every_order_equals_filtering_one_by_one(spark):
    got = audited(spark, TEXTS, LABELS)
    assert len(got) == 4 * 600
    assert got == expected(TEXTS, LABELS)


def test_stored_documents(spark, sf):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert audited(spark, rows, labels) == expected(rows, labels)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    got = audited(spark, [(1, CLEAN, "en"), (1, CLEAN, "en"), (None, CLEAN, "fr"), (None, SHOUT, "fr")], [(1, 1, 1), (1, 1, 1), (None, 1, 1)])
    assert got["en", "EABCD", 1][:2] == (1, 1) and got["en", "EABCD", 1][4:6] == (1, 1)
    assert got["fr", "ECABD", 2][:2] == (0, 1)
    assert audited(spark, [], []) == {}
