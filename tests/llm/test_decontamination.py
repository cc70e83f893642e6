import hashlib
import re

from tenurelens.llm.decontamination import contamination, contamination_digest

from .test_jaccard import LOWER
from .texts import document_frame, odd_documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(documents, items):
    windows = {}
    for item, text in items:
        w = words(text) if item is not None else []
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    lengths = {len(x) for x in windows}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        yield doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_equal_all_windows(spark, sf):
    passage, low = prose(50, 40), "tiny item here"
    items = [(1, passage), (2, low), (3, None), (4, ""), (5, "zz " * 30), (12, passage[:200]), (None, prose(3, 80)), (5, prose(51, 9)), (1, passage)]
    documents = odd_documents() + [
        (20, prose(52, 30) + " " + passage + " " + prose(53, 30)), (21, " ".join(passage.split(" ")[5:15])),
        (22, " ".join(passage.split(" ")[5:14])), (23, "a TINY, item (here) b tiny item"), (24, "zz " * 11 + "a " + "zz " * 9),
        (25, prose(51, 9)), (26, passage.upper() + " " + passage)]
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = contamination_digest(contamination(document_frame(spark, documents), frame)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(documents, items), key=repr)
    stored = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/benchmark.parquet")
    got = contamination_digest(contamination(*stored)).collect()
    rows = [[tuple(r) for r in t.select(key, "text").collect()] for t, key in zip(stored, ("doc_id", "item_id"), strict=True)]
    assert sorted(map(tuple, got)) == sorted(expected(*rows))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(document_frame(spark, []), none).count() == 0
    assert contamination(document_frame(spark), none).where("contaminated or n_hit > 0").count() == 0
