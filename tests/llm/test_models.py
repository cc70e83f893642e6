import random

from pyspark.sql import functions as F

from tenurelens.llm.language import fit_languages, identify_languages
from tenurelens.llm.quality import fit_quality, score_quality
from tenurelens.llm.queries import document_languages, document_quality
from tenurelens.llm.sampling import sampled_texts

from .texts import document_frame, odd_documents


def test_languages_of_held_out_documents(spark, sf):
    got = document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert held_out[0] > 0.97
    assert 0 <= held_out[1] <= held_out[2] <= 1


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = {r.quality: r.right for r in got.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.975
    assert right[0] > 0.9


def test_odd_texts_get_defined_results(spark):
    documents = document_frame(spark)
    labels = spark.createDataFrame([(1, "a"), (9, "b"), (11, "a"), (4, "b"), (None, "a"), (7, None)], "doc_id long, label string")
    model = fit_languages(documents, labels)
    found = identify_languages(documents, model).collect()
    assert len(found) == len(odd_documents())
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {4, 5, 6}
    assert all(0 <= r.score <= 1 for r in found)
    for marks in ([], [(1, 1), (9, 0), (11, None), (None, 1)]):
        scores = score_quality(documents, fit_quality(documents, spark.createDataFrame(marks, "doc_id long, label int"))).collect()
        assert len(scores) == len(odd_documents())
        assert all(0 <= r.score <= 1 for r in scores)


def test_languages_with_rare_letters_are_told_apart(spark):
    # Made-up words over alphabets of their own: two large ones crowd out two small ones unless each letter counts.
    alphabets = {"a": range(0x4E00, 0x4E40), "b": range(0x5E00, 0x5E40), "c": range(0x3B1, 0x3C1), "d": range(0x561, 0x571)}
    rng = random.Random(1)
    rows = [(i, "".join(chr(rng.choice(alphabets[k])) for _ in range(300 if k in "ab" else 30)), k)
            for i, k in enumerate("abcd" * 40)]
    documents = document_frame(spark, [r[:2] for r in rows])
    model = fit_languages(documents, spark.createDataFrame([(r[0], r[2]) for r in rows[:120]], "doc_id long, label string"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents, model).collect()}
    assert found == {r[0]: r[2] for r in rows}


def test_long_texts_alone_are_enough_to_learn_from(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choice(k) for _ in range(6)) for _ in range(12_000)), k) for i, k in enumerate(["abcde", "vwxyz"] * 4)]
    documents = document_frame(spark, [r[:2] for r in rows])
    model = fit_languages(documents, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label string"))
    assert {r.doc_id: r.lang_pred for r in identify_languages(documents, model).collect()} == {r[0]: r[2] for r in rows}
    quality = fit_quality(documents, spark.createDataFrame([(r[0], r[0] % 2) for r in rows], "doc_id long, label int"))
    assert quality.weights[1] != 0  # learned from both kinds of text, not only from their shares


def test_samples_are_bounded_by_size_and_keep_every_class(spark):
    documents = document_frame(spark, [(i, "x" * (1000 if i % 2 else 5)) for i in range(40)] + [(90, ""), (91, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(90, 2), (91, 2)], "doc_id long, label int")
    texts = [r.label for r in sampled_texts(documents, labels, [0, 1, 2], 10, 500).collect()]
    assert (texts.count(0), texts.count(1), texts.count(2)) == (10, 1, 0)


def test_nothing_to_learn_from(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert document_languages(spark, str(tmp_path)).collect() == []
    rows = identify_languages(document_frame(spark), fit_languages(document_frame(spark), spark.createDataFrame([], "doc_id long, label string"))).collect()
    assert len(rows) == len(odd_documents()) and {r.lang_pred for r in rows} == {"und"}
