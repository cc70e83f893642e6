import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenurelens.llm.packing import Limits, pack_documents
from tenurelens.llm.queries import tokenizer_path

from .texts import document_frame, odd_documents

SPACES = [(30, "a  b \n c\n d \t\n\n  e "), (31, " lead"), (32, "<|endoftext|> it's  fine   x \x1c y"), (33, "x\n\n y\n ")]


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=50)])
def test_every_id_is_packed_once(spark, limits):
    rows = [r for r in dict(odd_documents()).items() if r[0]] + SPACES + [(100 + i, "tiny") for i in range(300)]
    got = pack_documents(document_frame(spark, rows).repartition(3), tokenizer_path(), limits).collect()
    model = Tokenizer.from_file(tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in got:
        assert len(p.ids) == p.length > 0
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc, text in rows:
        own = sorted(pieces[doc], key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        size = sum(p.length for p in parts)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert size <= min(limits.tokens, limits.loss_tokens)
        assert len(parts) <= limits.segments
        assert size == limits.tokens or size & (size - 1) == 0


def test_prompts_do_not_count_as_loss(spark):
    rows = spark.createDataFrame([(i, "word " * 30, 5) for i in range(40)], "doc_id long, text string, n_loss_tokens int").coalesce(1)
    got = pack_documents(rows, tokenizer_path(), Limits(tokens=128, loss_tokens=20), with_ids=False)
    per = got.selectExpr("sequence_id", "greatest(0, least(length, start + length - doc_tokens + 5)) as loss", "length") \
        .groupBy("sequence_id").sum("loss", "length").collect()
    assert max(r[1] for r in per) <= 20
    assert sum(r[2] == 128 for r in per) >= 5


def test_no_documents(spark):
    assert pack_documents(document_frame(spark, []), tokenizer_path()).count() == 0


@pytest.mark.parametrize("name,plain", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_other_vocabularies_and_plain_control_strings(spark, name, plain):
    path = os.path.join(os.path.dirname(tokenizer_path()), name)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = plain
    rows = [(1, "It's  Fine, 123 times <|endoftext|> (really)"), *SPACES[1:]]
    got = {r.doc_id: r.ids for r in pack_documents(document_frame(spark, rows).coalesce(1), path, Limits(tokens=4096), plain=plain)
           .orderBy("start").groupBy("doc_id").agg(F.flatten(F.collect_list("ids")).alias("ids")).collect()}
    assert got == {i: [*model.encode(t, add_special_tokens=False).ids, 0] for i, t in rows}
