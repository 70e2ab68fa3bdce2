"""Encoding against the tokenizers library, and the pipeline on odd rows."""

import os
import random
import tracemalloc

import corpus_pipeline
import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tavola.llm import bpe

TEXTS = ["", None, "<|endoftext|>a<|endoftext|> b", " \n\n  x\t\t y  ", "'s I'll don't", "a" * 5000, "=" * 300, " " * 200 + "z", "Größe 日本語 🎉🇩🇪 é",
         "\x1c\x85  x", "once upon a time 12345 times, thirty-one!", "".join(random.Random(1).choices("acgtGATTACA", k=300_000))]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    vocabulary = bpe.load_vocabulary(spark)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    rows = docs.withColumn("ids", bpe.encode(vocabulary)).withColumn("back", bpe.decode(vocabulary)).orderBy("doc_id").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [w.ids for w in want]
    assert [r.back for r in rows] == [t or "" for t in TEXTS]
    checked = docs.select("doc_id", bpe.encode_and_check(vocabulary).alias("c")).orderBy("doc_id").collect()
    assert [(r.c.ids, r.c.lossless) for r in checked] == [(r.ids, True) for r in rows]


def test_a_batch_of_long_texts_becomes_python_objects_piece_by_piece():
    batch = pa.array(["x" * 100_000] * 400 + [None, ""])
    tracemalloc.start()
    lengths = [[len(text or "") for text in chunk] for chunk in bpe._chunks(batch)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(lengths, []) == [100_000] * 400 + [0, 0]
    assert peak < 5_000_000  # the batch has 40 MB


def test_pipeline_stages_take_odd_and_no_rows(spark, data_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    odd = [(1, None, None, None, None), (None, "no id here", "en", "s", 1), (2, "", "en", "s", 0), (3, "two words", "en", "s", 9), (3, "two words", "en", "s", 9)]
    for rows in (odd, []):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, spark.createDataFrame(rows, columns), f"{data_dir}/sf0.001")
            assert name == "encoding" or got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert got.count() <= len(rows)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.where("not lossless").count() == 0
    assert 100 < out.count() < 200
