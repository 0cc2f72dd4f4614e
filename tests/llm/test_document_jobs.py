"""The jobs over ``documents``, column by column against plain Python, and the corpus
pipeline stage by stage."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tenderlake.llm import packing, repeated_passages, sharding, shingle_join, subwords
from tests.conftest import data_root
from tests.llm.test_repeated_passages import expected as kept_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """A folder with a small table of documents, and its rows."""
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    texts = [None, "", " \n", "Three Words only", "x"]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(5, 200))) for _ in range(80)]
    texts += [texts[10], texts[10].upper(), texts[11] + " end", texts[12] + "\n" + texts[13]]
    rows = list(enumerate(texts))
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_kept_words(spark, documents):
    folder, rows = documents
    found = sorted(map(tuple, repeated_passages.first_occurrences_only(spark, folder).collect()))
    assert found == sorted((i, n, cut, sha(kept)) for i, n, cut, kept in kept_words(rows, 20))


def test_subwords(spark, documents):
    folder, rows = documents
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {i: library.encode(text or "", add_bos=True, add_eos=True) for i, text in rows}
    assert sorted(map(tuple, subwords.document_subwords(spark, folder).collect())) == [
        (i, len(x), sha(np.array(x, "<u4").tobytes()), sha(library.decode(x))) for i, x in sorted(ids.items())]


def test_similarity_groups(spark, documents):
    folder, rows = documents
    sets, name = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = sorted(tuple(r)[:3] for r in shingle_join.document_similarity_groups(spark, folder).select("doc_id", "n_shingles", "component_id").collect())
    assert found == [(i, len(sets[i]), name[i]) for i in sorted(sets)]


def test_shards_and_sequences(spark, documents):
    folder, rows = documents
    found = sharding.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows}
    for shard in range(24):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 24, len(rows) // 24 + 1)
    words = packing.document_sequences(spark, folder).groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()
    assert {r.doc_id: r.n for r in words} == {i: len(WORD.findall(t or "")) for i, t in rows}


def test_pipeline_stages_keep_columns_and_drop_what_they_should(spark):
    folder = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("spans", F.lit("x")).withColumn("n_words", F.lit(1))
    sound = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi").orderBy(F.length("text").desc()).first()
    # The credential is made up for the test.
    added = [{"doc_id": 10**6, "text": sound.text}, {"doc_id": 10**6 + 1, "text": sound.text.replace(" ", " token=Zx81kQpw77 ", 1)}, {"doc_id": 10**6 + 2}, {"text": ""}, {"doc_id": None, "text": None}]
    docs = docs.unionByName(spark.createDataFrame([tuple(row.get(c) for c in docs.columns) for row in added], ", ".join(map(" ".join, docs.dtypes)))).repartition(4)
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        left.append(docs.count())
    assert left[0] > left[1] > left[2] == left[3] == left[4]
    assert docs.where(F.col("text").contains("Zx81kQpw77")).count() == 0 and docs.where(F.col("doc_id") == 10**6).count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sequences.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
