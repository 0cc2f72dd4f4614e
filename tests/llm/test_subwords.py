import os
import random

import numpy as np
import sentencepiece

from tenderlake.llm.subwords import encode_and_decode


def test_ids_and_text_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = [None, "", " ", "  a  b ", "a\nb\r\n\tc", " ▁x▁", "<s> </s> <unk> <0x0A>", "\x00", "漢字🙂 é", " " * 70 + "x" + " " * 17,
             "x" * 3000 + " " + "ab" * 300, "été " * 5000]
    texts += ["".join(rng.choice("ab the.,\n-ingER é1") for _ in range(rng.randrange(1, 400))) for _ in range(300)]
    rows = [(None if i == 20 else i, text, "x") for i, text in enumerate(texts)] + [(5, texts[5], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encode_and_decode(docs, path).collect()), key=str)
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, ids, library.decode(ids)))
    assert found == sorted(expected, key=str)
    assert encode_and_decode(docs.limit(0), path).count() == 0
