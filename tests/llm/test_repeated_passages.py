import random
import re

import pytest

from tenderlake.llm.repeated_passages import cut_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width):
    """Every window of every text looked up in a dictionary of first places."""
    def key(row):
        return (row[0] is None, row[0] or 0)

    first = {}
    for row in sorted(rows, key=key):
        words = WORD.findall(row[1] or "")
        for s in range(len(words) - width + 1):
            first.setdefault(tuple(words[s:s + width]), (key(row), s))
    out = []
    for row in rows:
        words = WORD.findall(row[1] or "")
        cut = set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s:s + width])] < (key(row), s):
                cut.update(range(s, s + width))
        out.append((row[0], len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)))
    return sorted(out, key=str)


@pytest.mark.parametrize("width", [5, 20])
def test_cuts_equal_a_lookup_of_every_window(spark, width):
    rng = random.Random(width)
    passage = [f"p{i}" for i in range(50)]
    texts = [None, "", "  \n ", "few words only", "été " * 70, "same " * 5000, "same " * 60 + "end"]
    for i in range(120):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 300))]
        if i % 3 == 0:
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randrange(20):]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[20:40] + [" ".join(f"long{i % 20011}" for i in range(40000))]
    rows = [((i * 7) % 1009, t) for i, t in enumerate(texts)]
    rows += [rows[30], (None, texts[50] + " tail"), (None, None)]
    docs = spark.createDataFrame([(5, "x", d, t) for d, t in rows], "n_words int, hash string, doc_id long, text string").repartition(4)
    done = cut_repeated_passages(docs, width)
    assert done.columns == ["hash", "doc_id", "text", "n_words", "n_removed"]
    found = sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text))) for r in done.collect()), key=str)
    assert found == expected(rows, width)


def test_formatting_of_what_stays_is_kept_and_an_empty_table_works(spark):
    text = "a b\n\nc  d e f\tg h"
    docs = spark.createDataFrame([(1, "c d e"), (2, text)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in cut_repeated_passages(docs, 3).collect()} == {1: "c d e", 2: "a b\n\nf\tg h"}
    assert cut_repeated_passages(docs.limit(0), 3).count() == 0
