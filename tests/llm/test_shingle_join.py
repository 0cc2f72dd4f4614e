import random
import re

import pytest
from pyspark.sql import functions as F

from tenderlake.llm import shingle_join
from tenderlake.llm.components import connected_components
from tenderlake.llm.shingle_join import jaccard_groups, one_of_each_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, group string, component long, n long"


def shingles(text, width):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    """Every pair compared, links followed with a union of groups."""
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        known = [x for x in (names.get(root(i)), doc_id) if x is not None]
        names[root(i)] = min(known) if known else None
    return sorted(((d, len(sets[i]), names[root(i)] if sets[i] else d) for i, (d, _) in enumerate(rows)), key=str)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_groups_equal_comparing_every_pair(spark, width, percent):
    rng = random.Random(width)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "One  two\tthree\nfour", "été à la plage", "a b c d e"]
    passage = [f"p{i}" for i in range(60)]
    for n in (8, 30, 120, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(n)]
        texts += [edited(rng, base, rng.randrange(0, 1 + n // 25)) for _ in range(25)]
    texts += [" ".join(passage + [f"own{i}-{j}" for j in range(8)]) for i in range(30)]
    texts += ["spam " * 3000, "spam " * 2990, " ".join(f"long{i}" for i in range(30000))]
    rows = [(i * 3 % 1009, text) for i, text in enumerate(texts)]
    rows += [rows[12], rows[40], (None, texts[30]), (None, None), (None, "nobody else says this here")]
    docs = spark.createDataFrame([(d, t, "g", 7, 1) for d, t in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in jaccard_groups(docs, width, percent).collect()]
    assert sorted(found, key=str) == expected(rows, width, percent)


def test_long_lists_are_shared_out_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LIST_PART", 7)
    rng = random.Random(2)
    few = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(rng.choice(few) for _ in range(rng.randrange(3, 9)))) for i in range(150)]
    base = [f"v{i}" for i in range(90)]
    rows += [(200 + i, edited(rng, base[: rng.randrange(60, 90)], rng.randrange(3))) for i in range(80)]
    for width, percent in ((1, 60), (2, 80), (1, 100)):
        found = [tuple(r) for r in jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()]
        assert sorted(found, key=str) == expected(rows, width, percent)


def test_skipped_blocks_hold_no_set_in_reach(spark):
    sizes = spark.range(1, 120).selectExpr("id n", "explode(sequence(1, 119)) m").selectExpr("*", "explode(sequence(0, int(n * 0.2))) at")
    wrong = sizes.where(shingle_join._can_reach(80, "n", "at", "m", "0")).where(
        ~F.array_contains(shingle_join._blocks_in_reach(80, "n", "at"), shingle_join._block(F.col("m"))))
    assert wrong.count() == 0
    assert sizes.where(F.array_contains(shingle_join._blocks_in_reach(80, "n", "at"), shingle_join._block(F.col("m")))).count() < sizes.count() / 3


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "c"), (2, text + " more", "b"), (9, "other words entirely", "i"), (9, "other words entirely", "i"),
            (None, text, "n"), (None, "nothing like it here", "o"), (None, None, None), (7, None, "e"), (8, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[i] for i in (1, 2, 5, 6, 7, 8)}, key=str)


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5000, i) for i in range(200, 260)] + [(5000, 5000), (None, 3), (201, 5000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in range(200, 260)}, 5000: 200}
