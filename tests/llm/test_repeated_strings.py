import hashlib
import random

from tenderlake.llm.repeated_strings import cut_repeated_strings, first_strings_only


def by_hand(rows, width):
    """Bytes kept, removed and runs removed, for (id, text) rows in order."""
    first = {}
    last_id = max((i for i, _ in rows if i is not None), default=0) + 1
    texts = [(last_id if i is None else i, (t or "").encode()) for i, t in rows]
    for i, data in texts:
        for at in range(len(data) - width + 1):
            string = data[at:at + width]
            first[string] = min(first.get(string, i), i)
    results = []
    for i, data in texts:
        gone = [False] * len(data)
        for at in range(len(data) - width + 1):
            if first[data[at:at + width]] < i:
                gone[at:at + width] = [True] * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        results.append((i, kept, len(data), sum(gone), runs))
    return results


def found(docs, **options):
    last_id = max((r.doc_id for r in docs.collect() if r.doc_id is not None), default=0) + 1
    return sorted((last_id if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
                  for r in cut_repeated_strings(docs, **options).collect())


def test_cuts_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = ["alpha", "be", "gamma", "délta", "ε", "zeta-zeta", "eta,", "theta", "iota\n", "kappa"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 40))) for _ in range(12)]
    rows = [(None, passages[0]), (7, None), (8, ""), (9, "short"), (10, "ab" * 300), (11, "x" + "ab" * 200), (12, "a" * 500), (13, "a" * 49), (14, "a" * 50)]
    rows += [(100 + i, " ".join(rng.choice([rng.choice(passages), rng.choice(words)]) for _ in range(rng.randrange(1, 9)))) for i in range(150)]
    rows += [(150, passages[1] + passages[2]), rows[20], rows[20], (None, passages[0] + "!")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, seed int").repartition(5)
    assert found(docs) == sorted(by_hand(rows, 50))
    assert found(docs, width=64) == sorted(by_hand(rows, 64))


def test_a_long_text_and_columns_of_clashing_names(spark):
    rng = random.Random(4)
    long = "".join(rng.choice("abcdefgh ") for _ in range(400_000))
    docs = spark.createDataFrame([(2, long[1000:2000] + "#" + long[-60:], "k", 1), (1, long, "k", 1), (3, long, None, None)],
                                 "doc_id int, text string, kept string, id int")
    done = cut_repeated_strings(docs)
    assert done.columns == ["doc_id", "id", "kept", "n_bytes", "n_removed", "n_spans"]
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in done.collect()} == {
        1: (0, 0, long.encode()), 2: (1060, 2, b"#"), 3: (400_000, 1, b"")}
    assert cut_repeated_strings(docs.limit(0)).count() == 0


def test_digests_of_the_documents_table(spark, scratch):
    rows = [(1, "é" * 60), (2, "a" + "é" * 40), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    expected = [(i, n, gone, runs, hashlib.sha256(kept).hexdigest()) for i, kept, n, gone, runs in by_hand(rows, 50)]
    assert sorted(tuple(r) for r in first_strings_only(spark, scratch).collect()) == expected
