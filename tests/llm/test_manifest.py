import hashlib
import random

from tenderlake.llm.manifest import build_manifest, siblings_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """The top digest and, for each leaf, its siblings on the way there."""
    ways, nodes, held = [[] for _ in digests], list(digests), [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in held[k]:
                    ways[leaf] += [nodes[j] for j in run if j != k]
        nodes, held = [digest(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in held[k]] for run in runs]
    return nodes[0], ways


def by_hand(rows):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        of_source = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = (of_source, *climb([leaf(r) for r in of_source]))
    root, tops = climb([trees[s][1] for s in sources])
    return sorted((str(r[0]), leaf(r), subroot, root, digest(*way, *top))
                  for (of_source, subroot, ways), top in zip(trees.values(), tops) for r, way in zip(of_source, ways))


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def test_every_digest_and_proof_equals_a_plain_tree(spark):
    rng = random.Random(8)
    sources = [None, "", "é", "z", *(f"s{i}" for i in range(30))]
    rows = [(i, rng.choice(sources) if i % 3 else "hot", rng.choice([None, "en"]), rng.randrange(9), rng.choice([None, "", "Text é 🙂", "A" * 50])) for i in range(900)]
    rows += [(None, "hot", None, None, None), (None, "hot", None, None, "x"), rows[5], rows[5], (7, "hot", "en", 1, "other"), (1000, "lone", None, 1, "x")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(6)
    checked = build_manifest(docs).check(docs)
    found = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in checked.select("*", siblings_digest(checked.siblings).alias("proof")).collect())
    assert found == by_hand(rows)
    assert checked.where("not verified or folded_root <> root").count() == 0


def test_changed_and_missing_documents_do_not_verify(spark):
    rows = [(i, f"s{i % 2}", "en", 1, f"text {i}", "x") for i in range(40)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    now = [r if r[0] != 3 else (*r[:4], "changed", "y") for r in rows if r[0] != 8] + [(99, "s1", "en", 1, "new", "x")]
    found = {r.doc_id: r for r in manifest.check(spark.createDataFrame(now, SCHEMA)).collect()}
    assert sorted(found) == list(range(40)) and sorted(i for i, r in found.items() if not r.verified) == [3, 8]
    assert found[8].folded_root is None and found[3].folded_root not in (None, found[3].root)


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    row = build_manifest(one).check(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:1", "-" * 4) and row.siblings == [] and row.verified
    assert build_manifest(one.limit(0)).check(one).count() == 0
