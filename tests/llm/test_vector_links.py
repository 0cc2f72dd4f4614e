import numpy as np

from tenderlake.llm.vector_links import _candidates, _table_layout, embedding_links, link_vectors
from tests.conftest import data_root


def brute_force(rows, least=0.93):
    """Number of links and component of each id, from every pair of one label."""
    good = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector and None not in vector and np.isfinite(vector).all() and np.any(vector):
            good[vec_id] = (np.array(vector, dtype=np.float64), label)
    links = {i: {i} for i in good}
    for label in {label for _, label in good.values()}:
        ids = [i for i in good if good[i][1] == label]
        units = np.array([good[i][0] / np.linalg.norm(good[i][0]) for i in ids])
        for a, b in np.argwhere(units @ units.T >= least):
            links[ids[a]].add(ids[b])
    component = {i: i for i in good}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            low = min(component[j] for j in near)
            changed |= low < component[i]
            component[i] = low
    return {i: (len(links[i]) - 1, component[i]) for i in good}


def test_all_links_of_the_landed_vectors_are_found(spark):
    folder = f"{data_root()}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected = brute_force(rows)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark, folder).collect()}
    assert len(found) == len(rows) and sum(found[i] == expected[i] for i in expected) >= 0.99 * len(expected)


def test_recall_near_the_limit_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 64))
    close = base + rng.normal(size=base.shape) * 0.3
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)] + [(1000 + i, v.tolist(), i % 3) for i, v in enumerate(close)]
    rows += [(2000 + i, base[7].tolist(), 1) for i in range(40)] + [rows[5], rows[5]]
    odd = [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 64, 1), (3003, [None] + [1.0] * 63, 1), (3004, [float("nan")] * 64, 1),
           (3005, base[7].tolist(), None), (3006, [1.0, 2.0], 1), (None, base[7].tolist(), 1), (3007, [float("inf")] * 64, 1)]
    expected = brute_force(rows)
    table = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, embedding array<float>, label int, hash int").repartition(3)
    found = link_vectors(table).collect()
    assert len(found) == len(rows) + len(odd)
    result = {r.vec_id: r for r in found}
    total, got = (sum(n for n, _ in expected.values()), sum(result[i].n_links for i in expected))
    assert 0.9 * total <= got <= total and all(result[i].n_links <= expected[i][0] for i in expected)
    assert result[2000].component_id == 7 and result[2000].n_links >= 40 and not result[2000].kept
    for vec_id, *_ in odd:
        assert (result[vec_id].n_links, result[vec_id].component_id, result[vec_id].kept) == (0, vec_id, True)
    assert link_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_dimension_are_linked(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size, n in ((64, 200), (48, 100), (6, 80), (20, 3), (3, 1)):
        base = rng.normal(size=(n, size))
        for v in (base, base + rng.normal(size=base.shape) * 0.2, base[:2]):
            rows += [(len(rows) + i, x.tolist(), 1) for i, x in enumerate(v)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)).collect()}
    for size in (64, 48, 6, 20, 3):
        expected = brute_force([r for r in rows if len(r[1]) == size])
        total, got = sum(n for n, _ in expected.values()), sum(found[i].n_links for i in expected)
        assert 0.9 * total <= got <= total and all(found[i].n_links <= n for i, (n, _) in expected.items())
        if size in (20, 3):
            assert got == total > 0


def test_buckets_stay_small_however_many_vectors(spark):
    for vectors in (10**3, 10**5, 10**7, 10**9):
        width, chunks, tables = _table_layout(vectors, 64, 0.93)
        assert 2**width >= vectors and chunks * width <= 64
        assert (1 - (1 - np.arccos(0.93) / np.pi) ** width) ** tables <= 0.02
    rng = np.random.default_rng(8)
    compared = []
    for n in (1000, 8000):
        base = rng.normal(size=(n // 2, 64))
        rows = [(i, 1, v.tolist(), 64) for i, v in enumerate(np.concatenate([base, base + rng.normal(size=base.shape) * 0.3]))]
        compared.append(_candidates(spark.createDataFrame(rows, "key long, label int, vector array<double>, size int"), 0.93).count() / n)
    assert all(0.45 <= per_vector <= 0.6 for per_vector in compared)
