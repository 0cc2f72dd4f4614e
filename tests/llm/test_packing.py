import random
from collections import defaultdict

from tenderlake.llm.packing import LENGTHS, Packer, cost, pack_sequences


def total_cost(packer, sizes):
    bins = packer.pack(sizes)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    return sum(cost(packer.shrunk(sum(sizes[i] for i in b))) for b in bins)


def least_cost(packer, sizes):
    """The cheapest of all ways to share ``sizes`` out among bins."""
    best = float("inf")

    def place(i, bins):
        nonlocal best
        if i == len(sizes):
            best = min(best, sum(cost(packer.shrunk(b)) for b in bins))
            return
        for k in range(len(bins)):
            if bins[k] + sizes[i] <= packer.lengths[-1]:
                place(i + 1, [*bins[:k], bins[k] + sizes[i], *bins[k + 1:]])
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_costs_stay_close_to_an_exhaustive_search():
    rng = random.Random(1)
    packer, ratios = Packer(), []
    for _ in range(60):
        sizes = [min(8192, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(7)]
        ratios.append(total_cost(packer, sizes) / least_cost(packer, sizes))
    assert max(ratios) < 1.35 and sum(ratios) / len(ratios) < 1.06


def test_several_lengths_cost_no_more_than_the_best_single_one():
    rng = random.Random(2)
    for sizes in ([601] * 4000, [300] * 500 + [1500] * 500, [rng.randrange(1, 512) for _ in range(3000)], [4097] * 10 + [40] * 2000):
        single = min(total_cost(Packer((n,)), sizes) for n in LENGTHS if n >= max(sizes))
        assert total_cost(Packer(), sizes) <= single * 1.001


def test_few_documents_wait_and_sizes_may_be_given(spark):
    docs = spark.range(0, 30_000, 1, 1).selectExpr("id as doc_id", "'x' as text", "600 as n_tokens")
    rows = pack_sequences(docs, size_col="n_tokens").collect()
    assert len(rows) == 30_000 and {r.n_words for r in rows} == {600}
    assert len({r.sequence_id for r in rows}) == 10_000 and {r.sequence_length for r in rows} == {2048}


def test_every_word_has_one_place_and_sequences_are_full(spark):
    rng = random.Random(2)
    counts = [0, 1, 511, 512, 8191, 8192, 50_000] + [int(rng.lognormvariate(5.5, 1)) + 1 for _ in range(3000)]
    rows = [(i, "w " * n, "x") for i, n in enumerate(counts)] + [(None, None, "x"), (None, "a b", "x"), (5, "w " * counts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position string").repartition(2)
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in pack_sequences(docs).collect():
        parts[r.doc_id].append((r.first_word, r.n_words))
        if r.sequence_id is not None:
            sequences[r.sequence_id, r.sequence_length].append((r.position, r.n_words + 1))
    for i, n in enumerate(counts):
        pieces = sorted(set(parts[i]))
        assert sum(k for _, k in pieces) == n and [f for f, _ in pieces] == [sum(k for _, k in pieces[:j]) for j in range(len(pieces))]
    assert len(parts[5]) == 4 and sorted(parts[None]) == [(0, 0), (0, 2)]
    for (_, length), held in sequences.items():
        held.sort()
        assert length in LENGTHS and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= length
    assert sum(n for held in sequences.values() for _, n in held) > 0.97 * sum(length for _, length in sequences)
    assert len({i for i, _ in sequences}) == len(sequences)
    assert pack_sequences(docs.limit(0)).count() == 0
