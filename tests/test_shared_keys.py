"""Groups of linked records, against a plain union of sets."""

import random

from tenderlake.operators.shared_keys import groups_by_shared_keys
from tenderlake.plans import versions
from tests.conftest import data_root


def grouped(pairs):
    groups = {i: {i} for i, k in pairs if i is not None and k is not None}
    by_key = {}
    for i, k in pairs:
        if i is not None and k is not None:
            other = by_key.setdefault(k, i)
            if groups[other] is not groups[i]:
                groups[other] |= groups[i]
                for member in groups[i]:
                    groups[member] = groups[other]
    return {i: (min(g), len(g)) for i, g in groups.items() if len(g) > 1}


def test_long_chains_and_common_keys_are_one_group(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03d}", f"k{j}") for i in range(150) for j in (i, i + 1)]
    rows = chain + [(f"h{i}", "hot") for i in range(200)] + [(f"r{rng.randrange(300)}", f"q{rng.randrange(300)}") for _ in range(300)]
    rows += [("alone", "own"), (None, "k1"), ("none", None), rows[0]]
    rng.shuffle(rows)
    found = {r.id: r.group for r in groups_by_shared_keys(spark.createDataFrame(rows, "id string, key string")).collect()}
    assert found == {i: name for i, (name, _) in grouped(rows).items()}
    assert groups_by_shared_keys(spark.createDataFrame([], "id string, key string")).count() == 0


def test_purchases_under_several_ids(spark):
    data_dir = f"{data_root()}/sf0.001"
    pairs = []
    for r in versions.latest_version_per_contract(spark, data_dir).collect():
        content = (r.cnpj_contratada, r.numero_aviso, r.ano_compra, r.objeto)
        pairs += [(r.id, r.numero_controle_pncp), (r.id, None if None in content else content)]
    found = {r.id: (r.purchase_id, r.contracts) for r in versions.link_same_purchases(spark, data_dir).collect()}
    assert found == grouped(pairs)
