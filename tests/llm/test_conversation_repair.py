import hashlib
import heapq
import random
import re
from collections import defaultdict

from tenderlake.llm.conversation_repair import conversation_digests, repair_conversations


# All conversations below are made up for the tests.
def cheapest(rows):
    """Cost, edits and lines of the best repair, by trying all edits in order of cost
    and then of the alphabet. ``rows`` are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        then = {"": "user", "s": "user", "u": "assistant", "a": "user"}[roles[-1:]]
        heapq.heappush(heap, (cost + 2, audit + "I", at, roles + then[0], (*lines, f"{then}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + then[0], (*lines, f"{then}:{text}")))
                if role[:1] == then[0] or (role[:1] == "s" and not roles):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))


def by_hand(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, held in sorted(conversations.items()):
        held.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        judged, seen = [], set()
        for _, role, text in held:
            end = text.rstrip(" \t\n\x0b\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            judged.append((role, text, fault))
            seen.add((role, text))
        turns = {t for t, _, _ in held if t is not None}
        heads = [role[:1] for _, role, _ in held]
        cost, audit, lines = cheapest(judged)
        yield (conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")),
               sum(a + b not in ("su", "ua", "au") for a, b in zip(heads, heads[1:])), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def repaired(rows, **options):
    fixed, report = repair_conversations(rows, **options)
    empty = hashlib.sha256(b"").hexdigest()
    found = report.join(conversation_digests(fixed), "conv_id", "left")
    return sorted((r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.sha256 or empty) for r in found.collect())


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(9)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "", "unknown"]
    texts = [None, "", " \n", "One.", "Two!", "three", "Four? ", "é.", "five"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}.")
            for c in range(300) for _ in range(rng.randrange(1, 14))]
    rows += [(None, 1, "user", "Lost."), *[(500, i, "assistant" if i % 3 else "user", f"{i}." if i % 7 else "same") for i in range(200)]]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, rank int").repartition(3)
    expected = list(by_hand(rows))
    assert repaired(table) == expected
    # Long conversations: runs of three rows, summed up over several levels.
    assert repaired(table, per_run=3) == expected


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    fixed, report = repair_conversations(rows)
    assert fixed.count() == report.count() == conversation_digests(fixed).count() == 0
