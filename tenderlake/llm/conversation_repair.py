"""Repairs the order of speakers in conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in turns,
beginning with the user and ending with the assistant. Rows may be kept, given the other
speaker, deleted, or joined by new empty rows. Four states tell what has been said last,
so an edit only leads from one state to another at a cost.

The cheapest way is found by divide and conquer: forward costs of the first half and
backward costs of the second meet in the middle at one of the states, and both halves
are solved between fixed states in the same way. Memory grows with the length of what
is solved at once and not with its square or the number of ways. Long conversations are
cut into runs that tasks sum up as costs between states; the same method then decides
where the way passes from run to run, before each run is solved by itself.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.ranks import ranked
from tenderlake.llm.staging import staged

#: Rows that are solved at once, and runs that are summed up at once.
RUN = 1024

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: States: nothing said, or who spoke last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 40

#: A row's fault, and the mark that ends a conversation.
SOUND, TRUNCATED, BLANK, DUPLICATE, END = ".", "t", "b", "d", "$"

#: Costs from state to state, and the place of each way's edits among those from the
#: same state, in alphabetical order.
Table = tuple[tuple[tuple[int, int], ...], ...]


@lru_cache(maxsize=None)
def row_edits(speaker: str, fault: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that take a row from state to state, each as its cost and
    letters: any insertions before the row, then the edit of the row. Of equally cheap
    ones, the first in the alphabet."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, before = start, ""
        for _ in range(4):
            cost = COSTS[INSERT] * len(before)
            if fault == END:
                options = [(0, "", ASSISTANT)] if state in (NOTHING, ASSISTANT) else []
            else:
                options = [(COSTS[DELETE], DELETE, state)]
                if fault in (SOUND, TRUNCATED):
                    more = TRUNCATED_COST if fault == TRUNCATED else 0
                    options.append((COSTS[REROLE] + more, REROLE, _NEXT[state]))
                    said = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(speaker)
                    if said == _NEXT[state] or (said == SYSTEM and state == NOTHING):
                        options.append((COSTS[KEEP] + more, KEEP, said))
            for added, letter, end in options:
                way = (cost + added, before + letter)
                ways[start, end] = min(ways.get((start, end), way), way)
            state, before = _NEXT[state], before + INSERT
    return ways


@lru_cache(maxsize=None)
def _row_table(speaker: str, fault: str) -> Table:
    ways = row_edits(speaker, fault)
    letters = [sorted(ways[s, e][1] for e in range(4) if (s, e) in ways) for s in range(4)]
    return tuple(tuple((ways[s, e][0], letters[s].index(ways[s, e][1])) if (s, e) in ways else (_NEVER, 0) for e in range(4)) for s in range(4))


def _forward(tables: list[Table], start: int) -> list[tuple[int, int]]:
    """Cost of each state after all ``tables`` from ``start``, and the place of its
    cheapest edits in the alphabet. Edits that end in different states differ before
    one of them ends, so places can be compared step by step."""
    found = [(0, 0) if state == start else (_NEVER, 0) for state in range(4)]
    for table in tables:
        ways = [min((found[s][0] + table[s][e][0], found[s][1], table[s][e][1]) for s in range(4)) for e in range(4)]
        places = sorted({way[1:] for way in ways if way[0] < _NEVER})
        found = [(way[0], places.index(way[1:])) if way[0] < _NEVER else (_NEVER, 0) for way in ways]
    return found


def _backward(tables: list[Table], end: int) -> list[int]:
    """Cost from each state before ``tables`` to ``end``."""
    costs = [0 if state == end else _NEVER for state in range(4)]
    for table in reversed(tables):
        costs = [min(table[s][e][0] + costs[e] for e in range(4)) for s in range(4)]
    return costs


def crossings(tables: list[Table], start: int, end: int) -> list[int]:
    """The states between the ``tables`` on the cheapest way from ``start`` to ``end``
    whose edits come first in the alphabet."""
    if len(tables) < 2:
        return []
    half = len(tables) // 2
    ahead, back = _forward(tables[:half], start), _backward(tables[half:], end)
    middle = min(range(4), key=lambda state: (ahead[state][0] + back[state], ahead[state][1]))
    return [*crossings(tables[:half], start, middle), middle, *crossings(tables[half:], middle, end)]


@lru_cache(maxsize=100_000)
def _solved(speakers: str, faults: str, start: int, end: int) -> list[dict]:
    """The edits of each row between two states."""
    states = [start, *crossings([_row_table(*row) for row in _rows(speakers, faults)], start, end), end]
    rows = []
    for (speaker, fault), before, after in zip(_rows(speakers, faults), states, states[1:]):
        cost, letters = row_edits(speaker, fault)[before, after]
        new, state = [], before
        for _ in range(letters.count(INSERT)):
            state = _NEXT[state]
            new.append(_NAMES[state])
        rows.append({"letters": letters, "cost": cost, "new": new, "role": _NAMES[_NEXT[state]] if letters.endswith(REROLE) else None})
    return rows


_TABLE = "array<array<struct<cost: bigint, place: int>>>"
_TABLE_TYPE = pa.list_(pa.list_(pa.struct([("cost", pa.int64()), ("place", pa.int32())])))
_EDITS = "array<struct<letters: string, cost: bigint, new: array<string>, role: string>>"
_EDITS_TYPE = pa.list_(pa.struct([("letters", pa.string()), ("cost", pa.int64()), ("new", pa.list_(pa.string())), ("role", pa.string())]))


def _rows(speakers: str, faults: str) -> list[tuple[str, str]]:
    """Speaker and fault of each row; the end mark has no speaker."""
    return list(zip_longest(speakers, faults, fillvalue=""))


def _summed_up(tables: list[Table]) -> list:
    return [[{"cost": cost, "place": place} for cost, place in _forward(tables, start)] for start in range(4)]


def _tables(run: list) -> list[Table]:
    return [tuple(tuple((way["cost"], way["place"]) for way in ways) for ways in table) for table in run]


def _table_of_rows():
    @F.arrow_udf(_TABLE)
    def table(speakers: pa.Array, faults: pa.Array) -> pa.Array:
        return pa.array([_summed_up([_row_table(*row) for row in _rows(*run)]) for run in zip(speakers.to_pylist(), faults.to_pylist())], _TABLE_TYPE)
    return table


def _table_of_tables():
    @F.arrow_udf(_TABLE)
    def table(runs: pa.Array) -> pa.Array:
        return pa.array([_summed_up(_tables(run)) for run in runs.to_pylist()], _TABLE_TYPE)
    return table


def _states():
    @F.arrow_udf("array<int>")
    def states(runs: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        """The state before each table, and the one after the last."""
        return pa.array([[s, *crossings(_tables(run), s, e), e] for run, s, e in zip(runs.to_pylist(), starts.to_pylist(), ends.to_pylist())], pa.list_(pa.int32()))
    return states


def _edits():
    @F.arrow_udf(_EDITS)
    def edits(speakers: pa.Array, faults: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([_solved(*run) for run in zip(*(c.to_pylist() for c in (speakers, faults, starts, ends)))], _EDITS_TYPE)
    return edits


def _between(runs: DataFrame, longest: int, per_run: int) -> DataFrame:
    """The states ``start`` and ``end`` between which the best way takes each run.
    ``runs`` has ``conv_id``, the run's place ``at`` and its ``table``; no conversation
    has more than ``longest``."""
    groups = staged(runs.groupBy("conv_id", F.expr(f"at div {per_run}").alias("group")).agg(
        F.array_sort(F.collect_list(F.struct("at", "table"))).alias("runs")), "conversation_runs")
    if longest <= per_run:
        groups = groups.withColumn("start", F.lit(NOTHING)).withColumn("end", F.lit(ASSISTANT))
    else:
        upper = groups.select("conv_id", F.col("group").alias("at"), _table_of_tables()("runs.table").alias("table"))
        groups = groups.join(_between(upper, -(-longest // per_run), per_run).withColumnRenamed("at", "group"), ["conv_id", "group"])
    solved = groups.select("conv_id", _states()("runs.table", "start", "end").alias("states"), "runs")
    return solved.select("conv_id", "states", F.posexplode("runs").alias("nth", "run")).select(
        "conv_id", "run.at", F.get("states", F.col("nth")).alias("start"), F.get("states", F.col("nth") + 1).alias("end"))


def _times(text: Column, part: str) -> Column:
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part))


def repair_conversations(rows: DataFrame, per_run: int = RUN) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows of a conversation are taken by turn, nulls first, then by role and text. A row
    is blank (nothing but white space), else a duplicate (role and text seen earlier in
    the conversation), else truncated (does not end in ``.``, ``!`` or ``?``), or sound.
    Blank rows and duplicates are deleted; a truncated row that stays costs extra. Null
    roles and texts count as empty. Rows without ``conv_id`` are left out. Other columns
    are not read.

    Returns two tables. The repaired rows: ``conv_id``, ``row`` (the place of the row it
    was, or was put before) and ``nth`` (which give the order), ``role``, ``text`` and
    ``edit`` (K kept, R given the other speaker, I inserted). And, per conversation:
    ``gaps`` (turns missing between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` (neighbours that may not follow each
    other), ``cost`` of the repair and ``audit``, the letters of all edits in order.
    """
    said = rows.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = ranked(said.withColumn("print", F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"))),
                   "conv_id", ["turn", "role", "text"], "conversation_turns")

    repeated = turns.groupBy("conv_id", "print").agg(F.min("rank").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    text, speaker = F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.substring("role", 1, 1)
    fault = (F.when(text == "", BLANK).when(F.col("rank") > F.col("first"), DUPLICATE)
             .when(F.right(text, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    marked = turns.join(repeated, ["conv_id", "print"], "left").select(
        "conv_id", "n", "rank", F.when(speaker.isin("s", "u", "a"), speaker).otherwise("-").alias("speaker"), fault.alias("fault"))
    gathered = marked.groupBy("conv_id", "n", F.expr(f"rank div {per_run}").alias("at")).agg(F.array_sort(F.collect_list(F.struct("rank", "speaker", "fault"))).alias("r"))
    ending = F.when(F.element_at("r", -1)["rank"] == F.col("n") - 1, END).otherwise("")
    runs = staged(gathered.select("conv_id", "at", F.array_join("r.speaker", "").alias("speakers"), F.concat(F.array_join("r.fault", ""), ending).alias("faults")), "conversation_rows")

    longest = (runs.agg(F.max("at")).first()[0] or 0) + 1
    if longest == 1:
        solved = runs.withColumn("start", F.lit(NOTHING)).withColumn("end", F.lit(ASSISTANT))
    else:
        solved = runs.join(_between(runs.select("conv_id", "at", _table_of_rows()("speakers", "faults").alias("table")), longest, per_run), ["conv_id", "at"])
    edits = staged(solved.select("conv_id", "at", "speakers", "faults", _edits()("speakers", "faults", "start", "end").alias("edits")), "conversation_edits")

    each = edits.select("conv_id", "at", F.posexplode("edits").alias("nth", "edit")).select("conv_id", (F.col("at") * per_run + F.col("nth")).alias("rank"), "edit.*")
    each = each.withColumnRenamed("role", "other").join(turns.select("conv_id", "rank", "role", "text"), ["conv_id", "rank"], "left")
    put = F.transform("new", lambda role: F.struct(role.alias("role"), F.lit("").alias("text"), F.lit(INSERT).alias("edit")))
    letter = F.right("letters", F.lit(1))
    stays = F.when(letter.isin(KEEP, REROLE), F.array(F.struct(F.coalesce("other", "role").alias("role"), F.col("text").alias("text"), letter.alias("edit"))))
    repaired = each.select("conv_id", F.col("rank").alias("row"), F.posexplode(F.concat(put, F.coalesce(stays, F.slice(put, 1, 0)))).alias("nth", "r")).select("conv_id", "row", "nth", "r.*")

    before = F.right(F.lag("speakers").over(Window.partitionBy("conv_id").orderBy("at")), F.lit(1))
    pairs = F.concat(F.coalesce(before, F.lit("")), "speakers")
    legal = _times(pairs, "su") + _times(pairs, "ua") + _times(pairs, "au")
    faults = edits.select("conv_id", "at", "faults", (F.length(pairs) - 1 - legal).alias("illegal"), F.array_join("edits.letters", "").alias("letters"),
                          F.aggregate("edits.cost", F.lit(0).cast("long"), lambda total, cost: total + cost).alias("cost"))
    counts = [F.sum(_times(F.col("faults"), mark)).alias(name) for name, mark in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letters"))), lambda run: run["letters"]), "")
    found = faults.groupBy("conv_id").agg(*counts, F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    gaps = turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return repaired, gaps.join(found, "conv_id")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, of repaired rows in order.
    A task reads its conversations row by row and holds none as a whole."""
    def digest(batches):
        current = state = None
        for batch in batches:
            ids, lines = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())
            done = []
            for conv_id, line in zip(ids, lines):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            yield pa.RecordBatch.from_pylist([{"conv_id": i, "sha256": d} for i, d in done], schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": state.hexdigest()}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    lines = rows.select(F.col("conv_id").cast("long"), F.concat("role", F.lit(":"), "text").alias("line"), "row", "nth")
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "row", "nth").select("conv_id", "line")
            .mapInArrow(digest, "conv_id bigint, sha256 string"))
