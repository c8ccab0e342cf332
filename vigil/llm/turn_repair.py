"""Conversation structure repair: the cheapest edits that make turns alternate.

A sound conversation is empty, or an optional system turn and then exchanges of
one user and one assistant turn. Turns may be kept, given another role, deleted
or inserted, each at a price. A depth-first branch-and-bound search finds the
cheapest edits and, among equally cheap ones, the first in alphabetical order.

Conversations are cut into stretches of bounded length. Each is searched on its
own for every state in which it can begin and end, and the results are chained,
so a conversation of any length is searched by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from vigil.llm.storage import stored

#: Stretches end where the running number of a turn reaches a multiple of 2 ** STRETCH_BITS.
STRETCH_BITS = 9
#: How far a conversation has come: nothing yet, system turn, user turn, assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a role's turn, the role that each state waits for, and the states that may follow.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = "uuau"
REACHABLE = ((START, SYSTEM, USER, ASSISTANT), (SYSTEM, USER, ASSISTANT), (USER, ASSISTANT), (USER, ASSISTANT))
ROLES = {"u": "user", "a": "assistant"}
ROUTES = pa.list_(pa.struct({"enter": pa.int32(), "leave": pa.int32(), "cost": pa.int64(), "audit": pa.string()}))
INSERTED = pa.list_(pa.struct({"before": pa.int32(), "role": pa.string()}))
PLANS = pa.list_(pa.struct({"stretch": pa.int64(), "place": pa.int64(), "plan": pa.string(), "inserted": INSERTED}))


def _sql(kind: pa.DataType) -> str:
    return from_arrow_type(kind).simpleString()


@dataclass(frozen=True)
class Costs:
    """Prices of the edits, and of leaving a truncated turn in. All but ``truncated`` must be above 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=4096)
def _edits(state: int, role: str, fault: str, costs: Costs) -> tuple[tuple[str, int, int], ...]:
    """(letter, price, next state) of what can be done with a turn; blank and repeated ones can only go."""
    edits = [("D", costs.delete, state)]
    if fault not in "bd":
        extra = costs.truncated if fault == "t" else 0
        if (state, role) in AFTER:
            edits.append(("K", extra, AFTER[state, role]))
        if role != WANTED[state]:
            edits.append(("R", costs.rerole + extra, AFTER[state, WANTED[state]]))
    return tuple(edits)


def suffix_bounds(turns: Sequence[tuple[str, str]], costs: Costs) -> list[list[int]]:
    """For each turn and state, a price that the edits from there on can't fall below.

    It forgives a conversation that stops in the middle of an exchange.
    """
    bounds = [[0] * 4]
    for role, fault in reversed(turns):
        least = [min(price + bounds[-1][after] for _, price, after in _edits(state, role, fault, costs)) for state in range(4)]
        for _ in range(3):
            least = [min(own, costs.insert + least[AFTER[state, WANTED[state]]]) for state, own in enumerate(least)]
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(turns: Sequence[tuple[str, str]], enter: int = START, leave: tuple[int, ...] = (START, ASSISTANT),
                   costs: Costs = Costs()) -> tuple[int, str, int] | None:
    """(cost, audit, last state) of the best edits of ``turns``, or None if no edits lead there.

    ``turns``: (role initial, fault) with fault b(lank), d(uplicate), t(runcated)
    or -. The audit has one letter per edit: D(elete), I(nsert), K(eep), R(erole).
    The search goes deep along the most promising edit first. It leaves a prefix
    when its cost and bound exceed the best whole solution, or when a prefix at
    the same turn and state was no dearer and no later in the alphabet.
    """
    bounds, best, seen = suffix_bounds(turns, costs), None, {}
    stack = [(0, enter, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if best and (cost + bounds[at][state], audit) > (best[0], best[1][:len(audit)]):
            continue
        if (at, state) in seen and seen[at, state] <= (cost, audit):
            continue
        seen[at, state] = cost, audit
        if at == len(turns) and state in leave and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, state
        options = [(at, "I", costs.insert, AFTER[state, WANTED[state]])]
        if at < len(turns):
            options += [(at + 1, *edit) for edit in _edits(state, *turns[at], costs)]
        ahead = [(cost + price + bounds[to][after], letter, to, after, cost + price) for to, letter, price, after in options
                 if any(end in REACHABLE[after] for end in leave)]
        stack += [(to, after, paid, audit + letter) for _, letter, to, after, paid in sorted(ahead, reverse=True)]
    return best


def _pairs(turns: str) -> list[tuple[str, str]]:
    return list(zip(turns[::2], turns[1::2]))


@lru_cache(maxsize=20_000)
def routes(turns: str, lone: bool, costs: Costs) -> list[dict]:
    """The best edits of a stretch: of a whole conversation, else for all states it can begin and end in."""
    ways = [(START, (START, ASSISTANT))] if lone else [(a, (b,)) for a in range(4) for b in REACHABLE[a]]
    found = [(enter, cheapest_edits(_pairs(turns), enter, leave, costs)) for enter, leave in ways]
    return [{"enter": enter, "leave": way[2], "cost": way[0], "audit": way[1]} for enter, way in found if way]


def chained(stretches: Sequence[Sequence[dict]]) -> tuple[int, list[dict]]:
    """(cost, chosen route of each stretch) of the best way through consecutive stretches."""
    ways = {START: (0, "", None)}
    for stretch in stretches:
        further = {}
        for route in stretch:
            if route["enter"] in ways:
                cost, audit, _ = before = ways[route["enter"]]
                way = (cost + route["cost"], audit + route["audit"])
                if route["leave"] not in further or way < further[route["leave"]][:2]:
                    further[route["leave"]] = (*way, (before, route))
        ways = further
    cost, _, step = min((ways[end] for end in (START, ASSISTANT) if end in ways), key=lambda way: way[:2])
    chosen = []
    while step:
        chosen.append(step[1])
        step = step[0][2]
    return cost, chosen[::-1]


def applied(turns: str, route: dict) -> tuple[str, list[tuple[int, str]]]:
    """What a route does: a letter per turn (k keeps it, - deletes it, u and a set its role), and (turns before, role) of inserted ones."""
    plan, inserted, state, pairs = [], [], route["enter"], _pairs(turns)
    for letter in route["audit"]:
        if letter == "I":
            inserted.append((len(plan), WANTED[state]))
        else:
            plan.append({"D": "-", "K": "k", "R": WANTED[state]}[letter])
        if letter != "D":
            state = AFTER[state, pairs[len(plan) - 1][0] if letter == "K" else WANTED[state]]
    return "".join(plan), inserted


def _illegal(stretches: Sequence[str]) -> int:
    roles = "".join(turns[::2] for turns in stretches)
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` numbered in order: conv_id, turn, role, text, place, stretch and said, a digest of who says what.

    Conversations come one after the other, each by turn (nulls first), role and
    text. ``place`` rises along them and is without gaps inside a stretch. Null
    roles and texts count as one blank. A long conversation spreads over tasks.
    """
    keys = ["conv_id", "turn", "role", "text", "row"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
    place = F.monotonically_increasing_id()
    return stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", "turn", "role", "text", place.alias("place"), F.shiftright(place, STRETCH_BITS).alias("stretch"),
        F.md5(F.to_json(F.struct("conv_id", "role", "text"))).alias("said")), "ordered-turns")


def turn_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, turn, place, stretch, initial, fault) of every ordered turn; see ``cheapest_edits`` for the letters."""
    initial, last = F.substring("role", 1, 1), F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = ordered.select("conv_id", "turn", "place", "stretch", "said", last.alias("last"),
                          F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    repeated = rows.groupBy("said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(F.col("last") == "", "b").when(F.col("place") > F.col("first"), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    return rows.join(repeated, "said", "left").select("conv_id", "turn", "place", "stretch", "initial", fault.alias("fault"))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of all conversations.

    ``turns``: conv_id, turn, role, text. Roles count by their first letter. The
    report has a row per conversation: gaps in its turn numbers, how many turns
    are blank, duplicate or truncated (the first that fits), neighbours with
    illegal roles, the cost of the repair and its audit. The repaired turns have
    conv_id, place, step, role and text; (place, step) gives their order. Null
    ids make up a conversation of their own.
    """
    ordered = ordered_turns(turns)
    faults = stored(turn_faults(ordered), "turn-faults")
    numbers = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        (F.min("stretch") == F.max("stretch")).alias("lone"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")])
    codes = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code"))))
    stretches = faults.groupBy("conv_id", "stretch").agg(
        F.min("place").alias("place"), F.array_join(F.transform(codes, lambda t: t["code"]), "").alias("turns"))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [routes(t, lone, costs) for t, lone in zip(batch["turns"].to_pylist(), batch["lone"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, ROUTES)], [*batch.schema.names[:4], "routes"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    searched = stretches.join(numbers, same(stretches, numbers)).select(
        stretches["conv_id"], "stretch", "place", "turns", "lone").mapInArrow(
        search, f"conv_id {kind}, stretch long, place long, turns string, routes {_sql(ROUTES)}")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], [], [], []
            for parts in batch["parts"].to_pylist():
                cost, chosen = chained([p["routes"] for p in parts])
                plans = [applied(p["turns"], route) for p, route in zip(parts, chosen)]
                done = ([{"stretch": p["stretch"], "place": p["place"], "plan": plan, "inserted": [
                    {"before": before, "role": role} for before, role in new]} for p, (plan, new) in zip(parts, plans)])
                for column, value in zip(columns, (_illegal([p["turns"] for p in parts]), cost, "".join(r["audit"] for r in chosen), done)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), PLANS)))],
                ["conv_id", "illegal", "cost", "audit", "plans"])

    whole = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", "place", "turns", "routes"))).alias("parts"))
    decided = stored(whole.mapInArrow(choose, f"conv_id {kind}, illegal long, cost long, audit string, plans {_sql(PLANS)}"), "repairs")
    report = numbers.join(decided, same(numbers, decided)).select(
        numbers["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    plans = decided.select("conv_id", F.inline("plans"))
    letter = F.substr("plan", (ordered["place"] - plans["place"] + 1).cast("int"), F.lit(1))
    role = F.when(letter == "k", F.col("role")).when(letter == "u", ROLES["u"]).otherwise(ROLES["a"])
    kept = (ordered.join(plans, same(ordered, plans) & (ordered["stretch"] == plans["stretch"])).where(letter != "-")
            .select(ordered["conv_id"], ordered["place"], F.lit(0).alias("step"), role.alias("role"), "text"))
    # Inserted turns stand behind the turn before them, or in front of the stretch's first.
    new = plans.select("conv_id", "place", F.size("inserted").alias("n"), F.posexplode("inserted").alias("i", "new")).select(
        "conv_id", (F.col("place") + F.greatest(F.col("new.before") - 1, F.lit(0))).alias("place"),
        F.when(F.col("new.before") > 0, F.col("i") + 1).otherwise(F.col("i") - F.col("n")).alias("step"),
        F.when(F.col("new.role") == "u", ROLES["u"]).otherwise(ROLES["a"]).alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(new)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines.

    A digest has to see its text in order, so one task reads all of a
    conversation, but turn by turn: none is ever held whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sha = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if sha is None or conv_id != own:
                    done += [(own, sha.hexdigest())] if sha else []
                    own, sha = conv_id, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield _digests(done, batch.schema.field(0).type)
        if sha:
            yield _digests([(own, sha.hexdigest())], batch.schema.field(0).type)

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")
    return lines.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "sha256"])
