"""Conversation repair: the cheapest edits that make turns alternate properly.

A repaired conversation is empty, or an optional system turn followed by pairs
of user and assistant turns. Keeping a turn is free, giving it the role that is
due costs 1, deleting it 2 and inserting an empty turn 5; a turn that stays
although its text breaks off costs 5 more. Blank turns and repeats of an
earlier turn must go.

Turns and the four states of the grammar span a lattice whose arcs are the
edits. The auction algorithm for shortest paths solves it: every node has a
price, never above the cost from there to the end. A path grows from a node along the
cheapest arc while prices allow it; where they don't, the node's price rises and the
path shrinks by it. Once the path reaches a node of known cost, all
its prices are costs. Then an arc is part of a cheapest repair exactly if it
costs the difference of its nodes' prices, and following the first such arc in
the order delete, insert, keep, rerole gives the alphabetically least list of edits.

Turns count in order of turn number (nulls first), role and text. A null role fits nowhere,
a null text is blank. A conversation id may be null. Repeated rows are repeats of a turn.
Other columns are not read.

A conversation of more than ``LONG_TURNS`` turns that fills over half a shuffle partition is cut into
parts along its turns. Each part's costs are worked out for every state it may begin and end
in; a short pass over these small tables then settles where the parts meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_lookup
from tallyframe.sources.storage import run_folder

LONG_TURNS = 10_000

KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5
SPACES = " \t\n\v\f\r"
NEVER = float("inf")

#: States: nothing yet, after a system, a user and an assistant turn. Where each role leads, and what is due.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What ending in each state costs.
FINISHED = (0, NEVER, NEVER, 0)


class Lattice:
    """Prices and cheapest edits for turns given as codes: ``x`` for a turn that must go, else the
    role's initial, in capitals if the text breaks off. ``ends`` is the cost from each state after
    the last turn on; turns may be inserted there only if nothing ``follows``."""

    def __init__(self, codes: Sequence[str], ends: tuple[float, ...] = FINISHED, follows: bool = False):
        self.codes, self.ends, self.follows = codes, ends, follows
        self.price: list[list[float]] = [[0.0] * 4 for _ in range(len(codes) + 1)]
        self.settled = [[False] * 4 for _ in range(len(codes) + 1)]
        for at in range(len(codes), -1, -1):
            self._open(at)
            for state in range(4):
                self._auction(at, state)

    def onward(self, at: int, state: int) -> list[tuple[str, float, int, int]]:
        """Arcs that use up a turn: edit, cost and next node, in the edits' order."""
        code = self.codes[at]
        arcs = [("D", DELETE, at + 1, state)]
        if code != "x":
            extra, step = BROKEN * code.isupper(), STEPS[state].get(code.lower())
            if step is not None:
                arcs.append(("K", KEEP + extra, at + 1, step))
            arcs.append(("R", REROLE + extra, at + 1, DUE[state]))
        return arcs

    def arcs(self, at: int, state: int) -> list[tuple[str, float, int, int]]:
        insert = ("I", INSERT, at, DUE[state])
        if at == len(self.codes):
            return [] if self.follows else [insert]
        first, *others = self.onward(at, state)
        return [first, insert, *others]

    def _open(self, at: int) -> None:
        """First prices of a layer: no more than any cost behind it, and endless where no way leads on."""
        if at == len(self.codes):
            behind = [[self.ends[s]] for s in range(4)]
        else:
            behind = [[self.price[a][s] for _, _, a, s in self.onward(at, state)] for state in range(4)]
        least = min(min(b) for b in behind)
        for state in range(4):
            near = {state} if at == len(self.codes) and self.follows else {state, DUE[state], DUE[DUE[state]]}
            closed = all(min(behind[s]) == NEVER for s in near)
            self.price[at][state] = NEVER if closed else least
            self.settled[at][state] = closed

    def _auction(self, at: int, state: int) -> None:
        path = [(at, state)]
        while not self.settled[path[-1][0]][path[-1][1]]:
            here, now = path[-1]
            offers = [(cost + self.price[a][s], (a, s)) for _, cost, a, s in self.arcs(here, now)]
            if here == len(self.codes):
                offers.append((self.ends[now], None))
            offer, node = min(offers, key=lambda o: o[0])
            if offer > self.price[here][now]:
                self.price[here][now] = offer
                if len(path) > 1:
                    path.pop()
            elif node is None:
                break
            else:
                path.append(node)
        for a, s in path:
            self.settled[a][s] = True

    def edits(self, state: int = START) -> tuple[str, int]:
        """The alphabetically least of the cheapest lists of edits from ``state`` on, and the state it ends in."""
        at, found = 0, []
        while at < len(self.codes) or self.ends[state] != self.price[at][state]:
            edit, _, at, state = next(a for a in self.arcs(at, state) if a[1] + self.price[a[2]][a[3]] == self.price[at][state])
            found.append(edit)
        return "".join(found), state


@lru_cache(1 << 16)
def _short_repair(codes: str) -> tuple[float, str]:
    lattice = Lattice(codes)
    return lattice.price[0][START], lattice.edits()[0]


def read_turns(turns: list[dict]) -> tuple[str, dict[str, int]]:
    """The codes of turns in order, and how many are blank, duplicate or truncated."""
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        text, same = (turn["text"] or "").rstrip(SPACES), (turn["role"], turn["text"])
        code = (turn["role"] or " ")[0]
        code = code if code in "sua" else "o"
        if not text:
            fault, code = "blank", "x"
        elif turn["again"] or same in seen:
            fault, code = "duplicate", "x"
        elif text[-1] not in ".!?":
            fault, code = "truncated", code.upper()
        else:
            fault = None
        if fault:
            faults[fault] += 1
        seen.add(same)
        codes.append(code)
    return "".join(codes), faults


def apply_edits(turns: list[dict], edits: str, state: int = START) -> list[dict]:
    """The repaired turns, each with its role and text."""
    left, out = iter(turns), []
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLES[DUE[state]]
        state = STEPS[state][role[0]]
        out.append({"role": role, "text": turn["text"]})
    return out


def _initials_clash(before: str | None, after: str | None) -> bool:
    return (before or " ")[0] + (after or " ")[0] not in ("su", "ua", "au")


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_FIELDS = pa.schema([
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turn_numbers", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string()),
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("cost", pa.int64()), ("audit", pa.string()), ("repaired", _TURNS),
])
_COLUMNS = (
    "first_turn bigint, last_turn bigint, turn_numbers bigint, first_role string, last_role string, blank bigint, duplicate bigint,"
    " truncated bigint, illegal bigint, cost bigint, audit string, repaired array<struct<role:string,text:string>>"
)


def _repair_part(turns: list[dict], entry: int = START, ends: tuple[float, ...] | None = None, closing: str = "") -> dict:
    """One part's repair; ``ends`` is None for a whole conversation, ``closing`` what is to be inserted behind the last part."""
    codes, faults = read_turns(turns)
    if ends is None:
        cost, edits = _short_repair(codes)
    else:
        lattice = Lattice(codes, ends, follows=True)
        edits, end = lattice.edits(entry)
        cost, edits = lattice.price[0][entry] - ends[end] + INSERT * len(closing), edits + closing
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    return faults | {
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "turn_numbers": len(set(numbers)),
        "first_role": turns[0]["role"], "last_role": turns[-1]["role"],
        "illegal": sum(_initials_clash(a["role"], b["role"]) for a, b in pairwise(turns)),
        "cost": int(cost), "audit": edits, "repaired": apply_edits(turns, edits, entry),
    }


def _gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per part, its turns in order."""
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "again"))).alias("turns"))


def _repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.RecordBatch.from_pylist([_repair_part(t.as_py()) for t in batch["turns"]], schema=_FIELDS)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *found.columns], names=["conv_id", *_FIELDS.names])


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts in order of conversation and part become one row each conversation; texts are hashed as they pass."""
    total, digest, key = None, None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([total | {"conv_id": key, "repaired_sha256": digest.hexdigest()}], schema=schema)

    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), *list(_FIELDS)[:-1], ("repaired_sha256", pa.string())])
        for part in batch.to_pylist():
            own, repaired = part.pop("conv_id"), part.pop("repaired")
            if total is None or own != key:
                if total is not None:
                    yield finished()
                total, digest, key, any_text = part, hashlib.sha256(), own, False
            else:
                total["illegal"] += part["illegal"] + _initials_clash(total["last_role"], part["first_role"])
                shared = total["last_turn"] is not None and total["last_turn"] == part["first_turn"]
                total["turn_numbers"] += part["turn_numbers"] - shared
                for name in ("blank", "duplicate", "truncated", "cost", "audit"):
                    total[name] += part[name]
                total["first_turn"] = part["first_turn"] if total["first_turn"] is None else total["first_turn"]
                total["last_turn"] = part["last_turn"] if part["last_turn"] is not None else total["last_turn"]
                total["last_role"] = part["last_role"]
            for turn in repaired:
                digest.update(f"{chr(10) * any_text}{turn['role']}:{turn['text']}".encode())
                any_text = True
    if total is not None:
        yield finished()


def _cut_long(rows: DataFrame, folder: str) -> DataFrame:
    """Turns of long conversations with their ``part``, and whether an earlier part has the same turn."""
    spark = rows.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("number", F.monotonically_increasing_id()).repartitionByRange(partitions, *order, "number")
    same = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)
    cut.select(*order, F.spark_partition_id().alias("part"), same.alias("same"), "number").write.parquet(f"{folder}/long")
    cut = spark.read.parquet(f"{folder}/long")
    first = cut.groupBy("same").agg(F.min("part").alias("first_part"))
    return join_lookup(cut, first, "same", spread_by=["number"]).select(*order, "part", (F.col("part") > F.col("first_part")).alias("again"))


def _repair_long(rows: DataFrame, folder: str) -> DataFrame:
    """Repaired parts of long conversations: ``conv_id``, ``part`` and the columns of a repair."""
    spark = rows.sparkSession
    _gathered(_cut_long(rows, folder), "conv_id", "part").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each part costs from every state to every other."""
        for batch in batches:
            tables = []
            for turns in batch["turns"]:
                codes = read_turns(turns.as_py())[0]
                columns = [Lattice(codes, tuple(0 if s == end else NEVER for s in range(4)), follows=True).price[0] for end in range(4)]
                tables.append([float(columns[end][entry]) for entry in range(4) for end in range(4)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(tables, pa.list_(pa.float64()))], names=["conv_id", "part", "costs"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    # One small table per part: at most a few for every shuffle partition.
    tables = parts.mapInArrow(costs, f"conv_id {kind}, part int, costs array<double>").collect()
    after: dict = {}
    closing = Lattice("")
    ends = {r["conv_id"]: tuple(closing.price[0]) for r in tables}
    for r in sorted(tables, key=lambda r: -r["part"]):
        after[r["conv_id"], r["part"]] = own = ends[r["conv_id"]]
        ends[r["conv_id"]] = tuple(min(r["costs"][4 * entry + end] + own[end] for end in range(4)) for entry in range(4))

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state in which each part's best edits end, for every state it may begin in; -1 where none lead on."""
        for batch in batches:
            found = []
            for key, part, turns in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "turns")), strict=True):
                lattice = Lattice(read_turns(turns)[0], after[key, part], follows=True)
                found.append([lattice.edits(entry)[1] if lattice.price[0][entry] < NEVER else -1 for entry in range(4)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(found, pa.list_(pa.int32()))], names=["conv_id", "part", "exits"])

    entry: dict = {}
    last: dict = {}
    for r in sorted(parts.mapInArrow(exits, f"conv_id {kind}, part int, exits array<int>").collect(), key=lambda r: r["part"]):
        entry[r["conv_id"], r["part"]] = now = last.get(r["conv_id"], (0, START))[1]
        last[r["conv_id"]] = (r["part"], r["exits"][now])
    behind = {(key, part): closing.edits(state)[0] for key, (part, state) in last.items()}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, part, turns in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "turns")), strict=True):
                found = pa.RecordBatch.from_pylist([_repair_part(turns, entry[key, part], after[key, part], behind.get((key, part), ""))], schema=_FIELDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key], batch["conv_id"].type), pa.array([part], pa.int32()), *found.columns], names=["conv_id", "part", *_FIELDS.names]
                )

    return parts.mapInArrow(repair, f"conv_id {kind}, part int, {_COLUMNS}")


def repair_parts(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", long_turns: int = LONG_TURNS
) -> tuple[DataFrame, DataFrame | None]:
    """Whole conversations' repairs, and those of long ones in parts (None if there is no long one)."""
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("role"),
        F.col(text).cast("string").alias("text"), F.lit(False).alias("again"),
    )
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))
    half = rows.count() / int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 2
    # At most two for every shuffle partition.
    long = [r[0] for r in rows.groupBy(name).count().where(F.col("count") > max(long_turns, half)).collect()]
    kind = rows.schema["conv_id"].dataType.simpleString()
    whole = _gathered(rows.where(~name.isin(long)) if long else rows, "conv_id").mapInArrow(_repair_whole, f"conv_id {kind}, {_COLUMNS}")
    return whole, _repair_long(rows.where(name.isin(long)), run_folder(turns.sparkSession, "conversations")) if long else None


def repaired_turns(turns: DataFrame, **options) -> DataFrame:
    """All turns after repair: ``conv_id``, ``part``, ``place`` in the part, ``role`` and ``text``."""
    whole, long = repair_parts(turns, **options)
    parts = whole.select("conv_id", F.lit(0).alias("part"), "repaired")
    parts = parts if long is None else parts.union(long.select("conv_id", "part", "repaired"))
    return parts.select("conv_id", "part", F.posexplode("repaired").alias("place", "turn")).select("conv_id", "part", "place", "turn.*")


def repair_conversations(turns: DataFrame, **options) -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and edits (``audit``) of its repair, and a checksum of the repaired turns."""
    whole, long = repair_parts(turns, **options)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = whole.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
    if long is not None:
        # Only the checksum needs a long conversation's turns in one stream; they pass through it without being held.
        ordered = long.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        merged = ordered.drop("part").mapInArrow(_merge_parts, found.schema)
        found = found.union(merged)
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turn_numbers"), F.lit(0)).cast("long")
    return found.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
