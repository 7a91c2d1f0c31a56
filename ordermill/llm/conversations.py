"""Repairing the structure of conversations at least cost.

A sound conversation has the roles ``(system? (user assistant)+)?``, and no turn that is blank, repeats an earlier turn or
breaks off. A repair keeps each turn (0), gives it another role (1) or deletes it (2), and inserts missing turns without
text (5 each). Blank and repeated turns must go; a truncated turn that stays costs 5.

The grammar is in Chomsky normal form. Its symbols are moves ``p -> q`` between the four places in which a sound
conversation can stand; a single turn derives a move by one of its edits, and ``p -> q`` derives ``p -> r`` ``r -> q``.
Inserted turns are closed over: every move may contain them at either end. A cell holds the least (cost, edits) of each
move over a span of turns. Spans are combined bottom-up, each with its neighbour of the same length. Because the moves
name both ends, all ways to cut a span give the same cell, so one cut is enough and the work grows with the number of turns.

Long conversations are parsed in blocks, in parallel, and only the blocks' cells meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.session import respread, stored

BLANKS = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 1024
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLED, DELETED, INSERTED, TRUNCATED = 1, 2, 5, 5
# Places in a conversation are named by the role before them: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = PLACES = "-sua"
NEXT = {START + SYSTEM: SYSTEM, START + USER: USER, SYSTEM + USER: USER, USER + ASSISTANT: ASSISTANT, ASSISTANT + USER: USER}
ENDS = (START, ASSISTANT)

Cell = dict[str, tuple[int, str]]
CELL = "array<struct<move:string,cost:bigint,edits:string>>"


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in PLACES:
            if r + q in right:
                more, rest = right[r + q]
                found = (cost + more, edits + rest)
                if p + q not in cell or found < cell[p + q]:
                    cell[p + q] = found
    return cell


def insertions() -> Cell:
    """The least inserted turns for every move that they can make by themselves."""
    cell = {p + p: (0, "") for p in PLACES}
    once = cell | {place + end: (INSERTED, INSERT) for (place, role), end in NEXT.items() if role != SYSTEM}
    return combined(once, once)  # two turns lead from any place to all that can be reached


@lru_cache(None)
def turn_cell(role: str, fault: str) -> Cell:
    """The moves of one turn, with insertions around it."""
    moves = {p + p: (DELETED, DELETE) for p in PLACES}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for (place, to), end in NEXT.items():
            if to == role:
                moves[place + end] = (extra, KEEP)
            elif to != SYSTEM:
                moves[place + end] = (REROLED + extra, REROLE)
    return combined(combined(insertions(), moves), insertions())


@lru_cache(50_000)
def span_cell(codes: str) -> Cell:
    """The cell of a block, whose turns are given as two characters each: role and fault."""
    return joined([turn_cell(*codes[i:i + 2]) for i in range(0, len(codes), 2)])


def joined(cells: list[Cell]) -> Cell:
    """Neighbours of equal length combined until one span is left."""
    while len(cells) > 1:
        cells = [combined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def best_repair(blocks: list[dict]) -> tuple:
    """(cost, edits, illegal neighbours, each block's share of the edits) of a conversation."""
    cell = joined([{c["move"]: (c["cost"], c["edits"]) for c in b["cell"]} for b in blocks])
    cost, edits = min(cell[START + end] for end in ENDS if START + end in cell)
    roles = "".join(b["codes"][::2] for b in blocks)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    parts, end, place = [], 0, START
    for block in blocks:
        begin, left = end, len(block["codes"]) // 2
        while left or (block is blocks[-1] and end < len(edits)):
            left -= edits[end] != INSERT
            end += 1
        parts.append({"first": block["first"], "step": begin, "before": place, "edits": edits[begin:end], "codes": block["codes"]})
        for _, _, place in walk(block["codes"], edits[begin:end], place):
            pass
    return cost, edits, illegal, parts


def walk(codes: str, edits: str, place: str) -> Iterator[tuple[int, str, str]]:
    """(number of the turn, edit, role) for each edit of a block; an inserted turn has the number of the one beside it."""
    turn, last = 0, len(codes) // 2 - 1
    for edit in edits:
        at = min(turn, last)
        if edit != DELETE:
            place = codes[2 * at] if edit == KEEP else ASSISTANT if place == USER else USER
        yield at, edit, place
        turn += edit != INSERT


def steps_of(part: dict) -> list[dict]:
    names = {USER: "user", ASSISTANT: "assistant"}
    return [{"step": part["step"] + i, "place": part["first"] + turn, "edit": edit, "new_role": names.get(role)}
            for i, (turn, edit, role) in enumerate(walk(part["codes"], part["edits"], part["before"]))]


class Repair(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without their text, numbered in order by ``place``, with a two-letter ``code`` of role and fault."""
    text = F.coalesce("text", F.lit(""))
    end = F.rtrim(text, F.lit(BLANKS))
    keys = ["conv_id", "turn", "role", "beginning", "digest"]
    rows = turns.select("conv_id", "turn", "role", F.substring(text, 1, 64).alias("beginning"), F.md5(text).alias("digest"), "row",
                        F.when(end == "", "b").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".").alias("fault"))
    order = [F.col(k).asc_nulls_first() for k in keys]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()).drop("beginning"), "turn_order")
    same = ["conv_id", "role", "digest"]
    first = respread(rows.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.alias("r").join(first.alias("f"), F.expr(" AND ".join(f"r.{c} <=> f.{c}" for c in same)), "left")
    initial = F.substring("r.role", 1, 1)
    role = F.when(initial.isin(SYSTEM, USER, ASSISTANT), initial).otherwise("?")
    fault = F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault"))
    return rows.select("r.conv_id", "r.turn", "row", "place", F.concat(role.alias("role"), fault).alias("code"))


REPAIR = ("cost bigint, audit string, illegal bigint, "
          "parts array<struct<first:bigint,step:bigint,before:string,edits:string,codes:string>>")


def repaired(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> Repair:
    """The cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` has for each conv_id: ``gaps`` in the turn numbers, how many turns are ``blank``, ``duplicate`` or
    ``truncated`` (the first that applies), ``illegal`` neighbours, the ``cost`` and the edits' initials (``audit``); of
    equally cheap repairs, the one whose initials come first. ``turns`` has the repaired turns: ``conv_id, step, edit, role,
    text``, in order of ``step``.

    Turns go by number, NULL first, then by role and text. Roles count by their first letter, and a NULL role fits nowhere.
    A NULL text is blank. Rows with a NULL conv_id form one conversation. Other columns are not read.
    """
    rows = stored(turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row")), "turns")
    ordered = stored(_ordered(rows), "turn_codes")
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("code").endswith(name[0])).alias(name) for name in ("blank", "duplicate", "truncated")])

    listed = F.sort_array(F.collect_list(F.struct("place", "code")))
    blocks = (ordered.groupBy("conv_id", F.floor(F.col("place") / block_turns).alias("block")).agg(listed.alias("turns"))
              .select("conv_id", F.col("turns")[0]["place"].alias("first"), F.array_join("turns.code", "").alias("codes")))

    def parse():
        return lambda codes: [([{"move": m, "cost": c, "edits": e} for m, (c, e) in span_cell(code).items()],) for code in codes]

    parsed = map_texts(blocks, F.struct("*"), F.col("codes"), f"cell {CELL}", parse)
    whole = parsed.groupBy("doc.conv_id").agg(F.sort_array(F.collect_list(F.struct("doc.first", "doc.codes", "cell"))).alias("blocks"))
    found = stored(map_texts(whole, F.col("conv_id"), F.col("blocks"), REPAIR, lambda: lambda all_: [best_repair(b) for b in all_]),
                   "repairs").withColumnRenamed("doc", "conv_id")
    summary = (numbers.alias("n").join(found.alias("f"), F.expr("n.conv_id <=> f.conv_id"))
               .select("n.*", "illegal", "cost", "audit"))

    parts = found.select("conv_id", F.explode("parts").alias("part"))
    steps = (map_texts(parts, F.col("conv_id"), F.col("part"), "steps array<struct<step:bigint,place:bigint,edit:string,new_role:string>>",
                       lambda: lambda all_: [(steps_of(part),) for part in all_])
             .select(F.col("doc").alias("conv_id"), F.inline("steps")).where(F.col("edit") != DELETE))
    kept = respread(steps.join(ordered.select("place", "row"), "place"))
    inserted = F.col("edit") == INSERT
    return Repair(summary, kept.join(rows.select("row", "role", "text"), "row").select(
        "conv_id", "step", "edit", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text")))
