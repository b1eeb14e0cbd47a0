"""Repair of conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. Each conversation gets the cheapest edits that
make it sound:

1. Spark reduces every turn to one letter for its role and fault, so the search
   sees a byte for each turn and never its text.
2. A depth-first branch-and-bound search finds the edits (``cheapest_edits``).
3. The edits meet the texts span by span, so the turns of a very long
   conversation are repaired in many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moradia.llm.exact_copies import WHITE_SPACE

# Turns whose numbers share this many are handled together; turns without a number come first.
SPAN_TURNS = 1000

# What a conversation has so far: nothing, a system turn, an open question, or whole pairs.
NOTHING, SYSTEM, OPEN, PAIRS = range(4)
# Where a turn of each role (system, user, assistant, other) leads from each of them; -1 if it may not follow.
KEPT = ((SYSTEM, OPEN, -1, -1), (-1, OPEN, -1, -1), (-1, -1, PAIRS, -1), (-1, OPEN, -1, -1))
# Where the turn that should come next leads, and its role.
NEXT = (OPEN, OPEN, PAIRS, OPEN)
EXPECTED = ("user", "user", "assistant", "user")

# Repeated turns have the last letter, to be sorted after the one that they repeat.
SOUND, BLANK, TRUNCATED, DUPLICATE = range(4)
# One letter for each role and fault: the role's number times 4 plus the fault's.
LETTERS = "ABCDEFGHIJKLMNOP"

DELETE, INSERT, REROLE = 3, 2, 2

_REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "edits array<struct<span: long, state: int, edits: string>>"
)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the ``cost`` and ``audit`` of its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Turns are taken by number, those without one first, then by role and
    text (beyond 100 characters by its hash). A null role or text is a space. The first fault that applies counts:
    ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). ``gaps`` is how
    many turn numbers are missing between the first and the last, ``illegal``
    how many neighbours have roles that may not follow each other.

    ``audit`` has the initial of each edit in order: Keep (free), Rerole to user
    or assistant (2), Delete (3; a must for blank and repeated turns) and Insert
    an empty user or assistant turn (2). A truncated turn that stays costs 1
    more. Of equally cheap repairs the first in ASCII order is taken.
    ``edits`` has the same by span of turns, for ``repaired_turns``. Texts may be
    very long; without turns there are no rows.
    """
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", BLANK).when(seen, DUPLICATE).when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    known = _ordered(turns).select("conv_id", "span", *_ORDER, end.alias("end"))
    letter = F.substring(F.lit(LETTERS), role * 4 + F.col("fault") + 1, F.lit(1))
    lettered = known.withColumn("fault", fault).withColumn("letter", letter)
    spans = lettered.groupBy("conv_id", "span").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*_ORDER, "letter"))), lambda t: t["letter"]), "").alias("letters"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).alias("numbers"),
    )
    whole = spans.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("span", "letters"))).alias("spans"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("numbers").alias("numbers")
    )
    return whole.mapInArrow(_report, f"conv_id {dict(turns.dtypes)['conv_id']}, {_REPORT}")


# The order of turns in a span: long texts by their start, then by their hash.
_ORDER = ("turn", "role", "start", "digest")


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with their span and what orders them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return turns.select(
        "conv_id",
        F.coalesce(F.greatest(F.floor(F.col("turn") / SPAN_TURNS), F.lit(0)), F.lit(0)).cast("long").alias("span"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.left(text, F.lit(100)).alias("start"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: faults and repair of each conversation, from the letters of its turns."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            letters = "".join(span["letters"] for span in row["spans"])
            codes = [LETTERS.index(x) for x in letters]
            cost, audit = cheapest_edits(codes)
            faults = [code % 4 for code in codes]
            rows.append({
                "conv_id": row["conv_id"],
                "gaps": 0 if row["first"] is None else min(row["last"] - row["first"] + 1 - row["numbers"], (1 << 63) - 1),
                "blank": faults.count(BLANK),
                "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED),
                "illegal": sum((a // 4, b // 4) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(codes, codes[1:])),
                "cost": cost,
                "audit": audit,
                "edits": list(_by_span(row["spans"], codes, audit)),
            })
        yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field("conv_id"), *_REPORT_FIELDS]))


_REPORT_FIELDS = [
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()),
    ("edits", pa.list_(pa.struct([("span", pa.int64()), ("state", pa.int32()), ("edits", pa.string())]))),
]


def cheapest_edits(codes: list[int]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given by role and fault.

    Depth-first branch-and-bound with a stack of its own. The bounds are the
    least that the turns from each one on can still cost. A branch is given up
    if it cannot beat the best repair found so far, or if another one got as far
    for no more. Branches of equal promise are tried in ASCII order, so what
    comes later at the same cost has the later audit.
    """
    bounds = _suffix_bounds(codes)
    best, audit = float("inf"), ""
    reached: list[list[float]] = [[best] * 4 for _ in range(len(codes) + 1)]
    path: list[str] = []
    stack = [(0, "", 0, NOTHING, 0)]
    while stack:
        depth, edit, at, state, cost = stack.pop()
        if cost + bounds[at][state] >= best or cost >= reached[at][state]:
            continue
        reached[at][state] = cost
        del path[max(depth - 1, 0) :]
        if edit:
            path.append(edit)
        if at == len(codes) and state in (NOTHING, PAIRS):
            best, audit = cost, "".join(path)
            continue
        branches = [(cost + INSERT, "I", at, NEXT[state])]
        if at < len(codes):
            branches += [(cost + price, edit, at + 1, after) for price, edit, after in _edits(codes[at], state)]
        # The most promising one goes last, to be tried first.
        branches.sort(key=lambda b: (b[0] + bounds[b[2]][b[3]], b[1]), reverse=True)
        stack += [(depth + 1, edit, onward, after, price) for price, edit, onward, after in branches]
    return int(best), audit


def _edits(code: int, state: int) -> list[tuple[int, str, int]]:
    """What can be done with one turn: cost, initial, and where it leads."""
    role, fault = divmod(code, 4)
    options = [(DELETE, "D", state)]
    if fault not in (BLANK, DUPLICATE):
        extra = int(fault == TRUNCATED)
        options.append((REROLE + extra, "R", NEXT[state]))
        if KEPT[state][role] >= 0:
            options.append((extra, "K", KEPT[state][role]))
    return options


def _suffix_bounds(codes: list[int]) -> list[tuple[int, ...]]:
    """The least cost of sound turns from each turn on, for each state before it."""
    after = (0, 2 * INSERT, INSERT, 0)
    bounds = [after]
    for code in reversed(codes):
        own = [min(cost + after[to] for cost, _, to in _edits(code, state)) for state in range(4)]
        # Up to two turns are inserted before it; a third would only repeat a state.
        after = tuple(min(own[s], INSERT + own[NEXT[s]], 2 * INSERT + own[NEXT[NEXT[s]]]) for s in range(4))
        bounds.append(after)
    return bounds[::-1]


def _by_span(spans: list[dict], codes: list[int], audit: str) -> Iterator[dict]:
    """The audit cut into the edits of each span, with the state before it; turns inserted last belong to the last span."""
    at = place = 0
    state = NOTHING
    for k, span in enumerate(spans):
        start, before, left = place, state, len(span["letters"])
        while place < len(audit) and (left or k == len(spans) - 1):
            edit = audit[place]
            state = {"D": state, "K": KEPT[state][codes[at] // 4 if at < len(codes) else 0]}.get(edit, NEXT[state])
            at, left = at + (edit != "I"), left - (edit != "I")
            place += 1
        yield {"span": span["span"], "state": before, "edits": audit[start:place]}


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after their repair: ``conv_id``, ``span``, ``place`` (their order in the span), ``role`` and ``text``.

    ``repairs`` is what ``repair_conversations`` returned for the same ``turns``.
    """
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(_ORDER, ("long", "string", "string", "binary"))]
    edits = repairs.select("conv_id", F.inline("edits")).select("conv_id", "span", F.col("state"), *nothing, F.col("edits").alias("text"))
    rows = _ordered(turns).select("conv_id", "span", F.lit(None).cast("int").alias("state"), *_ORDER, "text")
    # The edits of a span come first, then its turns in order.
    together = edits.union(rows).repartition("conv_id", "span").sortWithinPartitions("conv_id", "span", F.col("state").isNull(), *_ORDER)
    kind = dict(turns.dtypes)["conv_id"]
    return together.select("conv_id", "span", "state", "role", "text").mapInArrow(_apply, f"conv_id {kind}, span long, place long, role string, text string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: turns after the edits that stand before them."""
    names = ["conv_id", "span", "place", "role", "text"]
    edits, state, group = iter(""), NOTHING, (None, None)
    out: list[tuple] = []

    def insert() -> str | None:
        """Adds the turns to be inserted here; returns the next edit."""
        nonlocal state
        while (edit := next(edits, None)) == "I":
            out.append((*group, len(out) + base, EXPECTED[state], ""))
            state = NEXT[state]
        return edit

    base, kind = 0, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, span, start, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if start is not None:
                insert()
                edits, state, group = iter(text), start, (conv_id, span)
                continue
            edit = insert()
            if edit == "D":
                continue
            if edit == "R":
                role, state = EXPECTED[state], NEXT[state]
            else:
                state = KEPT[state]["sua".index(role[0])]
            out.append((*group, len(out) + base, role, text))
        yield _batch(out, names, kind)
        base += len(out)
        out.clear()
    insert()
    if out:
        yield _batch(out, names, kind)


def _batch(rows: list[tuple], names: list[str], conv_id: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [conv_id, pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the conversation's ``role:text``, joined by line feeds.

    ``turns`` is what ``repaired_turns`` returns. The hash reads the turns as a
    stream, so a very long conversation takes time but no memory.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "span", "place")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(_hash, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: one hash for each run of lines with the same ``conv_id``."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        kind = batch.schema.field("conv_id").type
        yield _hashes(done, kind)
    if digest is not None:
        yield _hashes([(current, digest.hexdigest())], kind)


def _hashes(rows: list[tuple], conv_id: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], conv_id), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])


def with_every_conversation(reports: DataFrame, conversations: DataFrame) -> DataFrame:
    """``reports`` with a row for each ``conv_id`` of ``conversations``, also where no turn is left."""
    counts = [c for c, kind in reports.dtypes if kind == "bigint" and c != "conv_id"]
    every = conversations.select("conv_id").distinct().join(reports, "conv_id", "left")
    return every.fillna(0, counts).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
