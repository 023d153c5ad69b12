"""Repair of conversations whose turns do not alternate as they should.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or it is empty.  The cheapest edits that make a conversation sound are
found by aligning its turns with the alternating string of each feasible length, as in
the Wagner-Fischer edit distance: turns are kept, given another role or deleted, and
empty turns are inserted.  All lengths share one table, since strings of any length end
alike.  Two plain repairs, deleting everything and alternating what may stay, bound the
cost; the table is filled only where that bound can still be met (Ukkonen's band).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Costs of the edits; keeping a turn is free, unless it is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE = " \t\n\v\f\r"
ORDERLY = {"su", "ua", "au"}
FAR = 1 << 29

REPORT = T.StructType([T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    T.StructField("audit", T.StringType()),
    T.StructField("repaired", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])))])


@lru_cache(20_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits.

    ``initials`` are those of the turns' roles; ``faults`` has ``x`` for a turn that
    must go, ``t`` for one that is cut off and ``-`` for any other.  Of equally cheap
    edits, those whose initials come first in the alphabet win.

    Time grows with the turns times the width of the band, memory with its square root
    times that width: only some rows of the table are kept, and the rest filled again
    while the edits are read off.
    """
    turns = len(initials)
    stay = [i for i in range(turns) if faults[i] != "x"]
    alternating = sum(CUT_OFF * (faults[i] == "t") + REROLE * (initials[i] != "ua"[k % 2]) for k, i in enumerate(stay))
    forced = DELETE * (turns - len(stay))
    slack = min(DELETE * turns, forced + alternating + INSERT * (len(stay) % 2)) - forced
    width = len(stay) + slack // INSERT + 2
    lengths = np.arange(width)
    inserts = INSERT * lengths
    left = np.append(np.cumsum([f != "x" for f in reversed(faults)], dtype=int)[::-1], 0)

    def above(i: int, below: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Costs from turn ``i`` on, by the length still to come, without and with a system turn."""
        low, high = max(0, left[i] - slack // DELETE - 1), min(width, left[i] + slack // INSERT + 1)
        band = slice(low, high)
        plain, system = np.full(width, FAR), np.full(width, FAR)
        cost = below[0][band] + DELETE
        system[band] = below[1][band] + DELETE
        if faults[i] != "x":
            extra = CUT_OFF * (faults[i] == "t")
            differs = (lengths[band] % 2 == 0) != (initials[i] == "u") if initials[i] in "ua" else 1
            before = np.concatenate([[FAR], below[0]])[band]
            cost = np.minimum(cost, before + extra + REROLE * differs)
            if initials[i] == "s":
                system[band] = np.minimum(system[band], below[0][band] + extra)
        plain[band] = np.minimum.accumulate(cost - inserts[band]) + inserts[band]
        return plain, system

    every = isqrt(turns) + 1
    table = {turns: (inserts, np.full(width, FAR))}
    costs = table[turns]
    for i in range(turns - 1, -1, -1):
        costs = above(i, costs)
        if i % every == 0:
            table[i] = costs
    pairs = lengths % 2 == 0
    cost = min(costs[0][pairs].min(), costs[1][pairs][1:].min(initial=FAR))
    states = {(int(k), 0) for k in lengths[pairs & (costs[0] == cost)]}
    states |= {(int(k), 1) for k in lengths[pairs & (lengths > 0) & (costs[1] == cost)]}

    edits, i = [], 0
    rows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    while i < turns or (0, 0) not in states:
        if i < turns and i + 1 not in rows:
            end = min(turns, (i // every + 1) * every)
            rows = {end: table[end]}
            for k in range(end - 1, i - 1, -1):
                rows[k] = above(k, rows[k + 1])
        here = rows[i] if i < turns else table[turns]
        options: dict[str, set[tuple[int, int]]] = {}
        for length, system in states:
            now = here[system][length]
            if length and not system and INSERT + here[0][length - 1] == now:
                options.setdefault("I", set()).add((length - 1, 0))
            if i == turns:
                continue
            if DELETE + rows[i + 1][system][length] == now:
                options.setdefault("D", set()).add((length, system))
            if faults[i] == "x":
                continue
            extra = CUT_OFF * (faults[i] == "t")
            if system:
                if initials[i] == "s" and extra + rows[i + 1][0][length] == now:
                    options.setdefault("K", set()).add((length, 0))
            elif length:
                fits = initials[i] == "au"[length % 2 == 0]
                if extra + REROLE * (not fits) + rows[i + 1][0][length - 1] == now:
                    options.setdefault("K" if fits else "R", set()).add((length - 1, 0))
        edit = min(options)
        edits.append(edit)
        states = options[edit]
        i += edit != "I"
    return int(cost), "".join(edits)


def _apply(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    out, expected, rest = [], "user", iter(turns)
    for edit in audit:
        role, text = (expected, "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        out.append({"role": expected if edit == "R" else role, "text": text})
        expected = "assistant" if out[-1]["role"][:1] == "u" else "user"
    return out


def repair(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    said = [(t["role"] or "", t["text"] or "") for t in turns]
    initials = "".join(role[:1] or " " for role, _ in said)
    faults, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for role, text in said:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        faults.append({None: "-", "truncated": "t"}.get(fault, "x"))
        if fault:
            counts[fault] += 1
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(initials, "".join(faults))
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit, "repaired": _apply(said, audit)}


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``conv_id, turn, role, text`` with its faults and its repair.

    Turns are taken by number, those without one first, then by role and text.  A turn's
    first fault counts: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (the last character is not ``.``, ``!`` or ``?``).  ``gaps`` counts
    missing turn numbers, ``illegal`` adjacent roles out of order, ``audit`` has the
    initials of the edits in order, and ``repaired`` the resulting ``role, text``.

    Roles go by their initials.  Null texts are empty; null and empty roles are unknown
    ones, which have to be changed or deleted.  Repeated rows are duplicates.  Rows
    with a null ``conv_id`` form one conversation.  An empty table gives an empty
    result, and other columns are ignored.  A conversation is put together in one task.
    """
    together = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    schema = T.StructType([together.schema["conv_id"], *REPORT])
    arrow = to_arrow_schema(schema)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                done = [{"conv_id": i.as_py(), **repair(t.as_py())} for i, t in zip(part["conv_id"], part["turns"])]
                yield pa.RecordBatch.from_pylist(done, arrow)

    return together.mapInArrow(each, schema)
