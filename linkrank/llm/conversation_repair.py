"""Repair of conversations with missing, blank, repeated, cut off or misattributed turns.

Turns get places in one order over all conversations, so their faults and edits are matched by
place and no long conversation is gathered: only one letter per turn for its role and one for its
fault come together, from which :mod:`linkrank.llm.repair_grammar` finds the cheapest repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.llm.ordering import with_places
from linkrank.llm.repair_grammar import DELETE, INSERT, cheapest_repair, new_roles
from linkrank.llm.tables import stored

SPACES = " \t\n\v\f\r"

# Turns whose letters are put together at a time.
PIECE = 4096


class Repair(NamedTuple):
    """``conversations``: one row per conversation with its faults, ``cost`` and ``audit``.

    ``turns``: the repaired turns, ``conv_id, seq, edit, role, text``, to be read in the order of
    ``seq`` (from 0, with gaps where turns were deleted).
    """

    conversations: DataFrame
    turns: DataFrame


def _faults(turns: DataFrame) -> DataFrame:
    """Places of all turns with their ``initial`` and ``fault``: b(lank), d(uplicate), t(runcated) or ``-``."""
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marks = turns.select("conv_id", "turn", "role", F.sha2("text", 256).alias("hash"), "row", last.alias("last"))
    placed = stored(with_places(stored(marks, "marks"), ["conv_id", "turn", "role", "hash", "row"]), "places")
    first = placed.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    )
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    return placed.join(first, "place", "left").select("conv_id", "turn", "place", "row", initial.alias("initial"), fault.alias("fault"))


def _letters(places: DataFrame) -> DataFrame:
    """``conv_id, start, initials, faults``: one letter per turn of a conversation, in order."""

    def in_order(rows: DataFrame, keys: list[str], place: str) -> DataFrame:
        listed = F.sort_array(F.collect_list(F.struct(place, "initials", "faults")))
        joined = lambda name: F.array_join(F.transform("listed", lambda item: item[name]), "").alias(name)
        return rows.groupBy(*keys).agg(listed.alias("listed")).select(*keys, F.col("listed")[0][place].alias("start"), joined("initials"), joined("faults"))

    single = places.select("conv_id", "place", F.floor(F.col("place") / PIECE).alias("piece"), F.col("initial").alias("initials"), F.col("fault").alias("faults"))
    pieces = in_order(single, ["conv_id", "piece"], "place")
    return in_order(pieces, ["conv_id"], "start")


def _parsed(letters: DataFrame) -> DataFrame:
    """Add ``cost`` and ``audit`` of the cheapest repair."""
    schema = StructType([*letters.schema.fields]).add("cost", "long").add("audit", "string")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [cheapest_repair(*pair) for pair in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist())]
            costs, audits = pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, costs, audits], [*batch.schema.names, "cost", "audit"])

    return letters.mapInArrow(parse, schema)


def _edits(parsed: DataFrame) -> DataFrame:
    """``conv_id, seq, place, edit, new_role`` of every edit but deletions; insertions have no place."""
    schema = StructType([parsed.schema["conv_id"]]).add("seq", "long").add("place", "long").add("edit", "string").add("new_role", "string")
    arrow = to_arrow_schema(schema)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, place, initials, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "start", "initials", "audit"))):
                rows = []
                for seq, (edit, role) in enumerate(zip(audit, new_roles(initials, audit))):
                    if edit != DELETE:
                        rows.append((conv, seq, None if edit == INSERT else place, edit, role))
                    place += edit != INSERT
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return parsed.select("conv_id", "start", "initials", "audit").mapInArrow(listed, schema)


def repair_conversations(rows: DataFrame) -> Repair:
    """Find the faults of conversations and the cheapest edits that make their roles alternate.

    ``rows`` has ``conv_id, turn, role, text``.  Turns are read by ``turn``, null first, ties by
    role and then by a hash of the text.  A null role or text counts as one space, so a turn
    without text is blank.  Of repeated turns all but the first are duplicates.  An empty table
    gives no rows; other columns are not looked at.  A null ``conv_id`` is a conversation too.

    A turn is kept (at no cost), given the role user or assistant (1), or deleted (2; blank and
    duplicate turns must be); an empty turn can be inserted anywhere (5); each truncated turn
    that stays adds 5.  ``audit`` lists the edits by their initials K, R, D and I.
    """
    spaced = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    turns = stored(rows.select("conv_id", F.col("turn").cast("long").alias("turn"), spaced("role"), spaced("text")).withColumn("row", F.monotonically_increasing_id()), "turns")
    places = stored(_faults(turns), "faults")
    span = places.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    ).withColumnRenamed("conv_id", "_conv")
    parsed = stored(_parsed(_letters(places)), "repairs")
    number = lambda letter: F.regexp_count("faults", F.lit(letter)).cast("long")
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    conversations = parsed.join(span, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", number("b").alias("blank"), number("d").alias("duplicate"), number("t").alias("truncated"),
        (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "cost", "audit",
    )
    edits = _edits(parsed).join(places.select("place", "row"), "place", "left")
    stay = edits.join(turns.select("row", F.col("role").alias("old_role"), "text"), "row", "left")
    repaired = stay.select("conv_id", "seq", "edit", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(conversations, repaired)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, in the order of ``seq``.

    The hash runs over the sorted turns, so a long conversation is never held in memory.
    """
    schema = StructType([turns.schema["conv_id"]]).add("sha256", "string")
    arrow = to_arrow_schema(schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], arrow[0].type), pa.array([running.hexdigest()])], schema=arrow)

    ordered = turns.select("conv_id", "seq", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return ordered.mapInArrow(hashed, schema)
