"""Mixing sources to target weights in blocks of equally many words.

Each source is cut into shards of bounded size and each shard, in a seeded order of its
documents, into blocks of equally many words.  The Sainte-Laguë rule hands blocks to sources
by highest quotient, then each source's blocks to its shards, so every shard has an integer
quota.  A shard's quota repeats all its blocks as often as it divides, and takes the rest as
one run of blocks from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import WORD, stored, text_hash


def word_count(text: F.Column) -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weigh sources, in code-point order with null last, by ``weights`` over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(listed, place % len(weights)).alias("weight"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``max_repeats`` times
    its ``source_size``; what a full source cannot take is shared among the others by weight.

    ``sources`` has one row per source.  In order of ``limit / weight`` the full sources come
    first, and the words per unit of weight, if all sources before were full, rise up to the
    first source that is not full; their maximum is therefore the final rate.
    """
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, from_here = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (
        sources.withColumn("limit", limit)
        .withColumn("rate", (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(from_here))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("rate").over(every)))
        .drop("limit", "rate")
    )


def apportion(units: DataFrame, group: list[str], unit: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group dealt to its units by highest quotient.

    A unit's successive quotients are ``votes / 1, votes / 3, votes / 5, ...``; the highest
    ones of the group win a seat each, ties by ``unit``, and no unit gets more than ``most``.
    With m units and S seats the last winning quotient lies between 2V / (2S + m) and
    2V / (2S - m), V being all votes, so only the few quotients in that range are ranked.  With
    no more than m / 2 seats there is no such upper limit, and no seat is sure beforehand.
    """
    whole = Window.partitionBy(*group)
    seats_at = lambda divisor: F.floor(F.col("votes") / divisor + 0.5)
    doubled, votes, members = 2.0 * F.col("seats"), F.sum("votes").over(whole), F.count(F.lit(1)).over(whole)
    ranged = (
        units.withColumn("high", F.try_divide(2.0 * votes, doubled - members))
        .withColumn("low", 2.0 * votes / (doubled + members))
        .withColumn("sure", F.when((F.col("high") > 0) & (F.col("votes") > 0), F.greatest(F.lit(0), seats_at(F.col("high")) - 1)).otherwise(0).cast("long"))
        .withColumn("sure", F.least("sure", "most"))
        .withColumn("top", F.when(F.col("votes") > 0, F.least(F.col("most"), seats_at(F.col("low")) + 2)).otherwise(0).cast("long"))
        .withColumn("open", F.col("seats") - F.sum("sure").over(whole))
    )
    best = Window.partitionBy(*group).orderBy(F.desc("quotient"), F.col(unit).asc_nulls_last(), "seat")
    keys = list(dict.fromkeys([*group, unit]))
    won = (
        ranged.filter("top > sure")
        .select(*keys, "votes", "open", F.explode(F.sequence(F.col("sure"), F.col("top") - 1)).alias("seat"))
        .withColumn("quotient", F.col("votes") / (2 * F.col("seat") + 1))
        .withColumn("place", F.row_number().over(best))
        .filter("place <= open")
        .groupBy(*[F.col(k).alias(f"won_{k}") for k in keys])
        .agg(F.count(F.lit(1)).alias("won"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"won_{k}")) for k in keys]
    return ranged.join(won, same, "left").select(*units.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 32,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Words that a mix of all sources takes from each document.

    Returns one row per row of ``docs``: ``doc_id, twin, source, size, source_size, target,
    taken``, where ``twin``, the text's hash, tells documents of one id apart.
    ``taken`` counts repeats; a document's words are taken whole ``taken / size`` times, but
    for the two documents per shard in which a run of blocks starts or ends.

    A null text has no words and nothing is taken from it; a null source is a source of its
    own; repeated rows count as documents of their own; an empty table gives no rows.
    """
    sized = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(F.col("text")).alias("twin"), "source", word_count(F.col("text")).alias("size")), "sizes"
    )
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = cyclic_weights(by_source, weights).withColumnRenamed("source", "weighed_source")
    targets = source_targets(
        by_source.join(weighed, F.col("source").eqNullSafe(F.col("weighed_source"))).select("source", "source_size", "weight"), max_repeats
    ).withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))
    targets = stored(targets, "targets").withColumnRenamed("source", "target_source")

    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc_id", "twin", "source", "size", "source_size", "target",
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("turn"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("shards")).alias("shard"),
    )
    shards = (
        placed.groupBy("source", "shard")
        .agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("blocks", F.when(F.col("shard_size") > 0, F.greatest(F.lit(1), F.round(F.col("shard_size") / block_words))).otherwise(0).cast("long"))
    )
    per_source = (
        shards.groupBy("source")
        .agg(F.sum("blocks").alias("blocks"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .select(
            F.lit(0).alias("mix"), "source",
            F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size")), F.lit(0.0)).alias("votes"),
            (F.col("blocks") * max_repeats).alias("most"),
        )
        .withColumn("seats", F.round(F.sum("votes").over(Window.partitionBy("mix"))).cast("long"))
    )
    of_source = apportion(per_source, ["mix"], "source").select(F.col("source").alias("quota_source"), F.col("quota").alias("seats"))
    of_shard = apportion(
        shards.join(of_source, F.col("source").eqNullSafe(F.col("quota_source"))).select(
            "source", "shard", "shard_size", "blocks", F.col("blocks").cast("double").alias("votes"), (F.col("blocks") * max_repeats).alias("most"), "seats"
        ),
        ["source"], "shard",
    )
    start = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.greatest("blocks", F.lit(1)))
    at_block = lambda block: F.floor(block * F.col("shard_size") / F.greatest("blocks", F.lit(1)))
    runs = stored(
        of_shard.withColumn("start", start)
        .withColumn("rest", F.when(F.col("blocks") > 0, F.col("quota") % F.col("blocks")).otherwise(0))
        .select(
            F.col("source").alias("run_source"), F.col("shard").alias("run_shard"), "shard_size",
            F.when(F.col("blocks") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0).alias("times"),
            at_block(F.col("start")).alias("run_from"), at_block(F.col("start") + F.col("rest")).alias("run_to"),
        ),
        "quotas",
    )
    order = Window.partitionBy("source", "shard").orderBy("turn", "doc_id", "size", "twin")
    overlap = lambda low, high: F.greatest(F.lit(0), F.least(F.col("to"), high) - F.greatest(F.col("to") - F.col("size"), low))
    return (
        placed.withColumn("to", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("shard") == F.col("run_shard")))
        .select(
            "doc_id", "twin", "source", "size", "source_size", "target",
            (
                F.col("times") * F.col("size")
                + overlap(F.col("run_from"), F.col("run_to"))
                + overlap(F.lit(0), F.col("run_to") - F.col("shard_size"))
            ).cast("long").alias("taken"),
        )
    )
