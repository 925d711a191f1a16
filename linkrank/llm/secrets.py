"""Finding credentials in texts by regular expressions behind a trigram index.

For each rule, the trigrams that any match must contain form a Boolean query.  Postings list
the documents that hold each of these trigrams; intersecting them leaves the candidates on
which the expression itself runs.  A rule without such trigrams runs on every text.  All of
the work on documents is done by built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.trigram_queries import ANYTHING, trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key goes on to its END line.  Where that is missing, as in a text that was cut off,
# it goes on over header fields and long lines of base64 and the shorter one after them.  Line
# breaks may be written as \n.  Possessive repeats keep long keys from exhausting the stack.
KEY_HEADER = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
KEY_BREAK = r"(?:\s|\\[nr])"
KEY_BODY = (
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]{0,30}PRIVATE KEY-----"
    rf"|(?:{KEY_BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{KEY_BREAK}*+[A-Za-z0-9+/=]{{40,}}+)*+(?:{KEY_BREAK}*+[A-Za-z0-9+/=]++)?+)"
)

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Greedy matches of [0-9a-f]+ are whole runs, so asking for 24 finds the same long ones.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", KEY_HEADER + KEY_BODY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


# Matches that are gathered at a time.
BLOCK = 256


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc`` and the ``kinds`` of rules whose trigram queries its texts satisfy."""
    queries = [(rule.kind, place, sorted(needed)) for rule in rules for place, needed in enumerate(sorted(trigram_query(rule.pattern), key=sorted)) if needed]
    vocabulary = sorted({trigram for _, _, needed in queries for trigram in needed})
    listed = F.array(*map(F.lit, vocabulary))
    # The lower-case text is an element of an array, so that it is made once per text.
    found = F.flatten(F.transform(F.array(F.lower("text")), lambda low: F.filter(listed, lambda trigram: F.contains(low, trigram))))
    postings = docs.select("doc", F.explode(found).alias("trigram"))
    needs = docs.sparkSession.createDataFrame(
        [(kind, place, trigram, len(needed)) for kind, place, needed in queries for trigram in needed],
        "kind string, alternative int, trigram string, needed int",
    )
    return (
        postings.join(F.broadcast(needs), "trigram")  # one row per trigram of a rule
        .groupBy("doc", "kind", "alternative", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .filter("held = needed")
        .groupBy("doc")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often lambdas in the body use it."""
    return F.transform(F.array(value), body)[0]


def _by_block(items: Column, made: Callable[[Column, Callable[[Column], Column]], Column]) -> Column:
    """What ``made`` makes of the numbers of all blocks of ``BLOCK`` items and a function that cuts one out.

    The last block may be empty.
    """
    numbers = lambda whole: F.sequence(F.lit(0), F.floor(F.size(whole) / BLOCK).cast("int"))
    return _once(items, lambda whole: made(numbers(whole), lambda number: F.slice(whole, number * BLOCK + 1, BLOCK)))


def _running(items: Column, after: Callable[[Column, Column], Column], result: Callable[[Column, Column], Column], kind: str) -> Column:
    """``result(at, item)``, of type ``kind``, for each item, ``at`` being 0 at first and then ``after(at, item)``.

    Adding to an array copies it, so results are gathered block by block.
    """
    none = F.array().cast(f"array<{kind}>")
    of_block = lambda at, block: F.aggregate(
        block,
        F.struct(at.alias("at"), none.alias("results")),
        lambda state, item: F.struct(after(state["at"], item).alias("at"), F.concat(state["results"], F.array(result(state["at"], item))).alias("results")),
    )
    blocks = lambda numbers, block: F.aggregate(
        numbers,
        F.array(F.struct(F.lit(0).alias("at"), none.alias("results"))),
        lambda done, number: F.concat(done, F.array(of_block(F.element_at(done, -1)["at"], block(number)))),
    )
    return F.flatten(_by_block(items, blocks)["results"])


def _pieces(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches: the length of what lies before each, its own, and whether it counts.

    A last piece without ``size`` stands for the rest of the text.
    """
    pattern = F.lit(rule.pattern)
    matches = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda whole, part: F.struct(F.length(whole).alias("size"), (F.length(part) >= rule.least).alias("counts")),
    )
    return F.zip_with(
        F.split(text, rule.pattern, -1), matches,
        lambda between, match: F.struct(F.length(between).alias("gap"), match["size"].alias("size"), match["counts"].alias("counts"), F.lit(place).alias("place")),
    )


def _spans(pieces: Column, rules: tuple[Rule, ...]) -> Column:
    """Start, place of the rule, end and kind of the matches that count, in code points."""
    found = _running(
        pieces,
        lambda at, piece: F.coalesce(at + piece["gap"] + piece["size"], F.lit(0)),
        lambda at, piece: F.struct((at + piece["gap"]).alias("start"), piece["place"].alias("place"), (at + piece["gap"] + piece["size"]).alias("end"), piece["counts"].alias("counts")),
        "struct<start:int,place:int,end:int,counts:boolean>",
    )
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = lambda match: F.struct(match["start"].alias("start"), match["place"].alias("place"), match["end"].alias("end"), F.get(kinds, match["place"]).alias("kind"))
    return F.transform(F.filter(found, lambda match: match["counts"]), named)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``, the matches of all rules in ``text`` by start.

    A span has ``start`` and ``end`` (exclusive) in code points, ``place`` of the rule and
    ``kind``.  A column ``spans`` of ``docs`` is replaced.  A null text counts as empty and has
    no spans.  Repeated rows are each returned; an empty table gives no rows.
    """
    docs = docs.drop("spans")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.struct(*docs.columns).alias("row"), number.alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = candidate_rules(rows.select("doc", "text"), rules)
    none = F.array().cast("array<struct<gap:int,size:int,counts:boolean,place:int>>")
    text, found = F.col("row.text"), []
    for place, rule in enumerate(rules):
        tried = F.lit(True) if trigram_query(rule.pattern) == ANYTHING else F.array_contains("kinds", rule.kind)
        found.append(F.when(tried & text.rlike(rule.pattern), _pieces(text, rule, place)).otherwise(none))
    return rows.select("doc", "row").join(kinds, "doc", "left").select("row.*", F.array_sort(_spans(F.concat(*found), rules)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(text: Column, spans: Column, label: str = "[SECRET]") -> Column:
    """The text with each stretch that spans, sorted by start, cover replaced by ``label``."""
    gaps = F.filter(
        _running(
            spans,
            lambda at, span: F.greatest(at, span["end"]),
            lambda at, span: F.struct(at.alias("start"), span["start"].alias("end")),
            "struct<start:int,end:int>",
        ),
        lambda gap: gap["start"] <= gap["end"],
    )
    # A block of gaps first takes its part of the text, so that no gap is counted from the text's start.
    start = lambda block: F.get(block, F.lit(0))["start"]
    within = lambda block: _once(
        F.substring(text, start(block) + 1, F.try_element_at(block, F.lit(-1))["end"] - start(block)),
        lambda part: F.transform(block, lambda gap: F.substring(part, gap["start"] - start(block) + 1, gap["end"] - gap["start"])),
    )
    kept = F.flatten(_by_block(gaps, lambda numbers, block: F.transform(numbers, lambda number: _once(block(number), within))))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda span: span["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.array_join(F.concat(kept, F.array(rest)), label)).otherwise(text)
