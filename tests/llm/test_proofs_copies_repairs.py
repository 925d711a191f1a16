"""Hash trees, exact copies and conversation repair against plain Python, on small and odd rows."""

import hashlib
import itertools
import random

import pytest

from linkrank.llm.conversation_repair import conversation_hashes, repair_conversations
from linkrank.llm.exact_copies import add_counts, frequent_values, group_copies
from linkrank.llm.hash_tree import folded, hash_tree, record_hash
from linkrank.llm.ordering import with_places
from linkrank.llm.repair_grammar import STEPS, cheapest_repair


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nulls_first(value):
    return (value is not None, value or 0 if not isinstance(value, str) else value.encode())


def tree(digests):
    """Root of the hashes and, for each, its siblings on the left and right, level by level."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for i, leaf in ((i, leaf) for i in run for leaf in members[i]):
                proofs[leaf].append(("".join(digests[run.start : i]), "".join(digests[i + 1 : run.stop])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        digests = [sha("".join(digests[i] for i in run)) for run in runs]
    return digests[0], proofs


@pytest.mark.parametrize("sizes", [{"é": 1}, {None: 300, "a": 1, "b": 16, "B": 17, "é": 40}, {f"s{i}": 1 for i in range(20)}])
def test_hash_tree_equals_a_plain_one(spark, sizes):
    rows = [(i if i % 7 else None, source, f"text {i}", "run") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "id long, source string, text string, members string").repartition(4)
    found = hash_tree(docs.withColumn("leaf", record_hash(docs.id, docs.text)), "source", "id", "leaf")
    found = found.withColumn("again", folded(found.leaf, found.proof)).collect()
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, source, text, _ in rows:
        groups.setdefault(source, []).append((nulls_first(i), sha(framed(i) + framed(text))))
    order = sorted(groups, key=nulls_first)
    built = {source: tree([leaf for _, leaf in sorted(groups[source])]) for source in order}
    root, above = tree([built[source][0] for source in order])
    expected = [
        (source, leaf, built[source][0], proof + above[i])
        for i, source in enumerate(order)
        for (_, leaf), proof in zip(sorted(groups[source]), built[source][1])
    ]
    by_text = lambda rows: sorted(rows, key=str)
    assert by_text((r.source, r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in found) == by_text(expected)
    assert {r.root for r in found} == {r.again for r in found} == {root}
    assert {r.members for r in found} == {"run"}


def test_hash_tree_of_an_empty_table(spark):
    leaves = spark.createDataFrame([], "id long, source string, leaf string")
    assert hash_tree(leaves, "source", "id", "leaf").collect() == []


def test_places_follow_the_order_of_all_rows(spark):
    rows = [(random.Random(i).choice([None, "a", "b"]), i if i % 11 else None) for i in range(500)]
    found = with_places(spark.createDataFrame(rows, "a string, b long").repartition(5), ["a", "b"]).orderBy("place").collect()
    assert [r.place for r in found] == list(range(500))
    assert [(r.a, r.b) for r in found] == sorted(rows, key=lambda r: (nulls_first(r[0]), nulls_first(r[1])))


@pytest.mark.parametrize("counters", [2, 10_000])
def test_copies_equal_plain_groups(spark, counters):
    texts = ["Same", "same", "SAME", "ÉCLAIR", "éCLAIR", "", None, " ", "long " * 5000] + ["often"] * 60 + ["alone", "same"]
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(None, "often", None), (None, "nobody", None), (3, "ÉCLAIR", None)]
    found = group_copies(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4), counters).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(i)
    expected = [(i, max((g for g in group if g is not None), default=None), len(group), sha(text)) for text, group in groups.items() for i in group]
    key = lambda r: str(tuple(r))
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=key) == sorted(expected, key=key)
    kept = [r for r in found if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(map(sha, groups))
    assert all(r.doc_id == r.keep_id for r in kept)
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_frequent_values_hold_every_frequent_one(spark):
    values = ["a"] * 300 + ["b"] * 250 + [f"rare {i}" for i in range(450)]
    random.Random(1).shuffle(values)
    found = {r.v for r in frequent_values(spark.createDataFrame([(v,) for v in values], "v string").repartition(6), "v", 9).collect()}
    assert {"a", "b"} <= found and len(found) <= 10
    assert add_counts({"a": 3, "b": 1}, {"c": 2, "b": 1}, 2) == {"a": 1}


def all_repairs(roles, faults):
    """Every edit sequence with up to two insertions in a row that gives a valid order of roles."""
    for made in itertools.product(*[[*[("D", "", 2)], *([] if f in "bd" else [("K", r, 5 * (f == "t")), *[("R", x, 1 + 5 * (f == "t")) for x in "ua"]])] for r, f in zip(roles, faults)]):
        for added in itertools.product(["", "u", "a", "ua", "au"], repeat=len(roles) + 1):
            parts = [("I" * len(added[0]), added[0], 5 * len(added[0]))]
            for edit, more in zip(made, added[1:]):
                parts += [edit, ("I" * len(more), more, 5 * len(more))]
            order = "".join(p[1] for p in parts)
            state = 0
            for role in order:
                state = STEPS.get(role, {}).get(state)
                if state is None:
                    break
            if state in (0, 3):
                yield sum(p[2] for p in parts), "".join(p[0] for p in parts)


def test_cheapest_repair_equals_trying_all():
    turn = random.Random(3)
    cases = [("", ""), ("s", "-"), ("a", "-"), ("u", "t")]
    cases += [("".join(turn.choices("suax", k=n)), "".join(turn.choices("---tbd", k=n))) for n in (1, 2, 3, 3, 4) for _ in range(6)]
    for roles, faults in cases:
        assert cheapest_repair(roles, faults) == min(all_repairs(roles, faults)), (roles, faults)


def test_repair_of_a_long_conversation():
    cost, audit = cheapest_repair("s" + "ua" * 5000 + "u", "-" * 10_002)
    assert (cost, audit) == (2, "K" * 10_001 + "D")


def test_conversations_are_repaired(spark):
    # Conversations made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", " \t"),
        (2, 1, "assistant", "Yes."), (2, None, "user", "Is it?"), (2, 3, None, "So it is."), (2, 4, "assistant", "cut o"),
        (3, 0, "user", None), (None, 7, "user", "Any id?"), (None, 8, "assistant", "None."),
    ]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    faults = {r.conv_id: tuple(r)[1:] for r in repair.conversations.collect()}
    assert faults == {
        1: (2, 1, 1, 0, 1, 4, "KKDKD"), 2: (1, 0, 0, 1, 2, 4, "KKDD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    lines = {1: "system:Be brief.\nuser:Hi.\nassistant:Hello!", 2: "user:Is it?\nassistant:Yes.", None: "user:Any id?\nassistant:None."}
    assert {r.conv_id: r.sha256 for r in conversation_hashes(repair.turns).collect()} == {c: sha(text) for c, text in lines.items()}
    empty = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.conversations.collect() == [] and conversation_hashes(empty.turns).collect() == []
