"""Document quality from weak labels.

Several rough labellers vote on each document: some on rude language, some on noise and some
on repetition.  For each of the three questions, expectation-maximisation finds how often each
labeller is right from how the votes agree, which gives every pattern of votes a probability.
These probabilities are the labels on which a linear scorer over hashed words and votes is
trained; the scorer judges all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common insults: names for a person, and judgements.
INSULTING_NAMES = frozenset(
    "arschloch bastard bitch clown coward creep cretin dimwit dumbass fool freak hure idiot idiota idiote "
    "idiots imbecile imbécil imbécile jerk loser losers lowlife moron morons parasite pig scum scumbag slut "
    "trash twat vermin whore wichser".split()
)
INSULTING_JUDGEMENTS = frozenset(
    "asqueroso braindead contemptible degenerate despicable disgusting dumb ekelhaft estúpido filthy idiotic "
    "inútil miserable moronic pathetic patético repulsive revolting stupid stupide vile wertlos worthless".split()
)
WORDS = re.compile(r"\w+")
SYMBOL_RUN = re.compile(rb"[!#$%&*=?@^_~|<>]{2,}|\|")
SYMBOLS, CAPITALS, LETTERS = b"!#$%&*=+@^_~|<>{}[]\\", bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])

QUESTIONS = {"rude": slice(0, 5), "noise": slice(5, 8), "repetition": slice(8, 11)}
VOTES = 11
WIDTH = 1 << 18
# Letters that a word's beginning has as a term of its own.
BEGINNING = 6


@dataclass(frozen=True)
class QualityModel:
    """``rude_terms``, learned words and beginnings of words, and the scorer's ``weights``."""

    rude_terms: frozenset[str]
    weights: np.ndarray


def terms_of(words: dict[str, int]) -> set[str]:
    """The words, and the beginnings of longer ones marked by ``-``."""
    return {*words, *(word[:BEGINNING] + "-" for word in words if len(word) > BEGINNING)}


def votes_and_words(text: str, rude_terms: frozenset[str]) -> tuple[tuple[bool, ...], dict[str, int]]:
    """Votes of all labellers, in the order of ``QUESTIONS``, and the text's words with counts."""
    words = Counter(WORDS.findall(text.lower()))
    data, pieces = text.encode(), text.split()
    total, size = len(pieces), max(1, len(data))
    letters = size - len(data.translate(None, LETTERS))
    capitals = size - len(data.translate(None, CAPITALS))
    names, judgements = INSULTING_NAMES & words.keys(), INSULTING_JUDGEMENTS & words.keys()
    learned = rude_terms & terms_of(words)
    echoes = sum(map(str.__eq__, pieces, pieces[1:]))
    return (
        bool(names),
        bool(judgements),
        sum(words[w] for w in names | judgements) >= 2,
        bool(learned),
        len(learned) >= 2,
        size - len(data.translate(None, SYMBOLS)) > 0.04 * size,
        len(SYMBOL_RUN.findall(data)) > 0.1 * total,
        letters >= 20 and capitals > 0.5 * letters,
        total >= 8 and echoes > 0.1 * total,
        total >= 20 and max(Counter(pieces).values()) > 0.2 * total,
        size >= 300 and len(compress(data, 1)) < 0.35 * size,
    ), words


def features(text: str, rude_terms: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their values: a constant, the votes, and words by frequency."""
    votes, words = votes_and_words(text, rude_terms)
    places = [0, *(1 + i for i, vote in enumerate(votes) if vote)]
    of_words = [VOTES + 1 + crc32(word.encode()) % (WIDTH - VOTES - 1) for word in words]
    counts = np.fromiter(words.values(), float, len(words))
    return np.array(places + of_words, np.int32), np.concatenate([np.ones(len(places)), np.sqrt(counts / max(1.0, counts.sum()))]).astype(np.float32)


def label_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that documents with each pattern of votes are bad, by expectation-maximisation.

    Labellers are taken to err independently given the truth, and to accuse a good document
    rarely: as many good documents again as there are documents, with one accusation in 200,
    are counted beforehand.  The start is any vote at all.
    """
    bad = np.where(patterns.any(1), 0.9, 0.01)
    for _ in range(rounds):
        log_odds = 0.0
        for weight, sign, before in ((counts * bad, 1, 1.0), (counts * (1 - bad), -1, counts.sum())):
            rate = (weight @ patterns + before * (0.5 if sign > 0 else 0.005)) / (weight.sum() + before)
            log_odds = log_odds + sign * (np.log(weight.sum() + 1.0) + patterns @ np.log(rate) + (1 - patterns) @ np.log1p(-rate))
        bad = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return bad


def fit_scorer(rows: np.ndarray, places: np.ndarray, values: np.ndarray, labels: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Weights of a logistic scorer by gradient descent with a step size per weight."""
    weights, steps = np.zeros(WIDTH), np.full(WIDTH, 1e-6)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.bincount(rows, weights[places] * values, len(labels))))
        slope = np.bincount(places, (guess - labels)[rows] * values, WIDTH) / len(labels) + 1e-6 * weights
        steps += slope**2
        weights -= 0.5 * slope / np.sqrt(steps)
    return weights


def learn_rude_terms(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> frozenset[str]:
    """Terms that come in three or more labelled documents and at least nine times in ten in
    toxic ones, from at most about ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with nulls are not used.
    """
    usable = labels.select("doc_id", "toxic").dropna()
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, usable.count()))) < max_documents)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(terms_of(Counter(WORDS.findall(text.lower()))))
            for toxic, terms in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array(list(terms), pa.string()), pa.array([toxic] * len(terms), pa.bool_()), pa.array(list(terms.values()), pa.int64())], ["term", "toxic", "n"])

    # The sample's size bounds what is broadcast here and the list of terms.
    read = docs.filter("text is not null").join(F.broadcast(sample), "doc_id").select("text", (F.col("toxic") == 1).alias("toxic"))
    of_toxic = F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0))
    found = read.mapInArrow(counted, "term string, toxic boolean, n long").groupBy("term").agg(of_toxic.alias("bad"), F.sum("n").alias("n"))
    return frozenset(row.term for row in found.filter("bad >= 3 and bad >= 0.9 * n").select("term").collect())


def train_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000) -> QualityModel:
    """Learn the model.  Votes are counted over all documents; the scorer is fitted on at most
    about ``max_documents`` of them, chosen by a hash of the text.  ``labels`` only serve
    :func:`learn_rude_terms` and may be empty.  An empty table gives weights of 0.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    rude_terms = learn_rude_terms(docs.select("doc_id", "text"), labels)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(votes_and_words(text.as_py(), rude_terms)[0] for text in batch.column(0))
            bits = [sum(vote << i for i, vote in enumerate(votes)) for votes in seen]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int64()), pa.array(list(seen.values()), pa.int64())], ["votes", "n"])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py(), rude_terms) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p, _ in found], pa.binary()), pa.array([v.tobytes() for _, v in found], pa.binary())], ["places", "vals"])

    # One row for each of at most 2 ** VOTES patterns.
    seen = texts.mapInArrow(voted, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toPandas()
    if seen.empty:
        return QualityModel(rude_terms, np.zeros(WIDTH))
    patterns = (seen["votes"].to_numpy()[:, None] >> np.arange(VOTES) & 1).astype(float)
    counts = seen["n"].to_numpy(float)
    good = np.prod([1 - label_probabilities(patterns[:, part], counts) for part in QUESTIONS.values()], axis=0)
    bad_by_votes = dict(zip(map(tuple, patterns.astype(bool)), 1 - good))

    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(int(counts.sum()))) < max_documents)
    found = sample.mapInArrow(described, "places binary, vals binary").toPandas()
    if found.empty:
        return QualityModel(rude_terms, np.zeros(WIDTH))
    places = [np.frombuffer(p, np.int32) for p in found["places"]]
    labelled = np.array([bad_by_votes[tuple(np.isin(np.arange(1, VOTES + 1), p[: VOTES + 1]))] for p in places])
    rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
    return QualityModel(rude_terms, fit_scorer(rows, np.concatenate(places), np.frombuffer(b"".join(found["vals"]), np.float32), labelled))


def judge_documents(docs: DataFrame, model: QualityModel, limit: float = 0.5) -> DataFrame:
    """Add ``bad``, the probability that the text is rude or junk, and ``kept``, which says that
    it is below ``limit``, to ``docs``.  Columns of these names are replaced.

    Null and empty texts have nothing against them and are kept.  Repeated rows are judged
    alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("bad", "kept")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = []
            for text in batch.column("text"):
                places, values = features(text.as_py() or "", shared.value.rude_terms)
                bad.append(1 / (1 + np.exp(-float(shared.value.weights[places] @ values))) if len(places) > 1 else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bad, pa.float64())], [*batch.schema.names, "bad"])

    schema = docs.withColumn("bad", F.lit(0.0)).schema
    return docs.mapInArrow(judged, schema).withColumn("kept", F.col("bad") < limit)
