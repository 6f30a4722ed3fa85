"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon tags words as insult, threat, target, negation, reported speech and a
few helpers. A first transducer reads each clause from its end and marks threats
and insults that have a person as their object ("kill you"). Five more, composed
into one machine, read it from the start: a negation takes most of the weight from
what follows it, reported speech takes some from what is quoted, a target before an
insult marks it as aimed, an insult counts in full when aimed or heaped on another,
and a threat only when aimed. Words for things that also serve as insults count only
after a target and a form of "to be" ("you are trash").

A text weighs as its strongest clause, plus half of the next, a quarter of the
third and so on: less than twice the strongest, however long the text is.

The lexicon starts from common English words of each class. Insults are added
from labelled texts: words, and word beginnings, that stand almost only in
toxic texts. Uses are counted by distinct neighbouring word, so that copies of
one text count once. A logistic curve turns the clause weights of a text into
its score. Learning uses at most ``SAMPLE_ROWS`` labelled documents, chosen by
a hash of their id; scoring covers every document and its whole text.

Repeated rows are scored each, and the input's columns are kept in ``row``, so
their names cannot clash. Null and empty texts have no clauses and get the score of a text without any
match. Without labels of both classes the built-in lexicon and curve are used.
An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage

#: Labelled rows used for learning, and learned insults kept (the surest first).
SAMPLE_ROWS = 20_000
LEARNED_TERMS = 20_000
#: A learned insult needs so many different uses, and this share of them in toxic texts.
LEAST_USES, LEAST_SHARE = 6, 0.95
STEM_LENGTHS = (4, 5, 6)

INSULT, THING, THREAT, TARGET, YOU, COPULA, WILL, NEGATION, REPORT = (
    "insult", "thing", "threat", "target", "you", "to be", "will", "negation", "report")
#: Words without a tag, and tags that only transducers write.
OTHER, DENIED, AIMED_INSULT, AIMED_THREAT = "other", "denied insult", "aimed insult", "aimed threat"
#: Common English words of each class.
WORDS = {
    INSULT: "idiot idiots moron morons stupid dumb loser losers pathetic worthless scum disgusting imbecile jerk".split(),
    THING: "trash garbage clown pig dirt waste".split(),
    THREAT: "kill hurt destroy beat shoot stab burn hang".split(),
    TARGET: "they them their he him his she her".split(),
    YOU: "you your yours yourself".split(),
    COPULA: "is are was were be being".split(),
    WILL: "will shall should must gonna".split(),
    NEGATION: "not no never isn't aren't wasn't don't doesn't didn't won't nobody without".split(),
    REPORT: "said says say claimed claims reported reports wrote writes quoted according".split(),
}
#: Short forms, written out before words are looked up.
SHORT_FORMS = {"you're": "you are", "they're": "they are", "he's": "he is", "she's": "she is", "i'll": "i will", "we'll": "we will", "you'll": "you will", "they'll": "they will"}
TAGS = (*WORDS, OTHER, AIMED_INSULT, AIMED_THREAT)
WEIGHTS = {INSULT: 3.0, THING: 3.0, THREAT: 3.0}
CLAUSE_END = re.compile(r"[.!?;:\n|]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_SHORT = re.compile(rf"\b(?:{'|'.join(SHORT_FORMS)})\b")


@dataclass
class Transducer:
    """States from ``start``; arcs map (state, tag) to (next state, new tag, factor).

    Without an arc the tag passes unchanged and the state stays.
    """

    arcs: dict[tuple, tuple]
    start: tuple | str = "start"

    def step(self, state, tag: str) -> tuple:
        return self.arcs.get((state, tag), (state, tag, 1.0))

    def then(self, after: "Transducer") -> "Transducer":
        """The composition: ``after`` reads the tags that this one writes."""
        arcs, start = {}, (self.start, after.start)
        todo, seen = [start], {start}
        while todo:
            state = todo.pop()
            for tag in TAGS:
                mine, written, factor = self.step(state[0], tag)
                its, out, more = after.step(state[1], written)
                arcs[state, tag] = ((mine, its), out, factor * more)
                if (mine, its) not in seen:
                    seen.add((mine, its))
                    todo.append((mine, its))
        return Transducer(arcs, start)


def object_grammar() -> Transducer:
    """Read from the end of a clause: marks threats and insults with a person at most two words behind them."""
    arcs = {}
    for person in (TARGET, YOU):
        arcs |= {(state, person): ("near", person, 1.0) for state in ("start", "near", "one off", "two off")}
    for state, further in (("near", "one off"), ("one off", "two off"), ("two off", "start")):
        arcs |= {(state, OTHER): (further, OTHER, 1.0), (state, THREAT): (state, AIMED_THREAT, 1.0), (state, INSULT): (state, AIMED_INSULT, 1.0)}
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """Negation, reported speech, targets, insults and threats, in this order, as one machine."""
    negation = Transducer({
        ("start", NEGATION): ("denied", NEGATION, 1.0), ("denied", THING): ("start", OTHER, 0.0), ("denied", INSULT): ("start", DENIED, 0.2),
        ("denied", AIMED_INSULT): ("start", DENIED, 0.2), ("denied", THREAT): ("start", OTHER, 0.0), ("denied", AIMED_THREAT): ("start", AIMED_THREAT, 0.1)})
    harm = {INSULT: 0.6, AIMED_INSULT: 0.6, DENIED: 0.6, THING: 0.6, THREAT: 0.4, AIMED_THREAT: 0.4}
    report = Transducer({("start", REPORT): ("quoted", REPORT, 1.0)} | {("quoted", tag): ("quoted", tag, part) for tag, part in harm.items()})
    target = Transducer({
        ("start", TARGET): ("named", TARGET, 1.0), ("start", YOU): ("you", YOU, 1.0), ("named", YOU): ("you", YOU, 1.0),
        ("named", COPULA): ("named is", COPULA, 1.0), ("you", COPULA): ("you is", COPULA, 1.0), ("you", WILL): ("you will", WILL, 1.0),
        ("named is", THING): ("named", AIMED_INSULT, 1.0), ("you is", THING): ("you", AIMED_INSULT, 1.0), ("you will", THREAT): ("you", AIMED_THREAT, 1.0),
    } | {(state, INSULT): (state, AIMED_INSULT, 1.0) for state in ("named", "you", "named is", "you is", "you will")})
    insult = Transducer({("start", INSULT): ("heaped", INSULT, 0.5), ("start", AIMED_INSULT): ("start", AIMED_INSULT, 1.5),
                         ("heaped", AIMED_INSULT): ("heaped", AIMED_INSULT, 1.5), ("start", THING): ("start", THING, 0.0), ("heaped", THING): ("heaped", THING, 0.0)})
    threat = Transducer({("start", THREAT): ("start", THREAT, 0.0), ("start", AIMED_THREAT): ("start", AIMED_THREAT, 1.5)})
    return negation.then(report).then(target).then(insult).then(threat)


class Lexicon(dict):
    """Word to (tag, weight); remembers the words it has looked up."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.known = {w: (tag, WEIGHTS.get(tag, 0.0)) for tag, words in WORDS.items() for w in words}
        self.known |= {w: (INSULT, x) for w, x in learned.items() if w not in self.known}

    def __missing__(self, word: str):
        if len(self) > 500_000:
            self.clear()
        found = self.known.get(word)
        for n in STEM_LENGTHS:
            found = found or (self.known.get(word[:n] + "*") if len(word) > n else None)
        self[word] = found = found or (OTHER, 0.0)
        return found


@dataclass
class ToxicityModel:
    learned: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = -2.0

    def __post_init__(self):
        self.objects, self.grammar, self.lexicon = object_grammar(), clause_grammar(), Lexicon(self.learned)

    def __reduce__(self):
        return ToxicityModel, (self.learned, self.slope, self.shift)

    def clauses(self, text: str | None) -> list[tuple[str, float]]:
        """The clauses that match, with their weights."""
        found = []
        text = _SHORT.sub(lambda m: SHORT_FORMS[m[0]], (text or "").replace("\u2019", "'").lower())
        for clause in CLAUSE_END.split(text):
            tags = [self.lexicon[w] for w in _WORD.findall(clause)]
            if not any(weight for _, weight in tags):
                continue
            state = self.objects.start
            for i in range(len(tags) - 1, -1, -1):
                state, tag, _ = self.objects.step(state, tags[i][0])
                tags[i] = tag, tags[i][1]
            state, total = self.grammar.start, 0.0
            for tag, weight in tags:
                state, _, factor = self.grammar.step(state, tag)
                total += factor * weight
            if total:
                found.append((clause, total))
        return found

    def weight(self, text: str | None) -> float:
        weights = np.sort([0.0, *(w for _, w in self.clauses(text))])[::-1]
        return float(np.log1p(weights @ 0.5 ** np.arange(len(weights))))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.weight(text) + self.shift, -30, 30))))


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Words and word beginnings of ``(text, toxic)`` that toxic texts use almost alone."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    uses = rows.select("toxic", F.explode(F.arrays_zip(words.alias("w"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("u"))
    stems = [F.when(F.length("u.w") > n, F.concat(F.substring("u.w", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    uses = uses.where("u.w is not null").select("toxic", F.col("u.before").alias("before"), F.explode(F.array(F.col("u.w"), *stems)).alias("term")).dropna()
    counts = uses.distinct().groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("uses"))
    sure = counts.where((F.col("uses") >= LEAST_USES) & (F.col("bad") >= LEAST_SHARE * F.col("uses")))
    top = sure.orderBy(F.desc("bad"), "term").limit(LEARNED_TERMS).collect()
    return {r["term"]: float(min(3.0, np.log1p(r["bad"]))) for r in top}


def fit_curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the text's weight, lightly held to (1, -2)."""
    a, b = 1.0, -2.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a * weights + b, -30, 30)))
        grad = np.array([(p - toxic) @ weights + (a - 1) * 0.05, (p - toxic).sum() + (b + 2) * 0.05])
        v = p * (1 - p)
        hess = np.array([[v @ weights**2 + 0.05, v @ weights], [v @ weights, v.sum() + 0.05]])
        step = np.linalg.solve(hess, grad)
        a, b = np.array([a, b]) - step * min(1.0, 2 / (np.abs(step).max() + 1e-9))
    return float(a), float(b)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn insults from a bounded sample, and the score curve from texts they were not learned from."""
    place = F.xxhash64(F.col("id").cast("string"), F.lit("sample"))
    picked = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(place, "id").limit(SAMPLE_ROWS).withColumn("half", F.pmod(place, F.lit(2)))
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(picked), "id")
    rows = Stage(docs.sparkSession, "toxicity").put(rows, "sample")  # the corpus is read once
    partial = ToxicityModel(learn_insults(rows.where("half = 0")))
    model = ToxicityModel(learn_insults(rows))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "weight": [partial.weight(t) for t in batch["text"]]})

    found = rows.where("half = 1").mapInPandas(weigh, "toxic int, weight double").toPandas()
    if found["toxic"].nunique() == 2:
        model.slope, model.shift = fit_curve(found["weight"].to_numpy(), found["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``row`` with its toxicity ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), score(F.col(text_col)).alias("score"))
