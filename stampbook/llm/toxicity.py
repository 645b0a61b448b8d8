"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are not scored by themselves. A *word transducer* turns each word of a
clause into a symbol: INSULT, THREAT, TARGET, NEGATION, REPORT or nothing. A
*clause transducer* reads those symbols from left to right, keeps a state
(negated, reported, aimed at somebody) for a few words, and writes a pattern
for each insult or threat it meets, such as "insult aimed at somebody" or
"negated insult". A document's score is a logistic function of its patterns
with learned weights.

Targets, threats, negations and words of reported speech are closed classes,
listed below. Insults differ between communities and languages, so they are
learned: words and word beginnings that labelled toxic documents hold and
clean ones don't. All copies and near copies of a text count as one document
there, so that the other words of an often copied text aren't taken for insults.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import keep_small
from stampbook.sources.workspace import checkpointed

# Labelled documents that the weights are fitted on, for each label, chosen by a hash of doc_id.
FIT_TOXIC, FIT_CLEAN = 3000, 6000
# An insult is in at least so many toxic documents, and in this many times more of them than of clean ones.
LEAST_DOCS, LEAST_LIFT = 5, 25.0
# Insults that chance alone may add to the grammar, whatever the number of words tried.
CHANCE_INSULTS = 1.0
# Letters of a word beginning that may mark an insult in all its endings.
STEM_LETTERS = range(4, 9)

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your he she they him her them people everyone du dich ihr euch er sie leute tu toi vous il elle ils elles gens tú usted ustedes él ella ellos gente"
THREATS = "kill hurt destroy burn shoot stab beat töten schlagen verbrennen zerstören erschießen tuer frapper brûler détruire matar golpear quemar destruir"
NEGATIONS = "not no never nobody isn't aren't nicht kein keine nie niemals pas jamais aucun ni nunca jamás ningún"
REPORTS = "said says told wrote writes called quoted sagte sagt schrieb nannte zitierte dit écrit appelé cité dijo dice escribió llamó citó"

INSULT, THREAT, TARGET, NEGATION, REPORT = range(1, 6)
CLOSED = {
    word: symbol
    for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
    for word in words.split()
}
# Words for which a negation, a verb of reporting or a target stays in force.
REACH = 4
PATTERNS = ("insult", "insult_aimed", "insult_negated", "insult_reported", "threat_aimed")

CLAUSES = regex.compile(r"[^.!?;:\n]+")
WORDS = regex.compile(r"\p{L}+(?:'\p{L}+)?")
# Words whose symbol a worker remembers, and words or marks that it counts before it passes them on
# (about 200 bytes each).
MEMORY = 150_000


@dataclass(frozen=True)
class Grammar:
    """The learned insults (words, and beginnings of words with any ending) and the weights of the patterns."""

    insults: frozenset[str]
    stems: frozenset[str]
    weights: tuple[float, ...] = ()


def word_symbol(word: str, grammar: Grammar) -> int:
    """The word transducer: the symbol of a lower-case word, 0 for none."""
    if word in grammar.insults or any(word[:n] in grammar.stems for n in STEM_LETTERS if n <= len(word)):
        return INSULT
    return CLOSED.get(word, 0)


def clause_patterns(symbols: list[int], found: list[int]) -> None:
    """The clause transducer: adds to ``found`` the patterns that the symbols of one clause match.

    The state is how many words ago a negation, a verb of reporting and a
    target were read. An insult also counts as aimed when its target follows.
    """
    negated = reported = aimed = REACH + 1
    waiting = 0
    for symbol in symbols:
        negated, reported, aimed, waiting = negated + 1, reported + 1, aimed + 1, waiting - 1
        if symbol == NEGATION:
            negated = 0
        elif symbol == REPORT:
            reported = 0
        elif symbol == TARGET:
            aimed = 0
            if waiting > 0:
                found[0] -= 1
                found[1] += 1
                waiting = 0
        elif symbol == INSULT:
            if negated <= REACH:
                found[2] += 1
            elif reported <= REACH:
                found[3] += 1
            elif aimed <= REACH:
                found[1] += 1
            else:
                found[0] += 1
                waiting = REACH
        elif symbol == THREAT and aimed <= REACH and negated > REACH:
            found[4] += 1


def patterns(text: str | None, grammar: Grammar, known: dict[str, int]) -> list[int]:
    """How often each of PATTERNS occurs in a text. ``known`` remembers the symbols of words."""
    found = [0] * len(PATTERNS)
    text = (text or "").lower()
    words = WORDS.findall(text)
    if len(known) >= MEMORY:  # never while the words of a text are looked up
        known.clear()
    for word in words:
        if word not in known:
            known[word] = word_symbol(word, grammar)
    if any(known.get(word, 0) in (INSULT, THREAT) for word in set(words)):
        for clause in CLAUSES.findall(text):
            clause_patterns([known.get(w) or word_symbol(w, grammar) for w in WORDS.findall(clause)], found)
    return found


def features(found: np.ndarray) -> np.ndarray:
    """What the logistic weights apply to: a constant, each pattern's log count, and whether there are any."""
    counts = np.log1p(found)
    return np.column_stack([np.ones(len(found)), counts, found.sum(axis=1) > 0])


def fit_logistic(x: np.ndarray, y: np.ndarray, stands_for: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; each row counts as ``stands_for`` rows."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (stands_for * (y - p)) - ridge * weights
        bend = (x * (stands_for * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def labelled_sample(texts: DataFrame, known: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """A bounded sample of the labelled documents: text, toxic, stands_for.

    ``stands_for`` is the number of documents with the same label for each one
    in the sample: the two labels are sampled at different rates, and the share
    of toxic documents must not depend on that.
    """
    toxic, clean = (
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(most)
        .withColumn("stands_for", F.lit(max(1.0, sizes.get(label, 0) / most)))
        for label, most in ((1, FIT_TOXIC), (0, FIT_CLEAN))
    )
    return texts.join(F.broadcast(toxic.union(clean)), "doc_id").select("text", "toxic", "stands_for")


def text_group(words: list[str]) -> int:
    """A number that near copies mostly share: the least hash of all runs of three words."""
    return min((crc32(" ".join(words[i : i + 3]).encode()) for i in range(len(words))), default=0)


def count_marks(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word ("word$") and word beginning is: mark, bad, clean.

    ``labelled`` has text and toxic. The words of near copies are brought
    together first, within each task and then between tasks, so that they count once.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], set[str]] = {}
        size = 0

        def packed() -> pd.DataFrame:
            rows = [(*key, " ".join(words)) for key, words in held.items()]
            return pd.DataFrame(rows, columns=["copies_of", "toxic", "words"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = WORDS.findall((text or "").lower())
                own = held.setdefault((text_group(words), toxic), set())
                size -= len(own)
                own.update(words)
                size += len(own)
                if size > MEMORY:
                    yield packed()
                    held.clear()
                    size = 0
        yield packed()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        group, marks = None, set()

        def counted() -> pd.DataFrame:
            names = list(found[0].keys() | found[1].keys())
            return pd.DataFrame({"mark": pd.Series(names, dtype=object), "bad": [found[1][m] for m in names], "clean": [found[0][m] for m in names]})

        for batch in batches:
            for *key, words in zip(batch["copies_of"], batch["toxic"], batch["words"], strict=True):
                if key != group:
                    if group:
                        found[group[1]].update(marks)
                    group, marks = key, set()
                    if len(found[0]) + len(found[1]) > MEMORY:
                        yield counted()
                        found[0].clear()
                        found[1].clear()
                for word in words.split(" ") if words else ():
                    marks.add(word + "$")
                    marks.update([word[:n] for n in STEM_LETTERS if n <= len(word)])
        if group:
            found[group[1]].update(marks)
        yield counted()

    words = labelled.select("text", "toxic").mapInPandas(gather, "copies_of long, toxic int, words string")
    words = words.repartition("copies_of", "toxic").sortWithinPartitions("copies_of", "toxic")
    return words.mapInPandas(count, "mark string, bad long, clean long").groupBy("mark").agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))


def chance_exponent(share: float) -> Column:
    """A bound on how surprising a mark's ``bad`` and ``clean`` counts are: chance reaches them with exp(-this) or less.

    By chance, each document with the mark is toxic with probability
    ``share``. The bound is Chernoff's, for at least ``bad`` toxic ones.
    """
    seen = F.col("bad") / (F.col("bad") + F.col("clean"))
    clean = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - seen) / (1 - share))).otherwise(0.0)
    return F.when(seen > share, F.col("bad") * F.log(seen / share) + clean).otherwise(0.0)


def learn_insults(labelled: DataFrame, sizes: dict[int, int]) -> tuple[frozenset[str], frozenset[str]]:
    """Insults (whole words and word beginnings) that mark the toxic ones of all labelled documents.

    ``sizes`` is the number of documents with each label. The more marks are
    frequent enough to be tried, the more evidence each one needs, so that
    chance adds at most CHANCE_INSULTS of them. What a shorter word beginning
    already covers is left out.
    """
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    tried = checkpointed(count_marks(labelled).where(F.col("bad") + F.col("clean") >= LEAST_DOCS))
    evidence = math.log(max(1, tried.count()) / CHANCE_INSULTS)
    lift = (F.col("bad") / toxic) / ((F.col("clean") + 0.2) / clean)
    surprising = chance_exponent(toxic / (toxic + clean)) >= evidence
    found = checkpointed(tried.where((F.col("bad") >= LEAST_DOCS) & (lift >= LEAST_LIFT) & surprising).select("mark"))
    least, most = STEM_LETTERS[0], STEM_LETTERS[-1]
    shorter = found.where(F.length("mark") > least).select(
        "mark", F.explode(F.sequence(F.lit(least), F.least(F.lit(most), F.length("mark") - 1))).alias("n")
    ).select("mark", F.expr("left(mark, n)").alias("stem"))
    covered = shorter.join(found.select(F.col("mark").alias("stem")), "stem", "left_semi")
    marks = [r["mark"] for r in found.join(covered, "mark", "left_anti").collect()]
    return frozenset(m[:-1] for m in marks if m.endswith("$")), frozenset(m for m in marks if not m.endswith("$"))


def learn_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """The grammar for the labelled documents (labels: doc_id, toxic); without toxic ones it matches nothing."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    known, _ = keep_small(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = docs.select("doc_id", "text")
    sample = checkpointed(labelled_sample(texts, known, sizes))
    insults, stems = learn_insults(texts.join(known, "doc_id"), sizes)
    grammar = Grammar(insults, stems)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            found = [patterns(text, grammar, known) for text in batch["text"]]
            yield pd.DataFrame(found, columns=list(PATTERNS)).assign(
                toxic=batch["toxic"].to_numpy(), stands_for=batch["stands_for"].to_numpy()
            )

    rows = sample.mapInPandas(count, ", ".join(f"{p} int" for p in PATTERNS) + ", toxic int, stands_for double").toPandas()
    if not len(rows):
        return Grammar(insults, stems, (-3.0, *[0.0] * (len(PATTERNS) + 1)))
    x = features(rows[list(PATTERNS)].to_numpy(dtype=float))
    return Grammar(insults, stems, tuple(fit_logistic(x, rows["toxic"].to_numpy(dtype=float), rows["stands_for"].to_numpy())))


def scores(found: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The probability that texts with these counts of patterns are toxic."""
    return 1 / (1 + np.exp(-features(found.astype(float)) @ np.array(grammar.weights)))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose own text scores ``threshold`` or more; all columns stay, and no other is read."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            found = np.array([patterns(text, grammar, known) for text in texts]).reshape(-1, len(PATTERNS))
            yield pd.Series(scores(found, grammar))

    return docs.where(score(F.col("text")) < threshold)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Per document: doc_id, score (0 to 1, the probability that it is toxic), and the count of each pattern.

    A null or empty text matches nothing and gets the score of a text without patterns.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            found = np.array([patterns(text, grammar, known) for text in batch["text"]]).reshape(-1, len(PATTERNS))
            out = pd.DataFrame(found, columns=list(PATTERNS))
            out.insert(0, "score", scores(found, grammar))
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, " + ", ".join(f"{p} int" for p in PATTERNS)
    return docs.select("doc_id", "text").mapInPandas(run, schema)
