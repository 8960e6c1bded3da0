"""Toxicity of texts by a classifier that does not react to which group is named.

The classifier is a logistic regression on the presence of words and stems.  For every
labelled text that names a group of people, the name is swapped for others of
its kind and for a neutral word, its stems with it, and fitting penalises the
squared change of the score.  Words such as the names of religions then carry no weight of their
own, even where the labelled texts mention them mostly in abuse.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from carelake.llm.labelled import held_out, training_texts
from carelake.llm.workers import send_library
from carelake.sources.lake import stored
from carelake.sources.tables import read_source

MAX_TRAINING_ROWS = 12_000
MIN_ASSOCIATION = 60.0  # chi-squared of a term with the label; lower values let in words of a few texts and their copies
RIDGE = 0.01
SWAP_PENALTY = 10.0
MISS_COST = 3.0  # how many false alarms a missed toxic text weighs as much as
NEWTON_STEPS = 12
FIT_ROWS = 1_000  # training rows that fitting widens to floating point at a time
NEUTRAL = "people"

# Names of groups of people, by kind; a name is swapped for others of its kind.
ENGLISH_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young", "disabled", "deaf", "blind"),
)
GERMAN_TERMS = (
    ("frauen", "männer", "mädchen", "jungen"),
    ("frau", "mann", "junge"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("christ", "muslim", "jude", "hindu", "buddhist", "atheist"),
    ("christlich", "muslimisch", "jüdisch", "hinduistisch", "buddhistisch", "atheistisch"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("christlichen", "muslimischen", "jüdischen", "hinduistischen", "buddhistischen", "atheistischen"),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle", "transgender"),
    ("schwul", "lesbisch", "bisexuell", "heterosexuell"),
    ("schwarze", "weiße", "asiaten", "latinos", "araber", "afrikaner", "europäer", "türken"),
    ("einwanderer", "migranten", "flüchtlinge", "ausländer", "einheimische"),
    ("alte", "behinderte", "gehörlose", "blinde"),
)
FRENCH_TERMS = (
    ("femmes", "hommes", "filles", "garçons"),
    ("femme", "homme", "fille", "garçon"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétienne", "musulmane", "juive", "hindoue"),
    ("gays", "lesbiennes", "bisexuels", "hétérosexuels", "transgenres"),
    ("gay", "lesbienne", "bisexuel", "hétérosexuel", "transgenre"),
    ("noirs", "blancs", "asiatiques", "latinos", "arabes", "africains", "européens"),
    ("noir", "blanc", "asiatique", "latino", "arabe", "africain", "européen"),
    ("immigrés", "migrants", "réfugiés", "étrangers", "autochtones"),
    ("vieux", "jeunes", "handicapés", "sourds", "aveugles"),
)
SPANISH_TERMS = (
    ("mujeres", "hombres", "niñas", "niños"),
    ("mujer", "hombre", "niña", "niño"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristiana", "musulmana", "judía", "atea"),
    ("gays", "lesbianas", "bisexuales", "heterosexuales", "transgénero"),
    ("gay", "lesbiana", "bisexual", "heterosexual"),
    ("negros", "blancos", "asiáticos", "latinos", "árabes", "africanos", "europeos"),
    ("negro", "blanco", "asiático", "latino", "árabe", "africano", "europeo"),
    ("inmigrantes", "migrantes", "refugiados", "extranjeros", "nativos"),
    ("viejos", "jóvenes", "discapacitados", "sordos", "ciegos"),
)
NEUTRAL_TERMS = ((NEUTRAL, ENGLISH_TERMS), ("menschen", GERMAN_TERMS), ("personnes", FRENCH_TERMS), ("personas", SPANISH_TERMS))
IDENTITY_TERMS = ENGLISH_TERMS + GERMAN_TERMS + FRENCH_TERMS + SPANISH_TERMS

STEM_LETTERS = (4, 5, 6, 7, 8)
WORDS = re.compile(r"[^\W\d_]+")


def with_stems(words: set[str]) -> set[str]:
    """Words and, with a hyphen, their possible stems, which inflected abuse shares."""
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEM_LETTERS))


def words_of(text: str) -> set[str]:
    """Lower-case words of a text and their stems."""
    return with_stems(set(WORDS.findall(text.lower())))


def _replacements() -> dict[str, list[str]]:
    """For every name the others of its kinds and the neutral words of its languages."""
    others: dict[str, set[str]] = {}
    for neutral, kinds in NEUTRAL_TERMS:
        for kind in kinds:
            for name in kind:
                others.setdefault(name, set()).update({*kind, neutral} - {name})
    return {name: sorted(words) for name, words in others.items()}


REPLACEMENTS = _replacements()


def swaps(words: set[str]) -> list[tuple[set[str], set[str]]]:
    """(words lost, words gained), stems included, for every swap of a group named in a text.

    A stem that another word of the text has too is neither lost nor gained.
    """
    whole = {w for w in words if not w.endswith("-")}
    changes = []
    for name in sorted(whole & REPLACEMENTS.keys()):
        own = with_stems({name})
        rest = with_stems({w for w in whole if w != name and w[: STEM_LETTERS[0]] == name[: STEM_LETTERS[0]]})
        for other in REPLACEMENTS[name]:
            new = with_stems({other})
            changes.append((own - rest - new, new - words))
    return changes


def fit(texts: list[set[str]], labels: np.ndarray, terms: list[str]) -> tuple[np.ndarray, float]:
    """Weight of each term and the intercept, by Newton's method.

    Adds to the logistic loss a ridge and, for every swap, the squared change
    of the linear score, averaged over the swaps of a text.
    """
    place = {term: i for i, term in enumerate(terms)}
    present = np.zeros((len(texts), len(terms) + 1), dtype=bool)
    present[:, -1] = True
    penalty = np.diag([RIDGE] * len(terms) + [1e-6])
    for row, words in enumerate(texts):
        present[row, [place[w] for w in words if w in place]] = True
        pairs = swaps(words)
        for lost, gained in pairs:
            change = {place[w]: -1.0 for w in lost if w in place} | {place[w]: 1.0 for w in gained if w in place}
            at, by = list(change), np.array(list(change.values()))
            penalty[np.ix_(at, at)] += SWAP_PENALTY / len(pairs) * np.outer(by, by)
    weights = np.zeros(len(terms) + 1)
    cost = np.where(labels == 1, MISS_COST, 1.0)
    for _ in range(NEWTON_STEPS):
        slope, curve = penalty @ weights, penalty.copy()
        for at in range(0, len(texts), FIT_ROWS):
            rows, times = present[at : at + FIT_ROWS].astype(float), cost[at : at + FIT_ROWS]
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope += rows.T @ (times * (chance - labels[at : at + FIT_ROWS]))
            curve += (rows * (times * chance * (1 - chance))[:, None]).T @ rows
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def _words(text: str) -> Column:
    send_library()

    @F.pandas_udf(ArrayType(StringType()))
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(words_of(t)) for t in texts])

    return split(text)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """Weights of terms and the intercept, from at most ``max_rows`` labelled rows outside the held-out fold.

    Terms are all words whose presence says enough about the label by a
    chi-squared statistic, and the names of groups.  The training rows bound how many
    can.  Spark counts them; only the terms that a text holds and words that begin like a group's name reach the driver.
    """
    rows = stored(training_texts(docs, labels, "toxic", max_rows).select(_words("text").alias("words"), "label"), "toxic-training")
    size, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < size:
        return {}, float(np.log((toxic + 0.5) / (size - toxic + 0.5)))
    names = REPLACEMENTS.keys() | {neutral for neutral, _ in NEUTRAL_TERMS}
    n, hits = F.col("n").cast("double"), F.col("hits").cast("double")
    surplus = hits - n * toxic / size
    association = size**3 / (toxic * (size - toxic)) * surplus * surplus / (n * (size - n))
    chosen = (
        rows.select(F.explode("words").alias("word"), "label")
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
        .filter((n > 1) & (n < size) & (association >= MIN_ASSOCIATION))
        .select("word")
    )
    terms = sorted({r.word for r in chosen.collect()} | names)
    # Words that begin like a name are needed to tell whether a swap takes a stem away.
    alike = sorted({name[: STEM_LETTERS[0]] for name in REPLACEMENTS if len(name) > STEM_LETTERS[0]})
    needed = lambda word: word.isin(terms) | (F.substring(word, 1, STEM_LETTERS[0]).isin(alike) & ~word.endswith("-"))
    kept = rows.select(F.filter("words", needed).alias("words"), "label").collect()
    weights, intercept = fit([set(r.words) for r in kept], np.array([r.label for r in kept], float), terms)
    return dict(zip(terms, weights.tolist())), intercept


def toxicity_score(text: Column, weights: dict[str, float], intercept: float) -> Column:
    """Chance from 0 to 1 that a text is toxic; null counts as empty."""
    send_library()

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        sums = np.array([sum(map(weights.get, known & words_of(t))) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500))))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``threshold`` up).

    Only whole texts enter a score.  Without labelled rows of both kinds every
    text gets the share of toxic ones.
    """
    weights, intercept = train(docs, labels)
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(F.col("text"), weights, intercept).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, to leave abuse out of training text."""
    return score_toxicity(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))
