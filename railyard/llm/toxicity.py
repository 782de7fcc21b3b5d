"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

The lexicon holds word beginnings, such as the stem of an insult with all its
endings. Texts are folded first, so that look-alike letters and digits written
for letters make no difference, and one Aho-Corasick automaton finds all terms
in one pass. A text's weight is the sum over the terms found, except inside
exception phrases, divided by the logarithm of its length; a logistic curve
fitted to the labels turns it into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.words import row_slices
from railyard.llm.worker_memory import begin, release

#: Cyrillic, Greek and other letters, digits and signs, and the Latin letters they pass for. i, l and 1 fold into one.
_LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "ı": "i", "ɑ": "a", "ɡ": "g", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "8": "b", "@": "a", "$": "s", "l": "i", "|": "i",
}
_FULL_WIDTH = {0xFF41 + i: chr(ord("a") + i) for i in range(26)} | {0xFF41 + ord("l") - ord("a"): "i"}
_ZERO_WIDTH = dict.fromkeys([0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF], "")
_SEPARATORS = {ord(c): " " for c in map(chr, range(128)) if not c.isalnum() and c not in "@$|"}
_FOLD = _SEPARATORS | str.maketrans(_LOOK_ALIKES) | _FULL_WIDTH | _ZERO_WIDTH

_STEM_LENGTHS = range(3, 11)


def fold(text: str | None) -> str:
    """Lower-case text with look-alikes as plain letters, ASCII punctuation as spaces, and a space at either end."""
    return f" {(text or '').lower().translate(_FOLD)} "


def _one_by_one(texts: pa.Array) -> Iterator[str | None]:
    """The texts of a batch, of which only a few megabytes are Python strings at a time."""
    begin("find words")
    for low, high in row_slices(texts):
        yield from texts[low:high].to_pylist()
    release()


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with their weights, phrases in which they do not count, and the logistic curve."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float
    intercept: float


def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in model.weights.items():
        automaton.add_word(f" {term}", (len(term), weight))
    for phrase in model.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
    automaton.make_automaton()
    return automaton


def _weigh(automaton: ahocorasick.Automaton, text: str) -> float:
    """Sum of the weights of the terms outside exception phrases, over the logarithm of the length in words."""
    terms, excepted = [], []
    for end, (length, weight) in automaton.iter(text):
        if weight is None:
            excepted.append((end - length, end))
        else:
            terms.append((end - length, weight))
    if excepted:
        terms = [(start, weight) for start, weight in terms if not any(low <= start < high for low, high in excepted)]
    return sum(weight for _, weight in terms) / math.log2(text.count(" ") + 2)


def lexicon_weight(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function for columns of text: the length-normalised weight of the lexicon terms found."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        if not model.weights:
            return pa.array([0.0] * len(texts), pa.float64())
        automaton = _automaton(model)
        return pa.array([_weigh(automaton, fold(text)) for text in _one_by_one(texts)], pa.float64())

    return weigh


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function for columns of text: the score from 0 to 1; that of an empty text for null."""
    return lambda text: 1 / (1 + F.exp(-(lexicon_weight(model)(text) * model.slope + model.intercept)))


def _training_sample(documents: DataFrame, labels: DataFrame, usable: Column, most_rows: int) -> DataFrame:
    """Texts of up to ``most_rows`` labelled documents of either kind, chosen by a hash of the id.

    ``stands_for`` says how many labels of its kind each of them stands for.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    labelled = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [
        known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
        .withColumn("stands_for", F.lit(max(1.0, labelled.get(kind, 0) / most_rows)))
        for kind in (0, 1)
    ]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * most_rows rows of numbers
    return documents.select("doc_id", "text").join(sample, "doc_id").select("toxic", "stands_for", "text")


def _word_pairs(sample: DataFrame) -> DataFrame:
    """Each distinct word and the word after it, with how many toxic and clean documents hold the pair."""

    @F.arrow_udf("array<string>")
    def distinct_pairs(texts: pa.Array) -> pa.Array:
        found = [pa.array([], pa.list_(pa.string()))]
        for text in _one_by_one(texts):
            own = fold(text).split()
            found.append(pa.array([list({f"{word} {after}" for word, after in zip(own, [*own[1:], ""], strict=True)}) if own else []], pa.list_(pa.string())))
        return pa.concat_arrays(found)

    pairs = sample.select("toxic", F.explode(distinct_pairs("text")).alias("pair"))
    counted = pairs.groupBy("pair").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    return counted.withColumn("word", F.substring_index("pair", " ", 1))


def _choose_stems(counts: list[tuple[str, int, int]], clean_share: float) -> dict[str, float]:
    """Weights of the stems that mark toxic texts: the longest form that loses no use, and no stem within another."""
    support = {stem: toxic for stem, toxic, clean in counts if clean * clean_share <= 0.05 * toxic}
    longer: dict[str, int] = {}
    for stem, toxic in support.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic)
    full = {stem for stem, toxic in support.items() if longer.get(stem, 0) < 0.9 * toxic}
    clean_of = {stem: clean for stem, _, clean in counts}
    return {
        stem: math.log((support[stem] + 0.5) / (clean_of[stem] * clean_share + 0.5))
        for stem in full
        if not any(stem[:n] in full for n in range(1, len(stem)))
    }


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 4000, least_uses: int = 12
) -> ToxicityModel:
    """Learn lexicon, exceptions and score curve from ``labels`` (doc_id, toxic 0 or 1).

    Fitted on at most ``most_rows`` toxic and as many clean documents, of the
    labels that ``usable`` admits; the curve weighs them by the share of toxic
    ones among all these labels, so a score means the same for any number of
    labels. A stem needs ``least_uses`` different words
    after it in toxic texts, so copies of one text count once. Phrases of two
    words that begin with a stem but appear in clean texts alone, three at
    least, become exceptions. Without toxic or without clean examples the
    lexicon is empty and every score is 0.
    """
    sample = _training_sample(documents, labels, F.lit(True) if usable is None else usable, most_rows).persist()
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    nothing = ToxicityModel({}, frozenset(), 0.0, -math.inf)
    if len(sizes) < 2:
        return nothing
    pairs = _word_pairs(sample).persist()
    uses = pairs.groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("clean") > 0).alias("clean"))
    stems = F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in _STEM_LENGTHS])
    counts = (
        uses.select(F.explode(F.array_compact(stems)).alias("stem"), "toxic", "clean")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= least_uses)
    )
    share = sizes[1] / sizes[0]
    weights = _choose_stems([tuple(row) for row in counts.filter(F.col("clean") * share <= F.col("toxic") * 0.05).collect()], share)
    if not weights:
        return nothing
    begins = F.exists(F.array(*map(F.lit, weights)), lambda stem: F.startswith(F.col("word"), stem))
    harmless = pairs.filter((F.col("toxic") == 0) & (F.col("clean") >= 3) & ~F.endswith("pair", F.lit(" ")) & begins)
    phrases = frozenset(row["pair"] for row in harmless.select("pair").collect())
    found = ToxicityModel(weights, phrases, 1.0, 0.0)
    features = array_to_vector(F.array(lexicon_weight(found)(F.col("text")))).alias("features")
    weighed = sample.select(F.col("toxic").cast("double").alias("label"), "stands_for", features)
    curve = LogisticRegression(regParam=1e-3, maxIter=50, weightCol="stands_for").fit(weighed)
    pairs.unpersist()
    sample.unpersist()
    return ToxicityModel(weights, phrases, float(curve.coefficients[0]), float(curve.intercept))


def held_out() -> Column:
    """A fixed quarter of all documents, by a checksum of the id, that takes no part in learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: ``doc_id``, whether it is held out of learning, its ``score``, and ``predicted`` (1 from ``threshold`` up).

    Null and empty texts get the score of a text without any term. Repeated
    rows are scored alike; other columns are not read.
    """
    model = learn_toxicity(documents, labels, ~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns unchanged, that score below ``threshold``."""
    return documents.filter(toxicity_score(model)(F.col("text")) < threshold)
