"""Toxicity scores from gradient-boosted trees over dense features of a text.

The features are rates, so that long and short texts compare: how densely insults and threats
stand, how many of them address the reader, capitals, punctuation and disguised words. No list
holds the insults of every language, so words that stand almost only in texts labelled toxic
are learned from the labels and counted too. The trees learn from labelled texts; isotonic regression on texts that they have not seen turns
their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from replylake.session import stored

# Words that insult, in English, German, French and Spanish.
INSULTS = frozenset("""
    bastard brainless clown clueless coward creep cretin degenerate disgrace disgusting dumb dumbass fool freak
    garbage gross halfwit hypocrite idiot idiotic idiots ignorant imbecile incompetent jerk liar loser losers lowlife
    maggot moron moronic morons nasty nobody parasite pathetic pig pigs psycho rat repulsive ridiculous scum scumbag
    shameful sick stupid subhuman swine trash ugly useless vermin vile weasel wimp worm worthless
    abschaum arschloch bescheuert dreck drecksack dumm dummkopf ekelhaft erbärmlich feigling idioten lügner miststück
    müll nichtsnutz penner schwachkopf schwein trottel versager widerlich wertlos
    abruti abrutis ordure bouffon connard connasse crétin débile dégoûtant imbécile lâche menteur minable moche nul
    pathétique pourriture racaille raclure salaud stupide
    asqueroso basura cobarde despreciable escoria estúpido estúpida gusano idiota idiotas imbécil inútil mentiroso
    patético payaso perdedor ridículo tonto
""".split())
# Words that threaten or wish harm.
THREATS = frozenset("""
    beat burn choke destroy die hang hurt kill murder punch rot shoot slap smash stab strangle suffer
    sterben stirb töten umbringen verrecke crève crever mourir tuer frapper matar morir muere muérete golpear
""".split())
READER = frozenset("""
    you your yours yourself u ur youre you're du dich dir dein deine deiner ihr euch euer eure
    tu toi te ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros vuestro
""".split())
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"})
NEAR = 5
FEATURES = ("insults", "threats", "at_reader", "hidden", "readers", "capitals", "shouted", "exclaimed", "punctuated", "disguised",
            "learned")
# Labelled texts to learn from; more of them no longer change the trees.
SAMPLE = 50_000
# A word is learned from so many different toxic texts at least, if its log-likelihood ratio against a
# word that is spread evenly reaches the evidence. The strongest are kept.
SUPPORT = 5
EVIDENCE = 10.0
LEARNED = 20_000
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>*_-…«»„“”¿¡"


def _rates(text: str, insults: frozenset[str], threats: frozenset[str], learned: frozenset[str]) -> tuple[float, ...]:
    words = WORD.findall(text)
    if not words:
        return (0.0,) * len(FEATURES)
    found: list[int] = []
    readers: list[int] = []
    n_insults = n_threats = n_learned = hidden = disguised = shouted = 0
    for i, whole in enumerate(words):
        word = whole.strip(EDGES).lower()
        if word in READER:
            readers.append(i)
        n_learned += word in learned
        if word.isalpha():
            shouted += len(word) > 2 and whole.isupper()
        elif any(map(str.isalpha, word)):
            plain = "".join(filter(str.isalpha, word.translate(DISGUISES)))
            if plain in insults and word not in insults:
                hidden += 1
                word = plain
            disguised += word[0].isalpha() and word[-1].isalpha()
        if word in insults:
            n_insults += 1
            found.append(i)
        elif word in threats:
            n_threats += 1
            found.append(i)
    near, at = 0, 0
    for i in found:  # the first mention of the reader that isn't too far before the word
        while at < len(readers) and readers[at] < i - NEAR:
            at += 1
        near += at < len(readers) and readers[at] <= i + NEAR
    n, size = len(words) / 100, len(text) / 100
    marks = sum(map(text.count, ".,;:!?"))
    return (n_insults / n, n_threats / n, near / n, hidden / n, len(readers) / n, sum(map(str.isupper, text)) / size,
            shouted / n, text.count("!") / size, marks / size, disguised / n, n_learned / n)


def text_features(docs: DataFrame, carry: list[str], insults: frozenset[str] = INSULTS,
                  threats: frozenset[str] = THREATS, learned: frozenset[str] = frozenset()) -> DataFrame:
    """The columns in ``carry`` as ``row`` and a double column for each of ``FEATURES``, from whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = [_rates(text.as_py() or "", insults, threats, learned) for text in batch["text"]]
            columns = [pa.array([x[i] for x in rates], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", *FEATURES])

    rows = docs.select(F.struct(*carry).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, " + ", ".join(f"{x} double" for x in FEATURES))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word occurs, and in how many toxic ones."""
    for batch in batches:
        texts, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            words = {x.strip(EDGES).lower() for x in set(WORD.findall(text.as_py()))}
            texts.update(words)
            if label:
                toxic.update(words)
        yield pa.RecordBatch.from_arrays([pa.array(texts.keys(), pa.string()), pa.array(texts.values(), pa.int64()),
                                          pa.array([toxic[x] for x in texts], pa.int64())], names=["word", "texts", "toxic"])


def learned_words(labelled: DataFrame) -> frozenset[str]:
    """Words that stand far more often in toxic texts than in others, from rows with ``text`` and ``toxic``
    (0 or 1). Copies of a text count once."""
    labelled = stored(labelled.where("text IS NOT NULL").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    share = labelled.agg(F.avg("toxic")).first()[0]
    if share in (None, 0, 1):
        return frozenset()
    counts = labelled.mapInArrow(_word_counts, "word string, texts long, toxic long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    own, others = F.col("toxic"), F.col("texts") - F.col("toxic")
    other_part = F.when(others > 0, others * F.log(others / F.col("texts") / (1 - share))).otherwise(0.0)
    evidence = own * F.log(own / F.col("texts") / share) + other_part
    telling = counts.where((own >= SUPPORT) & (own > share * F.col("texts")) & (own > others) & (F.col("word") != ""))
    telling = telling.select("word", evidence.alias("evidence")).where(F.col("evidence") >= EVIDENCE)
    return frozenset(x["word"] for x in telling.orderBy(F.desc("evidence"), "word").limit(LEARNED).collect())


class ToxicityModel:
    """Trees and their calibration; scores 0 to 1."""

    def __init__(self, trees, calibration, share: float) -> None:
        self._trees, self._calibration, self._share = trees, calibration, share

    def score(self, rated: DataFrame) -> DataFrame:
        """The rows with ``score`` instead of their features."""
        rest = [x for x in rated.columns if x not in FEATURES]
        if self._trees is None:
            return rated.select(*rest, F.lit(self._share).alias("score"))
        scored = self._calibration.transform(_margin(self._trees, rated))
        return scored.select(*rest, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def _assembled(rated: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rated)


def _margin(trees, rated: DataFrame) -> DataFrame:
    return trees.transform(_assembled(rated)).withColumn("margin", vector_to_array("rawPrediction")[1])


def fit(labelled: DataFrame, sample: int = SAMPLE, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from rows with the features, ``toxic`` (0 or 1) and ``order``, a hash that chooses ``sample`` of
    them if there are more and parts them: two thirds grow the trees, the rest calibrate them. Without
    both labels on both sides every text gets the share of toxic ones."""
    chosen = stored(labelled.orderBy("order").limit(sample).repartition(4, "order"), "labelled")
    calibrating = F.pmod(F.xxhash64("order"), F.lit(3)) == 0
    seen = chosen.groupBy(calibrating.alias("side")).agg(F.avg("toxic").alias("share"), F.count(F.lit(1)).alias("n")).collect()
    if len(seen) < 2 or any(x["share"] in (0, 1) for x in seen):
        n = sum(x["n"] for x in seen)
        return ToxicityModel(None, None, sum(x["share"] * x["n"] for x in seen) / n if n else 0.0)
    boosted = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0, minInstancesPerNode=3)
    grown = boosted.fit(_assembled(chosen.where(~calibrating)))
    steps = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score")
    return ToxicityModel(grown, steps.fit(_margin(grown, chosen.where(calibrating))), 0.0)


def toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7, sample: int = SAMPLE) -> DataFrame:
    """Score every text for toxicity, learning from those labels whose document isn't ``held_out``.

    Takes ``doc_id`` and ``text`` of the documents, and ``doc_id`` and ``toxic`` (0 or 1) of the
    labels; other columns are ignored. Returns one row per document: ``doc_id``, ``held_out``,
    ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on). ``held_out`` is a condition on
    ``doc_id``. Null and empty texts are scored as texts without words. Rows with a null id are scored
    but teach nothing, as do null labels; a repeated id counts once for each of its texts
    and labels.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    taught = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = taught.where(~held_out).orderBy(F.xxhash64("doc_id")).limit(sample)
    learned = learned_words(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rated = text_features(docs, ["doc_id"], learned=learned).select("row.doc_id", *FEATURES)
    rated = stored(rated.withColumn("held_out", held_out), "features")
    taught = rated.where(~F.col("held_out")).join(taught, "doc_id").select(
        *FEATURES, "toxic", F.xxhash64("doc_id").alias("order"))
    scored = fit(taught, sample).score(rated)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
