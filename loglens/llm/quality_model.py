"""Score documents with a linear model that learns from simple, fallible labellers.

Each labeller votes bad or good, or abstains; reviewers who have seen some documents are one of them.
Expectation-maximisation finds how accurate each one is from how they agree, and gives every combination
of votes its probability of being bad.  A logistic model over hashed words then learns these probabilities, so that it also judges
texts on which all labellers abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.texts import WHITE_SPACE, bind, documents, is_small, join_words, split_words, whole_text
from loglens.session import stored

#: Common English insults.
INSULTS = [
    "bastard", "clown", "cretin", "disgusting", "dumb", "filth", "fool", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
]
BAD, GOOD, ABSTAIN = 1, 0, -1


@dataclass(frozen=True)
class Training:
    """``documents`` is the expected size of the sample that the linear model is fitted on."""

    documents: int = 10_000
    features: int = 1 << 18
    regularisation: float = 0.01
    iterations: int = 40


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _with_stems(words: Column) -> Column:
    """The different words and their stems, which end in a hyphen."""
    def stems(length: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > length), lambda w: F.concat(F.left(w, F.lit(length)), F.lit("-")))

    return F.array_distinct(F.concat(words, stems(5), stems(7)))


def _few(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast unless they are many."""
    return F.broadcast(rows) if is_small(rows) else rows


def profiles(docs: DataFrame) -> DataFrame:
    """Adds ``profile``, all that the labellers and the scorer need to know of a text.

    ``hash`` is the same for equal texts, ``letters`` holds the different words in lower case, ``levels`` words that
    stand for the text's shape, and ``votes`` the votes of the labellers that look for insults, symbols, capitals
    and repetition.  This is the only step that reads texts.
    """
    text = whole_text("text")

    def share(part: Column, of: Column) -> Column:
        return part / F.greatest(of, F.lit(1))

    measured = (
        docs.withColumn("_letters", F.array_distinct(split_words(F.lower(text), r"[^\p{L}]+")))
        .withColumn("_words", bind(split_words(text, WHITE_SPACE), lambda w: F.struct(
            F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"))))
        .withColumn("_n", F.col("_words.n"))
        .withColumn("_symbols", share(F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>{}\[\]\\^~=_!]", "")), F.col("_n")))
        .withColumn("_capitals", share(F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", "")), F.length(text)))
        .withColumn("_variety", F.when(F.col("_n") >= 50, F.col("_words.distinct") / F.col("_n")))
    )
    symbols, capitals, variety = F.col("_symbols"), F.col("_capitals"), F.col("_variety")

    def level(name: str, value: Column) -> Column:
        return F.concat(F.lit(name), F.coalesce(F.least(F.floor(value * 5), F.lit(5)), F.lit(-1)).cast("string"))

    cast = F.array(
        _vote(F.arrays_overlap("_letters", F.array(*map(F.lit, INSULTS))), F.size("_letters") > 0),
        _vote(symbols > 0.5, symbols < 0.2),
        _vote(capitals > 0.5, capitals < 0.2),
        _vote(variety < 0.15, variety > 0.3),
    )
    levels = F.array(level("symbols:", symbols), level("capitals:", capitals), level("variety:", variety))
    return measured.select(*docs.columns, F.struct(
        F.xxhash64(text).alias("hash"), F.col("_letters").alias("letters"), levels.alias("levels"), cast.alias("votes")).alias("profile"))


def votes(profiled: DataFrame, telling: DataFrame | None = None) -> DataFrame:
    """Puts in place of ``profile`` an array with one vote of each labeller, ``votes``, and ``words``, what the scorer sees.

    The second labeller looks for words or stems in the column ``word`` of ``telling``, however many these are.

    ``words`` holds the text's words in lower case, their stems, so that an inflected word is known by
    others, and some that stand for the text's shape and the votes.
    """
    letters, others = F.col("profile.letters"), F.col("profile.votes")
    if telling is None:
        told = profiled.withColumn("_told", F.lit(False))
    else:
        words = profiled.select(F.col("profile.hash").alias("_hash"), F.explode(_with_stems(letters)).alias("word"))
        holders = _few(join_words(words, telling, "word").select("_hash").distinct().checkpoint()).withColumn("_told", F.lit(True))
        told = profiled.join(holders, F.col("profile.hash") == F.col("_hash"), "left")
    cast = F.concat(F.slice(others, 1, 1), F.array(_vote(F.col("_told"), F.size(letters) > 0)), F.slice(others, 2, 3))
    flagged = F.transform("votes", lambda v, j: F.concat_ws(":", F.lit("labeller"), j, v))
    kept = [c for c in profiled.columns if c != "profile"]
    return told.withColumn("votes", cast).select(
        *kept, "votes", F.concat(_with_stems(letters), F.col("profile.levels"), flagged).alias("words"),
        (F.size(letters) == 0).alias("wordless"))


def posteriors(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of bad for each combination of votes, from how often each occurs.

    The first vote is the reviewers'.  They are believed, and all they reviewed weighs ten times as much
    as the rest together, so that a few reviews suffice to tell what bad means.  The rest starts from any bad
    vote.  Each round finds how often each labeller votes bad on either kind of document, where it
    votes at all, then judges the combinations by that.
    """
    if not patterns:
        return {}
    cast = np.array(list(patterns))
    weight = np.array(list(patterns.values()), float)
    reviewed, cast = cast[:, 0], cast[:, 1:]
    known = reviewed != ABSTAIN
    if known.any():
        weight[known] *= max(1.0, 10 * weight[~known].sum() / weight[known].sum())
    believed = np.where(reviewed == BAD, 0.99, 0.01)
    bad = np.where(known, believed, np.where((cast == BAD).any(axis=1), 0.99, 0.01))
    for _ in range(rounds if known.any() else 0):  # without reviews, agreement alone can lose what bad means
        kinds = weight * bad, weight * (1 - bad)
        log_odds = np.full(len(cast), np.log((kinds[0].sum() + 1) / (kinds[1].sum() + 1)))
        for one in cast.T:
            voted = one != ABSTAIN
            on_bad, on_good = ((k[one == BAD].sum() + 0.5) / (k[voted].sum() + 1) for k in kinds)
            log_odds[one == BAD] += np.log(on_bad / on_good)
            log_odds[one == GOOD] += np.log((1 - on_bad) / (1 - on_good))
        bad = np.where(known, believed, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return {votes: float(b) for votes, b in zip(patterns, bad)}


def _with_reviews(voted: DataFrame, reviews: DataFrame | None) -> DataFrame:
    """``votes`` led by the reviewers' vote; of several reviews of an id, a bad one counts."""
    none = F.lit(ABSTAIN)
    if reviews is None:
        return voted.withColumn("votes", F.concat(F.array(none), "votes"))
    verdicts = reviews.groupBy("doc_id").agg(F.max(F.col("bad").cast("int")).alias("_review"))
    return voted.join(verdicts, "doc_id", "left").withColumn(
        "votes", F.concat(F.array(F.coalesce("_review", none)), "votes")).drop("_review")


def _sample(docs: DataFrame, size: int, total: int) -> DataFrame:
    """About ``size`` of ``total`` documents, chosen by hashed id."""
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < min(1.0, size / max(total, 1)) * 1_000_003)


def telling_words(profiled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each ``word`` or stem that reviewed documents hold nearly always when they are bad.

    Counts all reviewed documents.
    """
    verdicts = _few(reviews.groupBy("doc_id").agg(F.max(F.col("bad").cast("int")).alias("bad")).checkpoint())
    return (
        profiled.select("doc_id", "profile.letters").join(verdicts, "doc_id")
        .select("bad", F.explode(_with_stems(F.col("letters"))).alias("word"))
        .groupBy("word").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        .where((F.col("bad") >= 8) & (F.col("bad") >= 0.9 * F.col("n")))
        .select("word")
    )


def fit(voted: DataFrame, reviews: DataFrame | None = None, training: Training = Training()) -> tuple[Column, PipelineModel | None]:
    """Learns from documents with ``votes`` and ``words``.

    Gives the map from votes, led by the reviewers', to the probability of bad, and the linear model:
    None if there is nothing to tell apart.

    The votes on all documents are counted; only the counts of their combinations, at most 3 to the
    power of the labellers, reach the driver.  The linear model sees a sample by hashed id.
    """
    counted = _with_reviews(voted.select("doc_id", "votes"), reviews).groupBy("votes").count().collect()
    patterns = {tuple(r.votes): r["count"] for r in counted}
    patterns |= {(ABSTAIN, *cast[1:]): patterns.get((ABSTAIN, *cast[1:]), 0) for cast in patterns}
    bad = posteriors(patterns)
    if not bad:
        return F.lit(None).cast("map<array<int>,double>"), None
    known = F.create_map(*[x for cast, p in bad.items() for x in (F.array(*map(F.lit, cast)), F.lit(p))])
    chosen = _sample(voted, training.documents, sum(patterns.values()))
    # Each document counts once as bad and once as good, weighted by the probability of either.
    either = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("bad").alias("weight")),
                               F.struct(F.lit(0.0).alias("label"), (1 - F.col("bad")).alias("weight")))).alias("as")
    examples = (
        _with_reviews(chosen.select("doc_id", "words", "votes"), reviews)
        .withColumn("bad", F.element_at(known, F.col("votes")))
        .select("words", either).select("words", "as.label", "as.weight").where("weight > 0.001")
    )
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=training.features, binary=True)
    # The sample is small: a few partitions keep each iteration short.
    features = hashing.transform(examples).select("features", "label", "weight").repartition(8).checkpoint()
    if features.select("label").distinct().count() < 2:
        return known, None
    model = LogisticRegression(
        weightCol="weight", regParam=training.regularisation, maxIter=training.iterations,
        standardization=False, probabilityCol="chances", rawPredictionCol="raw", predictionCol="predicted").fit(features)
    return known, PipelineModel([hashing, model])


def score(docs: DataFrame, reviews: DataFrame | None = None, training: Training = Training(), threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with ``bad_score`` (0 to 1) and ``rejected``.

    ``reviews`` has doc_id and a boolean ``bad`` for any part of the documents.

    ``bad_score`` is the linear model's, or the probability that the labellers' votes give if that is
    higher: rare words alone seldom outweigh a long text.  A document is rejected above ``threshold``, and
    if it has no word, as null and empty texts do.  Repeated rows get equal scores; an empty table gives
    no rows.
    """
    return _score(docs, docs.columns, reviews, training, threshold)


def _score(docs: DataFrame, names: list[str], reviews: DataFrame | None, training: Training, threshold: float) -> DataFrame:
    """``score`` with only the columns ``names`` of ``docs``."""
    # Texts are read once: all later steps use their profiles, stored with the columns to return.
    profiled = stored(profiles(docs.select(F.struct(*names).alias("row"), "doc_id", "text")).drop("text"), "profiles")
    telling = telling_words(profiled, reviews).checkpoint() if reviews is not None else None
    voted = votes(profiled, telling)
    known, model = fit(voted, reviews, training)
    by_votes = F.coalesce(F.element_at(known, F.concat(F.array(F.lit(ABSTAIN)), "votes")), F.lit(0.0))
    scored = voted.withColumn("bad_score", by_votes)
    if model is not None:
        scored = model.transform(scored).withColumn("bad_score", F.greatest("bad_score", vector_to_array("chances")[1]))
    rejected = (F.col("bad_score") > threshold) | F.col("wordless")
    # A filter on the verdict stays above the explode, so that the model does not run once more for the filter.
    judged = scored.select(F.explode(F.array(F.struct("row", "bad_score", rejected.alias("rejected")))).alias("judged"))
    return judged.select(*[F.col("judged.row")[c].alias(c) for c in names], "judged.bad_score", "judged.rejected")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table as verdicts: toxic documents and those of low quality are bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document."""
    return _score(documents(spark, folder), ["doc_id"], reviews(spark, folder), Training(), 0.5)
