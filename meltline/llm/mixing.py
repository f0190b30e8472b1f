"""Mixing a corpus to target weights when documents belong to domains only with some probability.

A classifier learned from a labelled table gives each document its probability of belonging to each domain. Every
document then gets a rate, how often it is to be used. Rates start at one and follow the gradient of the squared
differences between expected and wanted tokens per domain, projected to zero or more after each step. A step is
scaled by how much the domains overlap, so that a few suffice. It needs only a handful of sums over all documents,
and after it a document's rate still follows from its own probabilities, so the rates of any number of documents
are fitted by small aggregates.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import read_corpus_table, row_key, stored, whole_rows

# Wanted shares of tokens. The first domain is kept whole; the others are measured against it.
TARGETS = {"plain": 0.92, "poor": 0.06, "toxic": 0.02}
# A target is also what a rare domain may keep whole, so a mix for training leaves no room for toxic text.
TRAINING_TARGETS = TARGETS | {"toxic": 0.0}
SAMPLE_ROWS = 12_000  # labelled documents that the classifier learns from, at most
HASHED_WORDS = 1 << 15
STEPS = 20
TOLERANCE = 1e-4  # of all tokens, for each domain
DAMPING = 1e-4  # keeps steps bounded when domains can't be told apart


def word_list(text: str = "text") -> Column:
    """The words of a text, lower-cased; none for a null text. Their number is the document's tokens."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), "")


def label_domains(labels: DataFrame) -> DataFrame:
    """``labelled_id`` and ``domain`` of every labelled document: toxic, poor or plain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "plain")
    return labels.select(F.col("doc_id").alias("labelled_id"), domain.alias("domain")).where(
        "labelled_id IS NOT NULL AND domain IS NOT NULL")


def fit_domains(docs: DataFrame, domains: DataFrame, names: list[str]) -> PipelineModel | None:
    """A classifier of ``_mix_words`` into domains; None without labelled documents.

    It learns from at most ``SAMPLE_ROWS`` labelled documents, drawn by the hash of their id.
    """
    number = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("domain")) - 1
    sample = domains.withColumn("_mix_label", number.cast("double")).where("_mix_label >= 0").orderBy(
        F.xxhash64("labelled_id"), "_mix_label").limit(SAMPLE_ROWS)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select(
        word_list().alias("_mix_words"), "_mix_label"), "domain-sample")
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="_mix_words", outputCol="_mix_counts", numFeatures=HASHED_WORDS),
        Normalizer(inputCol="_mix_counts", outputCol="_mix_features"),
        LogisticRegression(featuresCol="_mix_features", labelCol="_mix_label", family="multinomial", regParam=1e-4,
                           maxIter=40, rawPredictionCol="_mix_raw", probabilityCol="_mix_odds",
                           predictionCol="_mix_best")]).fit(rows)


def with_memberships(docs: DataFrame, model: PipelineModel | None, n_domains: int) -> DataFrame:
    """Add ``_mix_tokens`` and ``_mix_domains``, the document's probability of each domain.

    Domains without labelled documents have probability zero; without any labels all documents are of the first.
    """
    rows = docs.withColumn("_mix_words", word_list()).withColumn("_mix_tokens", F.size("_mix_words").cast("long"))
    if model is None:
        first = [F.lit(1.0 if i == 0 else 0.0) for i in range(n_domains)]
        return rows.withColumn("_mix_domains", F.array(*first)).drop("_mix_words")
    odds = F.array_append(vector_to_array("_mix_odds"), F.lit(0.0))
    padded = F.array(*[F.coalesce(F.get(odds, F.lit(i)), F.lit(0.0)) for i in range(n_domains)])
    # A generated column is computed once per row. A plain one would be merged into later filters, which would
    # run the classifier anew for every place where a rate uses it.
    return model.transform(rows).select(*[F.col(c) for c in docs.columns], "_mix_tokens",
                                        F.inline(F.array(F.struct(padded.alias("_mix_domains")))))


def rate_of(steps: list[list[float]], most: float | None) -> Column:
    """A document's rate after the given steps, each a change per domain, projected to zero or more."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    changes = F.array(*[F.array(*[F.lit(float(c)) for c in step]) for step in steps])

    def moved(rate: Column, step: Column) -> Column:
        change = sum((F.col("_mix_domains")[i] * step[i] for i in range(len(steps[0]))), F.lit(0.0))
        new = F.greatest(F.lit(0.0), rate - change)
        return F.least(F.lit(float(most)), new) if most else new

    return F.aggregate(changes, rate, moved)


def fit_rates(memberships: DataFrame, targets: dict[str, float], most: float | None = None) -> Column:
    """The rate of each row of ``memberships`` such that expected tokens per domain match the targets.

    The wanted total lets the first domain keep its tokens. With ``most`` no rate exceeds that number, and a domain
    that cannot reach its target then keeps all the tokens it has.
    """
    n = len(targets)
    shares = np.array(list(targets.values())) / sum(targets.values())

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens per domain, and the domains' overlap in documents whose rate can still move."""
        free = (F.col("rate") > 0) & (F.lit(True) if most is None else F.col("rate") < most)
        parts = [F.col("_mix_domains")[i] * F.col("_mix_tokens") for i in range(n)]
        row = memberships.withColumn("rate", rate).agg(
            *[F.sum(part * F.col("rate")) for part in parts],
            *[F.sum(F.when(free, part * F.col("_mix_domains")[k])) for part in parts for k in range(n)]).first()
        values = np.array([x or 0.0 for x in row], float)
        return values[:n], values[n:].reshape(n, n)

    now, overlap = sums(F.lit(1.0 if most is None else min(1.0, most * (1 - 1e-9))))
    whole = now[0] / shares[0]
    if not whole:
        return F.lit(1.0)
    wanted = shares if most is None else np.minimum(shares, now / whole * most)
    steps: list[list[float]] = []
    errors = now / whole - wanted
    while np.abs(errors).max() > TOLERANCE and len(steps) < STEPS:
        change = np.linalg.solve(overlap / whole + DAMPING * np.eye(n), errors)
        now, overlap = sums(rate_of([*steps, change.tolist()], most))
        before, errors = errors, now / whole - wanted
        if np.abs(errors).max() > (1 - 1e-3) * np.abs(before).max():
            break  # bounds keep the rest from being reached
        steps.append(change.tolist())
    return rate_of(steps, most)


def mixing_rates(docs: DataFrame, domains: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Per row its tokens, its probability of each domain and its fitted ``rate``.

    ``domains`` labels some documents (``labelled_id``, ``domain``). Null and empty texts have no tokens and take part
    like any other. Repeated rows each count. An empty table gives an empty result.
    """
    targets = targets or TARGETS
    model = fit_domains(docs, domains, list(targets))
    rows = with_memberships(docs.select("doc_id", "text"), model, len(targets))
    members = stored(rows.select("doc_id", "_mix_tokens", "_mix_domains"), "memberships")
    return members.withColumn("rate", fit_rates(members, targets)).select(
        "doc_id", F.col("_mix_tokens").alias("n_tokens"),
        *[F.col("_mix_domains")[i].alias(f"p_{name}") for i, name in enumerate(targets)], "rate")


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that plain, poor and toxic text reach their target shares."""
    return mixing_rates(read_corpus_table(spark, data_dir, "documents"),
                        label_domains(read_corpus_table(spark, data_dir, "labels")))


def without_unwanted(rows: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Leave out documents that more likely than not belong to domains with a target of zero.

    The others count by their odds among the wanted domains alone. So clean text isn't thinned out to make up for the
    small odds that each document has of being unwanted.
    """
    odds = [F.col("_mix_domains")[i] for i in range(len(targets))]
    unwanted = sum((o for o, t in zip(odds, targets.values(), strict=True) if not t), F.lit(0.0))
    wanted = [o / (1 - unwanted) for o, t in zip(odds, targets.values(), strict=True) if t]
    return rows.where(unwanted <= 0.5).withColumn("_mix_domains", F.array(*wanted))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw each document at its rate, at most once: clean text stays, poor text is thinned out, toxic text goes.

    The draw follows from the document's own hash, so a repeated run makes the same choice.
    """
    targets = TRAINING_TARGETS
    model = fit_domains(docs, label_domains(read_corpus_table(spark, data_dir, "labels")), list(targets))
    members = stored(without_unwanted(with_memberships(docs.select("doc_id", "text"), model, len(targets)), targets).select(
        "_mix_tokens", "_mix_domains"), "memberships")
    rate = fit_rates(members, {name: t for name, t in targets.items() if t}, most=1.0)
    draw = F.pmod(row_key(), F.lit(1 << 30)) / float(1 << 30)
    rows = with_memberships(whole_rows(docs), model, len(targets))
    return without_unwanted(rows, targets).where(draw < rate).select("row.*")
