"""Document rates that bring a corpus to target domain weights, for documents that belong to domains in part.

A naive Bayes classifier over hashed words, fitted on a labelled table, gives each document a probability for every
domain.  Non-negative rates are then fitted by projected gradient descent so that the expected tokens of each domain
match its target.  All of it is DataFrame operations.  A step needs one number per domain from the whole corpus, and a
document's rate follows from its own probabilities and those numbers, so nothing is joined or shuffled by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.storage import stored
from ironwatch.sources.tables import read

#: Token shares to reach, by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: Labelled documents that the classifier is fitted on, and the numbers that words are hashed to.
SAMPLE_ROWS, BUCKETS = 5000, 4096
#: Words that a long text counts as, so that its membership stays soft.
EVIDENCE_WORDS = 5
STEPS, TOLERANCE = 60, 1e-3


def _buckets(text: Column) -> Column:
    """Every word of a text as a number below BUCKETS."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _log_likelihoods(rows: Column, field: str) -> Column:
    total = F.aggregate(rows, F.lit(0).cast("long"), lambda n, row: n + row[field])
    return F.transform(rows, lambda row: F.log((row[field] + 0.5) / (total + 0.5 * BUCKETS)))


def _looked_up(numbers: Column, table: Column) -> Column:
    """Sum of the table's values at the given places."""
    return F.aggregate(numbers, F.lit(0.0), lambda s, n: s + F.get(table, n))


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str], rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row with ``_weights``, for each domain the log-likelihoods of all buckets, and ``_priors``.

    ``labelled`` has ``doc_id`` and ``domain``.  At most ``rows`` of its ids are used, in the order of a hash."""
    drawn = labelled.where(F.col("domain").isin(domains)).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "domain")
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    counts = texts.select("domain", F.explode(_buckets(F.col("text"))).alias("bucket")) \
        .groupBy("bucket").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)])
    every = drawn.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")) \
        .join(counts, "bucket", "left")
    table = every.groupBy().agg(F.array_sort(F.collect_list(F.struct("bucket", *[
        F.coalesce(f"n{k}", F.lit(0)).alias(f"n{k}") for k in range(len(domains))]))).alias("rows"))
    weights = [_log_likelihoods(F.col("rows"), f"n{k}") for k in range(len(domains))]
    shares = drawn.groupBy().agg(*[F.log((F.count(F.when(F.col("domain") == d, 1)) + 1) / (F.count("*") + len(domains)))
                                   .alias(f"p{k}") for k, d in enumerate(domains)])
    return table.select(F.array(*weights).alias("_weights")).crossJoin(
        shares.select(F.array(*[f"p{k}" for k in range(len(domains))]).alias("_priors")))


def with_memberships(documents: DataFrame, model: DataFrame, domains: int) -> DataFrame:
    """``documents`` with ``_tokens`` (words of the text) and ``_member``, in place of columns of these names: its probabilities of the domains, which
    come to 1.  A text without words has the domains' shares in the labelled table."""
    documents = documents.drop("_tokens", "_member", "_rate")
    found = documents.crossJoin(F.broadcast(stored(model))).withColumn("_buckets", _buckets(F.col("text"))) \
        .withColumn("_tokens", F.size("_buckets").cast("double"))
    part = F.least(F.col("_tokens"), F.lit(EVIDENCE_WORDS)) / F.greatest(F.col("_tokens"), F.lit(1))
    for k in range(domains):
        likelihood = _looked_up(F.col("_buckets"), F.col("_weights")[k])
        found = found.withColumn(f"_score{k}", F.col("_priors")[k] + part * likelihood)
    scores = [F.col(f"_score{k}") for k in range(domains)]
    highest = F.greatest(*scores) if domains > 1 else scores[0]
    parts = F.array(*[F.exp(s - highest) for s in scores])
    member = F.transform(parts, lambda p: p / F.aggregate(parts, F.lit(0.0), lambda s, q: s + q))
    return found.select(*[documents[f"`{c}`"] for c in documents.columns], "_tokens", member.alias("_member"))


def _rate(member: Column, steps: list[list[float]], least: float) -> Column:
    """Where the given steps lead a document that starts at rate 1."""
    if not steps:
        return F.lit(1.0)
    table = F.array(*[F.array(*[F.lit(float(g)) for g in step]) for step in steps])
    return F.aggregate(table, F.lit(1.0), lambda rate, step: F.greatest(F.lit(float(least)), rate - F.aggregate(
        F.zip_with(member, step, lambda p, g: p * g), F.lit(0.0), lambda s, x: s + x)))


def fit_rates(memberships: DataFrame, weights: list[float], least: float = 0.0) -> Column:
    """Rates of at least ``least`` by which the expected tokens of the domains reach ``weights``, as a column over
    ``_member``.

    Without a least rate the corpus keeps its number of tokens; with one it grows as far as the weights then ask for.
    The squared errors are scaled by the domains' tokens and the steps by the documents', for which a step of 1 is
    the longest safe one.  Domains without any tokens are left out."""
    table = stored(memberships.select("_tokens", "_member"))
    expected = lambda rate: [F.coalesce(F.sum(rate * F.col("_tokens") * F.col("_member")[k]), F.lit(0.0))
                             for k in range(len(weights))]
    tokens = list(table.agg(*expected(F.lit(1.0))).first())
    used = [n > 1e-6 * max(sum(tokens), 1) and w > 0 for n, w in zip(tokens, weights)]
    share = sum(w for w, u in zip(weights, used) if u)
    total = sum(n for n, u in zip(tokens, used) if u)
    if least > 0:
        total = max([least * n * share / w for n, w, u in zip(tokens, weights, used) if u], default=0.0)
    targets = [total * w / share if u else 0.0 for w, u in zip(weights, used)]
    steps: list[list[float]] = []
    now = tokens
    while any(used) and len(steps) < STEPS:
        errors = [(s - t) / n if u else 0.0 for s, t, n, u in zip(now, targets, tokens, used)]
        if max(abs(e) for e in errors) < TOLERANCE:
            break
        steps.append(errors)
        now = list(table.agg(*expected(_rate(F.col("_member"), steps, least))).first())
    return _rate(F.col("_member"), steps, least)


def mixing_rates(documents: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                 least: float = 0.0) -> DataFrame:
    """``documents`` with ``_tokens``, ``_member`` and ``_rate``, the number of times a document should occur.

    Null and empty texts have no tokens and no part in the fit, but a rate like others.  An empty labelled table
    makes all documents alike, so they share one rate."""
    weights = weights or LANGUAGE_WEIGHTS
    model = fit_domains(documents, labelled, list(weights))
    members = with_memberships(documents, model, len(weights))
    return members.withColumn("_rate", fit_rates(members, list(weights.values()), least))


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of each document that was labelled as good: trusted examples of the language domains."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return documents.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that bring all ``documents`` to the language weights, with the probabilities behind them."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_domains(documents, labelled_languages(documents, read(spark, tables_dir, "labels")),
                        list(LANGUAGE_WEIGHTS))
    members = stored(with_memberships(documents, model, len(LANGUAGE_WEIGHTS)).select("doc_id", "_tokens", "_member"))
    rates = members.withColumn("_rate", fit_rates(members, list(LANGUAGE_WEIGHTS.values())))
    return rates.select("doc_id", F.col("_tokens").cast("long").alias("tokens"),
                        *[F.col("_member")[k].alias(f"p_{name}") for k, name in enumerate(LANGUAGE_WEIGHTS)],
                        F.col("_rate").alias("rate"))


def remixed(documents: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None,
            least: float = 1.0) -> DataFrame:
    """``documents`` at their rates: whole copies, and one more for a share of documents chosen by a hash.  With the
    default ``least`` every document stays, and rare domains are repeated."""
    whole = F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("whole")
    needed = documents.select("doc_id", "text", whole)
    rates = mixing_rates(needed, labelled_languages(documents, labels), weights, least)
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(17)), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col("_rate") + F.lit(1e-9)) + (chance < F.col("_rate") % 1 - 2e-9).cast("int")
    repeats = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int"))).otherwise(F.array().cast("array<int>")))
    return rates.select("whole", repeats.alias("copy")).select("whole.*")
