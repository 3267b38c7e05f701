"""Document quality rules: hard limits plus a robust multivariate outlier test.

Every document gets a few counts (words, symbols, repeated lines, repeated phrases). Two hard
limits reject documents that are too short or repeat themselves. The rest are compared with
documents of the same language and source: their transformed counts form a vector, the centre
and spread of each group come from the minimum covariance determinant (the tightest three
quarters of the group), and a document too far from the centre in Mahalanobis distance goes.

Small groups lean on the estimate for all documents, the more so the smaller they are, and that one
on a wide spread, so a document's verdict doesn't depend on whether its group reaches some size.

Only DataFrame functions run here. A group may hold any share of the rows: it is only ever aggregated,
and its estimates (one row per group) are joined back, by group and salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import materialize, read_table

#: Words a document needs, and the percentage of words in repeated phrases it may have.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group that the covariance estimate rests on, and the number of refinement steps.
CORE_SHARE = 0.75
STEPS = 4
#: An estimate counts as this many documents where it makes up for a small group.
LEAN = 60
#: Spread per coordinate that the estimate for all documents leans on in turn.
WIDE_SPREAD = [2.0, 0.5, 0.3, 0.4]
#: Tasks that a group's rows can spread over when they meet its estimates.
SALTS = 32
#: Squared distance beyond which a document is an outlier: the 1 - 1e-7 quantile of the
#: chi-squared distribution with four degrees of freedom.
CUTOFF = 38.2
#: Median of the same distribution, used to scale distances of the core to the whole group.
CHI2_MEDIAN = 3.357

#: A character other than ASCII white space.
NOT_SPACE = r"[^ \t\n\x0B\f\r]"

VECTOR = ["v0", "v1", "v2", "v3"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
#: Least standard deviation per coordinate, so that a group without any symbols or repeats
#: doesn't reject the first document that has one.
LEAST_SPREAD = [0.25, 0.15, 0.1, 0.1]


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of :func:`quality_rules`; they replace input columns of the same name.

    A word is a run of characters other than ASCII white space. NULL and empty texts have none.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    # The row travels as one column, so that its names meet no others.
    out = (docs.select(F.struct(*[c for c in docs.columns if c not in COUNTS]).alias("doc"), source.alias("source"))
           .withColumn("_words", F.array_remove(F.split("source", r"[ \t\n\x0B\f\r]+"), ""))
           .withColumn("_lines", F.filter(F.split("source", "\n"), lambda line: F.regexp_like(line, F.lit(NOT_SPACE))))
           .withColumn("n_words", F.size("_words").cast("long")))
    # A three-word window is a hash and its place; after sorting, equal windows are neighbours.
    windows = F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1),
                                      F.get("_words", i + 2)).alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.sort_array(windows))
    repeated = F.filter("_sorted", lambda w, k: (F.get("_sorted", k - 1)["h"] == w["h"])
                        | (F.get("_sorted", k + 1)["h"] == w["h"]))
    out = out.withColumn("_places", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    # Each repeated window covers three words, less what the next one covers again.
    covered = F.aggregate(
        F.transform("_places", lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get("_places", k + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return (out
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count("source", F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines",
                        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("base_failed",
                        (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
            .select("doc.*", *COUNTS))


def _vector() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log1p(F.col("n_words").cast("double")),
            F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_repeat_words") / words)]


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def _mixed(rows: DataFrame, weight: str, *keys: str) -> DataFrame:
    """One mean and covariance for all rows, each of which stands for ``weight`` documents."""
    total = F.sum(weight)
    means = {f"m{i}": F.sum(F.col(weight) * F.col(f"m{i}")) / total for i in range(len(VECTOR))}
    products = {f"c{i}{j}": F.sum(F.col(weight) * (F.col(f"c{i}{j}") + F.col(f"m{i}") * F.col(f"m{j}"))) / total
                for i, j in _pairs()}
    found = rows.groupBy(*keys).agg(total.alias("n"), *[c.alias(name) for name, c in (means | products).items()])
    return found.withColumns({f"c{i}{j}": F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") for i, j in _pairs()})


def _leaning(groups: DataFrame) -> DataFrame:
    """Estimates of all ``groups`` (``group``, ``n``, means, covariances), small ones near that of everyone."""
    columns = [*[f"m{i}" for i in range(len(VECTOR))], *[f"c{i}{j}" for i, j in _pairs()]]
    wide = {f"c{i}{j}": F.lit(WIDE_SPREAD[i] ** 2 if i == j else 0.0) for i, j in _pairs()}
    lean = F.lit(LEAN).cast("double").alias("n")
    everyone = _mixed(groups, "n")
    # One row with a few numbers, whatever the number of documents and groups.
    everyone = _mixed(everyone.unionByName(everyone.withColumns({"n": lean, **wide})), "n").first()
    shared = [F.lit(everyone[c]).cast("double").alias(c) for c in columns]
    return _mixed(groups.select("group", "n", *columns).unionByName(groups.select("group", lean, *shared)), "n", "group")


def _factors(estimates: DataFrame) -> DataFrame:
    """Means and the Cholesky factors of the covariances."""
    out = estimates
    for i, j in _pairs():
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2) if i == j
                             else rest / F.col(f"l{j}{j}"))
    return out.select("group", *[f"m{i}" for i in range(len(VECTOR))], *[f"l{i}{j}" for i, j in _pairs()])


def _join(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with what belongs to their group, however many rows it has."""
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(salted, ["group", "salt"], "left")


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance from the centre of the row's group."""
    out, total = _join(rows, estimates), F.lit(0.0)
    for i, v in enumerate(VECTOR):
        rest = F.col(v) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return out.withColumn("d2", total).select(*rows.columns, "d2")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre, spread and distance scale of every group by the minimum covariance determinant.

    Starts from the rows near the coordinate medians, then repeats: estimate from the core,
    measure every row, take the nearest ``CORE_SHARE`` as the new core.
    """
    medians = rows.groupBy("group").agg(F.count(F.lit(1)).cast("double").alias("n"), *[
        F.percentile_approx(v, [0.25, 0.5, 0.75], 2000).alias(f"q{i}") for i, v in enumerate(VECTOR)])
    start = medians.select("group", "n", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(VECTOR))], *[
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2)) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i, j in _pairs()])
    estimates = materialize(_factors(_leaning(materialize(start, "quality-start"))), "quality-core")
    for _ in range(STEPS):
        measured = _distance(rows, estimates)
        limits = materialize(measured.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE, 2000).alias("limit")),
                             "quality-limits")
        core = _join(measured, limits).where("d2 <= limit").groupBy("group").agg(
            F.count(F.lit(1)).cast("double").alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(VECTOR)],
            *[F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i, j in _pairs()])
        estimates = materialize(_factors(_leaning(materialize(core, "quality-moments"))), "quality-core")
    scale = _distance(rows, estimates).groupBy("group").agg(
        F.greatest(F.percentile_approx("d2", 0.5, 2000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return materialize(estimates.join(scale, "group"), "quality-estimates")


def judge(counted: DataFrame) -> DataFrame:
    """Add ``distance`` (squared, NULL for rows of a group where all fail the hard limits) and ``kept``.

    ``counted`` comes from :func:`with_counts` and is read several times, so pass a table.
    """
    columns = [c for c in counted.columns if c not in ("distance", "kept")]
    group = F.xxhash64(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))
    rows = counted.select(F.struct(*columns).alias("doc"), "base_failed", group.alias("group"),
                          (F.monotonically_increasing_id() % SALTS).cast("int").alias("salt"),
                          *[value.alias(v) for v, value in zip(VECTOR, _vector(), strict=True)])
    estimates = robust_estimates(rows.where("NOT base_failed").select("group", "salt", *VECTOR))
    scale = estimates.select("group", "scale")
    judged = _join(_distance(rows, estimates.drop("scale")), scale)
    return (judged.withColumn("distance", F.col("d2") / F.col("scale"))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("distance") > CUTOFF, F.lit(False)))
            .select("doc.*", "distance", "kept"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with their counts, ``distance`` and ``kept``.

    Needs ``text``, ``lang`` and ``source``. NULL or empty texts have no words and are rejected;
    NULL languages or sources count as empty ones; repeated rows are judged alike and all stay;
    an empty table gives an empty result.
    """
    return judge(materialize(with_counts(docs), "quality-counts"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document in the ``documents`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    counted = materialize(with_counts(docs).drop("text"), "quality-counts")
    return judge(counted).drop("lang", "source")
