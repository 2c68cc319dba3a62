"""Quality rules: plain limits, then robust multivariate outliers.

Each document gets a vector of transformed text statistics.  Within each
language and source the minimum covariance determinant estimates centre and
spread from the most concentrated part of the documents, so junk cannot
stretch them; documents whose Mahalanobis distance is large are rejected.  The
fewer documents a group has, the more its estimate leans on its language's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.tables import table
from tickerlens.session import materialize

WHITE = " \t\n\v\f\r"
#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: Concentration steps.
STEPS = 3
#: Weight, in documents, of the language's estimate in that of each group.
PRIOR = 100
#: Largest distance (in standard deviations) of a document that is kept.
LIMIT = 12.0
#: Least standard deviation of each statistic, for groups in which it hardly varies.
FLOOR = 0.05
DIMENSIONS = 4
#: Median of the chi-squared distribution with DIMENSIONS degrees of freedom.
CHI2_MEDIAN = 3.3567


def text_statistics(text: Column) -> list[dict[str, Column]]:
    """Columns to add, step by step, for the counts that the rules use."""
    words = F.col("_words")
    grams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 4, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, 5))),
    )
    ordered = F.col("_ordered")
    repeated = F.filter(
        F.transform(
            ordered,
            lambda g, i: F.when(
                (F.get(ordered, i - 1)["gram"] == g["gram"]) | (F.get(ordered, i + 1)["gram"] == g["gram"]), g["at"]
            ),
        ),
        lambda at: at.isNotNull(),
    )
    return [
        {"_text": F.coalesce(text, F.lit(""))},
        {
            "_words": F.array_remove(F.split(F.btrim("_text", F.lit(WHITE)), r"[\x20\x09-\x0D]+"), ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != ""),
        },
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_grams": grams,
        },
        {
            "_ordered": F.when(
                F.size(F.array_distinct("_grams")) < F.size("_grams"),
                F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))),
            )
        },
        {
            "n_repeat_words": F.coalesce(
                F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda at: F.sequence(at, at + 4))))), F.lit(0)
            ).cast("long")
        },
    ]


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _vector() -> list[Column]:
    """Square roots and logarithms bring the statistics near a bell shape."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(per_word("word_chars") + 1),
        F.sqrt(per_word("n_symbols")),
        F.sqrt(per_word("n_dup_lines")),
        F.sqrt(per_word("n_repeat_words")),
    ]


X = [f"x{i}" for i in range(DIMENSIONS)]


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's centre, by forward substitution
    through the Cholesky factor of its covariance."""
    solved: list[Column] = []
    for i in range(DIMENSIONS):
        rest = F.col(X[i]) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _leaning(found: DataFrame, values: list[str]) -> DataFrame:
    """``found`` with the ``values`` of each group (of ``n`` documents) averaged with those of its language.

    A language is a group of its own, which this leaves as it is.  Covariances
    (``c``) need more documents than centres, so their own weight is squared;
    otherwise a few outliers would widen a small group until they fit.
    """
    found = materialize(found, "group-values")
    whole = found.where(F.col("grouped") == F.col("language")).select("language", *(F.col(v).alias(f"whole_{v}") for v in values))
    own = F.col("n") / (F.col("n") + PRIOR)
    weight = lambda v: own * own if v.startswith("c") else own
    return found.join(F.broadcast(whole), "language").select(
        "grouped", *((weight(v) * F.col(v) + (1 - weight(v)) * F.col(f"whole_{v}")).alias(v) for v in values)
    )


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i + 1)]
    found = rows.groupBy("grouped", "language").agg(
        F.count("*").alias("n"),
        *(F.mean(x).alias(f"m{i}") for i, x in enumerate(X)),
        *(F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i, j in pairs),
    )
    found = _leaning(found, [*(f"m{i}" for i in range(DIMENSIONS)), *(f"c{i}{j}" for i, j in pairs)])
    for j in range(DIMENSIONS):
        below = lambda i: sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"l{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") + FLOOR**2 - below(j), F.lit(FLOOR**2 / 4))))
        found = found.withColumns(
            {f"l{i}{j}": (F.col(f"c{i}{j}") - below(i)) / F.col(f"l{j}{j}") for i in range(j + 1, DIMENSIONS)}
        )
    return found.select("grouped", *(f"m{i}" for i in range(DIMENSIONS)), *(f"l{i}{j}" for i, j in pairs))


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``distance``, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail.  Documents that pass the plain
    limits are kept unless they lie over ``LIMIT`` standard deviations from
    their group's centre.  NULL languages and sources form groups like others.
    """
    counted = docs.select("doc_id", "lang", "source", "text")
    for step in text_statistics(F.col("text")):
        counted = counted.withColumns(step)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = materialize(
        counted.select("doc_id", "lang", "source", *COUNTS, failed.alias("base_failed"), *(v.alias(x) for v, x in zip(_vector(), X))),
        "text-statistics",
    )
    rows = counted.withColumns({"grouped": F.to_json(F.array("lang", "source")), "language": F.to_json(F.array("lang"))})
    # Each document counts for its group and for its language.
    usable = rows.where("not base_failed").select(F.explode(F.array("grouped", "language")).alias("grouped"), "language", *X)

    # Tables of one row per group are written, so that Spark knows that they are small enough to broadcast.
    middle = usable.groupBy("grouped").agg(*(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(X)))
    away = sum((F.pow((F.col(x) - F.col(f"m{i}")) / FLOOR, 2) for i, x in enumerate(X)), F.lit(0.0))
    measured = usable.join(materialize(middle, "group-medians"), "grouped").withColumn("distance", away)
    for _ in range(STEPS):
        bound = measured.groupBy("grouped").agg(F.percentile_approx("distance", CORE, 1000).alias("bound"))
        core = measured.join(materialize(bound, "group-bounds"), "grouped").where("distance <= bound")
        estimate = materialize(_estimate(core), "group-estimates")
        measured = usable.join(estimate, "grouped").withColumn("distance", _distance())

    # The core understates the spread: scale so that the median distance is that of a normal group.
    spread = F.greatest(F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0))
    scales = measured.groupBy("grouped", "language").agg(F.count("*").alias("n"), F.log(spread).alias("scale"))
    scale = materialize(_leaning(scales, ["scale"]).withColumn("scale", F.exp("scale")), "group-scales")
    judged = rows.join(estimate, "grouped", "left").join(scale, "grouped", "left")
    distance = F.sqrt(_distance() / F.col("scale"))
    return judged.withColumn("distance", distance).select(
        "doc_id", *COUNTS, "distance", "base_failed", (~F.col("base_failed") & (F.col("distance") <= LIMIT)).alias("kept")
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules over all documents."""
    return quality_rules(table(spark, root, "documents"))
