"""Quality rules: text statistics per document and robust multivariate outliers per language and source.

Each document becomes a short vector of transformed shares (mean word length, symbols, capitals,
repeated lines, repeated word windows). For every (language, source) group the minimum covariance
determinant estimate, the mean and covariance of the most compact part of the group, is found by
concentration steps, and documents far from it in Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilang.llm.common import words
from kilang.sources.tables import stored

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Smallest standard deviation of each transformed statistic: a group whose documents hardly
# differ in one of them must not reject a document for a trifle.
SPREAD_FLOOR = {
    "x_word_length": 0.06,
    "x_symbols": 0.015,
    "x_capitals": 0.03,
    "x_dup_lines": 0.06,
    "x_repeats": 0.08,
}


def _repeated_words(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending positions ``starts``."""
    following = F.slice(starts, F.lit(2), F.size(starts))
    gaps = F.zip_with(starts, following, lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts the rules use, taken over each whole text.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_capitals``;
    ``n_lines`` (lines with a word) and ``n_dup_lines`` (those equal to an earlier line);
    ``n_repeat_words``: words lying in an 8-word window that the text holds twice or more.
    A null or empty text has zeros everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    joined = F.array_join("_words", "")
    out = out.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "_joined": joined,
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    for step in (1, 2, 4):  # each pass doubles the words one hash stands for
        shifted = F.slice("_hashes", F.lit(step + 1), F.size("_hashes"))
        out = out.withColumn("_hashes", F.zip_with("_hashes", shifted, lambda a, b: F.xxhash64(a, b)))
    whole = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    out = out.withColumn("_windows", F.slice("_hashes", F.lit(1), whole))
    out = out.withColumns({
        "word_chars": F.length("_joined").cast("bigint"),
        "n_symbols": (F.length("_joined") - F.length(F.regexp_replace("_joined", SYMBOLS, ""))).cast("bigint"),
        "n_capitals": (F.length("_joined") - F.length(F.regexp_replace("_joined", r"\p{Lu}+", ""))).cast("bigint"),
        # Only texts that repeat a window at all are worth sorting.
        "_sorted": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    })
    size = F.size("_sorted")
    hashes = F.col("_sorted.h")
    nothing = F.array(F.lit(None).cast("bigint"))
    neighbours = F.arrays_zip(
        F.col("_sorted").alias("w"),
        F.concat(nothing, F.slice(hashes, F.lit(1), size - 1)).alias("before"),
        F.concat(F.slice(hashes, F.lit(2), size - 1), nothing).alias("after"),
    )
    repeated = F.filter(
        neighbours, lambda x: x["w"]["h"].eqNullSafe(x["before"]) | x["w"]["h"].eqNullSafe(x["after"])
    )
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["w"]["i"])))
    out = out.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("_starts")), F.lit(0).cast("bigint")))
    return out.drop("_words", "_lines", "_joined", "_hashes", "_windows", "_sorted", "_starts")


def base_failed() -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def statistic_vector() -> dict[str, Column]:
    """Transformed statistics; the constants added below damp the noise of short texts."""
    chars = F.col("word_chars")
    return {
        "x_word_length": F.log((chars + 500) / (F.col("n_words") + 100)),
        "x_symbols": F.col("n_symbols") / (chars + 100),
        "x_capitals": F.col("n_capitals") / (chars + 200),
        "x_dup_lines": F.col("n_dup_lines") / (F.col("n_lines") + 10),
        "x_repeats": F.col("n_repeat_words") / (F.col("n_words") + 100),
    }


def _chi2_cdf(x: float, dof: float) -> float:
    term = total = 1.0
    a, half = dof / 2, x / 2
    n = 0
    while term > 1e-16 * total:
        n += 1
        term *= half / (a + n)
        total += term
    return total * math.exp(a * math.log(half) - half - math.lgamma(a + 1))


def _chi2_quantile(p: float, dof: int) -> float:
    low, high = 1e-9, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, dof) < p else (low, middle)
    return (low + high) / 2


def _factor(names: list[str], covariance: dict[tuple[int, int], Column], fits: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of each row's covariance matrix and its log-determinant."""
    p = len(names)
    out = fits.withColumns({f"c_{i}_{j}": covariance[i, j] for i in range(p) for j in range(i + 1)})
    for j in range(p):
        rest = sum((F.col(f"l_{j}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"c_{j}_{j}") - rest, F.lit(1e-12))))
        below = {}
        for i in range(j + 1, p):
            rest = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            below[f"l_{i}_{j}"] = (F.col(f"c_{i}_{j}") - rest) / F.col(f"l_{j}_{j}")
        if below:
            out = out.withColumns(below)
    logdet = sum((2 * F.log(F.col(f"l_{j}_{j}")) for j in range(p)), F.lit(0.0))
    return out.withColumn("logdet", logdet).select(
        "_group", *[f"m_{i}" for i in range(p)], *[f"l_{i}_{j}" for i in range(p) for j in range(i + 1)], "logdet"
    )


def _with_distance(rows: DataFrame, fits: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the row's own group estimate."""
    out = rows.join(fits, "_group", "left")
    for i, name in enumerate(names):
        done = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - done) / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))), F.lit(0.0))
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def robust_estimates(rows: DataFrame, floors: dict[str, float], support: float = 0.75) -> DataFrame:
    """Minimum-covariance-determinant mean and covariance factor of each ``_group``.

    Starts from medians and median deviations. A concentration step keeps the ``support``
    share of each group that lies nearest to its estimate and takes the mean and covariance
    of that part, which never raises the determinant; steps go on while some group's
    determinant still falls. ``floors`` add a smallest variance per statistic, so groups of
    one document or of equal documents have an estimate too. Groups are spread over partial
    aggregates, so one group may hold most rows.
    """
    names, p = list(floors), len(floors)
    cut = _chi2_quantile(support, p)
    consistency = support / _chi2_cdf(cut, p + 2)
    middle = rows.groupBy("_group").agg(
        *[F.percentile_approx(x, 0.5, 1000).alias(f"m_{i}") for i, x in enumerate(names)]
    )
    middle = stored(middle, "quality-medians")
    spread = rows.join(middle, "_group").groupBy("_group").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(p)],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}")
          for i, x in enumerate(names)],
    )
    start = {
        (i, j): F.pow(1.4826 * F.col(f"s_{i}"), 2) + floors[names[i]] ** 2 if i == j else F.lit(0.0)
        for i in range(p) for j in range(i + 1)
    }
    fits = stored(_factor(names, start, spread).withColumn("best", F.lit(float("inf"))), "quality-fit")
    while True:
        near = _with_distance(rows, fits, names)
        cuts = near.groupBy("_group").agg(F.percentile_approx("distance", support, 1000).alias("cut"))
        part = near.join(stored(cuts, "quality-cut"), "_group").filter(F.col("distance") <= F.col("cut"))
        moments = part.groupBy("_group").agg(
            *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
            *[F.avg(F.col(names[i]) * F.col(names[j])).alias(f"p_{i}_{j}") for i in range(p) for j in range(i + 1)],
        )
        covariance = {
            (i, j): consistency * (F.col(f"p_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}"))
            + (floors[names[i]] ** 2 if i == j else 0.0)
            for i in range(p) for j in range(i + 1)
        }
        last = fits.select("_group", F.least("best", "logdet").alias("best"))
        fits = stored(_factor(names, covariance, moments).join(last, "_group"), "quality-fit")
        if fits.filter(F.col("logdet") < F.col("best") - 0.01).isEmpty():
            return fits.drop("best", "logdet")


def judge(docs: DataFrame, quantile: float = 0.999) -> DataFrame:
    """Statistics of every document with ``base_failed``, ``distance`` and the verdict ``kept``.

    Needs doc_id, text, lang and source; returns those but the text, plus the counts. A null
    language or source is a group of its own. A document fails when the base rules reject it
    or its squared distance passes the chi-square ``quantile``; the estimate of a group is
    fitted to the documents that pass the base rules. Repeated rows are judged alike.
    """
    named = docs.select("doc_id", "lang", "source", "text")
    counts = text_statistics(named).drop("text").withColumn("base_failed", base_failed())
    group = F.to_json(F.struct("lang", "source"))
    rows = stored(counts.withColumns(statistic_vector() | {"_group": group}), "quality-statistics")
    fits = robust_estimates(rows.filter(~F.col("base_failed")), SPREAD_FLOOR)
    limit = _chi2_quantile(quantile, len(SPREAD_FLOOR))
    judged = _with_distance(rows, fits, list(SPREAD_FLOOR))
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= limit)
    return judged.withColumn("kept", kept).drop("_group", *SPREAD_FLOOR)


def keep_good(docs: DataFrame, quantile: float = 0.999) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    good = judge(docs, quantile).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["_kept_id"]), "left_semi")
