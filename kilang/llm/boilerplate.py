"""Line de-duplication within a site: drop lines that a large share of the site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilang.llm.common import words
from kilang.sources.tables import stored

MAX_RATIO = 0.07
MIN_PAGES = 2
RUN = 5
SKETCH = 32
SAME_PERCENT = 75
PAGE = 720720  # the weight of one page; up to 16 copies share it without a rest


def _line_keys(text: Column) -> Column:
    """A 64-bit key per line, ignoring white space around it; null for lines without a word."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.when(F.trim(F.translate(line, "\t\r\f\v", "    ")) != "", F.xxhash64(F.trim(line))),
    )


def _sketch(own: str) -> Column:
    """The smallest hashes of the runs of five words: near copies have most of them in common."""
    runs = F.transform(own, lambda _, at: F.xxhash64(F.slice(own, at + 1, F.lit(RUN))))
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH)


def _weighted(pages: DataFrame) -> DataFrame:
    """``pages`` with ``_weight``: a group of near copies on one host weighs about as much as one page.

    A page has as many near copies as there are pages on which at least ``SAME_PERCENT`` of its
    sketch is found. Needs _host, _page and _sketch.
    """
    runs = pages.select("_host", "_page", F.size("_sketch").alias("_size"), F.explode("_sketch").alias("_run"))
    shared = runs.groupBy("_host", "_run").agg(F.count(F.lit(1)).alias("_on")).filter("_on > 1")
    alike = runs.join(stored(shared, "shared-runs"), ["_host", "_run"]).groupBy("_host", "_page").agg(
        F.sort_array(F.collect_list("_on"), asc=False).alias("_on"), F.first("_size").alias("_size")
    )
    needed = F.ceil(F.col("_size") * SAME_PERCENT / 100).cast("int")
    copies = alike.select("_host", "_page", F.get("_on", needed - 1).alias("_copies"))
    weight = F.floor(PAGE / F.coalesce("_copies", F.lit(1)))
    return pages.join(copies, ["_host", "_page"], "left").withColumn("_weight", weight)


def frequent_lines(
    pages: DataFrame, host: str = "source", text: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Per host, the keys of lines found on more than ``max_ratio`` of its pages.

    Equal pages count once, and so does a group of near copies, so copies of one page don't turn
    its lines into boilerplate. A line must also stand on ``min_pages`` pages. One row per host; its
    list holds at most (mean distinct lines a page) / ``max_ratio`` keys, whatever the host's size.
    """
    keyed = pages.filter(F.col(host).isNotNull()).select(
        F.col(host).alias("_host"), F.xxhash64(text).alias("_page"),
        F.array_compact(F.array_distinct(_line_keys(F.col(text)))).alias("_keys"),
        words(F.lower(text)).alias("_words"),
    ).withColumn("_sketch", _sketch("_words"))
    keyed = keyed.groupBy("_host", "_page").agg(F.first("_keys").alias("_keys"), F.first("_sketch").alias("_sketch"))
    keyed = stored(_weighted(stored(keyed, "page-sketches")).select("_host", "_keys", "_weight"), "line-keys")
    totals = keyed.groupBy("_host").agg(F.sum("_weight").alias("_pages"))
    lines = keyed.select("_host", "_weight", F.explode("_keys").alias("_key")).groupBy("_host", "_key").agg(
        F.sum("_weight").alias("_found")
    )
    common = lines.filter(F.col("_found") >= min_pages * PAGE).join(totals, "_host").filter(
        F.col("_found") > max_ratio * F.col("_pages")
    )
    return common.groupBy("_host").agg(F.collect_list("_key").alias("_boilerplate"))


def drop_frequent_lines(
    pages: DataFrame, host: str = "source", text: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Every row stays. The remaining lines keep their order and wording. Null texts stay null, and
    rows without a host have no site to compare with, so their text is unchanged.
    """
    common = stored(frequent_lines(pages, host, text, max_ratio, min_pages), "frequent-lines")
    out = pages.join(common, pages[host] == common["_host"], "left")
    listed = F.coalesce(F.col("_boilerplate"), F.array().cast("array<bigint>"))
    zipped = F.arrays_zip(
        F.split(F.coalesce(F.col(text), F.lit("")), "\n").alias("line"), _line_keys(F.col(text)).alias("key")
    )
    out = out.withColumns({"_zipped": zipped, "_listed": listed})
    left = F.filter("_zipped", lambda x: ~F.coalesce(F.array_contains(F.col("_listed"), x["key"]), F.lit(False)))
    out = out.withColumns({"_left": left, "n_lines": F.size("_zipped")})
    out = out.withColumns({
        "n_dropped": F.col("n_lines") - F.size("_left"),
        text: F.when(F.size("_left") == F.col("n_lines"), F.col(text)).otherwise(F.array_join("_left.line", "\n")),
    })
    others = [name for name in pages.columns if name not in ("n_lines", "n_dropped")]
    return out.select(*others, "n_lines", "n_dropped")
