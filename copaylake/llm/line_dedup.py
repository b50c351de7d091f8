"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.llm.columns import fingerprint, with_lookup
from copaylake.operators.joins import skew_join
from copaylake.sources.scratch import materialize

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove boilerplate from ``text``, and add ``n_lines`` (before) and ``n_dropped_lines``.

    A line is boilerplate on a host if more than ``max_ratio`` of the host's pages have it, and at
    least ``min_pages`` do, without which a small site would lose all its lines. ``host`` is a column,
    or an expression such as ``url_host("url")``. Lines end at line feeds and are compared without the
    spaces, tabs and carriage returns around them.

    Every row is a page, even a repeated or empty one, and no row is dropped: a page that is all
    boilerplate becomes empty. Blank lines stay. A null text stays null and has no lines, and pages
    with a null host stay as they are.

    Only hashes of lines are counted, and partial aggregation shrinks hot hosts and lines before the
    shuffle. The texts are shuffled at most once, by content, to meet the numbers of their dropped lines.
    """
    site = (F.col(host) if isinstance(host, str) else host).cast("string")
    text = F.col("text").cast("string")
    page_key = fingerprint(F.isnull(site), site, text)
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())

    hashed = docs.select(
        page_key.alias("key"),
        site.alias("host"),
        F.transform(lines, _line_hash).alias("lines"),
    )
    pages = materialize(hashed.filter(F.col("host").isNotNull()), "page-lines")
    numbered = pages.select(
        "key", "host", F.posexplode("lines").alias("number", "line")
    )
    hits = skew_join(
        numbered,
        _find_boilerplate_lines(pages, max_ratio, min_pages),
        ["host", "line"],
        "semi",
    )
    dropped = hits.groupBy("key").agg(F.collect_set("number").alias("numbers"))

    def findings(entry: Column) -> Column:
        return F.struct(
            F.when(entry.isNull(), text)
            .otherwise(_remove_lines(lines, entry["numbers"]))
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(entry["numbers"]), F.lit(0))
            .cast("long")
            .alias("n_dropped_lines"),
        )

    return with_lookup(docs, page_key, dropped, findings)


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(content != "", F.xxhash64(content))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    present = pages.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    frequent = (
        present.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    ratio = F.col("pages") / F.col("host_pages")
    return (
        skew_join(frequent, totals, "host")
        .filter(ratio > max_ratio)
        .select("host", "line")
    )


def _remove_lines(lines: Column, numbers: Column) -> Column:
    """The text of the lines that don't have one of the ``numbers``, in time linear in its length."""

    def rejoin(split: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: split[number]), "\n")

    # Bound to a lambda variable, the text is split once and not once for every line.
    return F.transform(F.array(lines), rejoin)[0]
