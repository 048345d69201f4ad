"""Removing boilerplate lines by how often they appear on the pages of their own site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.small_side import attach_by_key
from trialframe.session import shared_dir


#: HTML elements that start a new line.
_BLOCKS = ("p|div|h[1-6]|li|ul|ol|nav|br|tr|table|article|section|header|footer|title|head|body|html|blockquote|pre|"
           "form|aside|main")
_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&copy;", "©"), ("&middot;", "·"),
             ("&amp;", "&"))


def visible_lines(html: Column) -> Column:
    """Text of an HTML page with one line per block element; null stays null."""
    t = html
    for space in "\r\n\t":  # several times as fast as translate(), which maps each character
        t = F.replace(t, F.lit(space), F.lit(" "))
    # First what leaves no break (comments, scripts, inline tags), then the block tags that are left.
    t = F.regexp_replace(t, r"(?i)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>|(?!/?(?:" + _BLOCKS + r")\b)[^>]*>)", "")
    t = F.regexp_replace(t, r" *<[^>]*>[ <]*(?:(?<=<)[^>]*>[ <]*)*", "\n")
    for entity, char in _ENTITIES:
        t = F.replace(t, F.lit(entity), F.lit(char))
    return F.trim(t, F.lit(" \n"))


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without port; null if there is none."""
    h = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return F.when(h != "", h)


def _line_key(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    t = F.trim(line, F.lit(" \t\r"))
    return F.when(t != "", F.xxhash64(t))


def drop_site_boilerplate(docs: DataFrame, host: Column, text: str = "text", key: str = "doc_id",
                          max_ratio: float = 0.1, counts: bool = True) -> DataFrame:
    """Drop the lines that stand on more than ``max_ratio`` of the pages of their host, on two that differ at least.

    A line counts once per page, compared without outer white space. A page does not vanish
    because it has copies: without another page that has the line, too, it stays.
    The lines that pass for one host are few: at most its mean lines per page / ``max_ratio``.

    Output: the input columns with the remaining lines in ``text`` and, if ``counts``,
    ``n_lines`` and ``n_dropped`` (they replace input columns of those names). Every row stays:
    null texts stay null, a text of boilerplate alone becomes empty, blank lines are kept, and
    rows without a host are left as they are. Each repeat of a row counts as a page. Input columns
    must not be named ``_host_key``, ``_common``, ``_slot`` or ``_kept``.
    """
    rows = docs.withColumn("_host_key", F.when(host.isNotNull(), F.xxhash64(host)))
    lines = F.split(F.col(text), "\n", -1)
    page = (rows.filter(F.col("_host_key").isNotNull())
            .select("_host_key", F.xxhash64(text).alias("_page"), F.array_distinct(F.transform(lines, _line_key)).alias("_lines")))
    # One entry per distinct line and a null entry that counts the page itself.
    entries = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(F.array_compact("_lines"), F.array().cast("array<long>")))
    shared_dir(docs.sparkSession)
    seen = (page.select("_host_key", "_page", F.explode(entries).alias("_line"))
            .groupBy("_host_key", "_line").agg(F.count(F.lit(1)).alias("_n"), (F.min("_page") != F.max("_page")).alias("_differ"))
            .filter(F.col("_differ") | F.col("_line").isNull())).checkpoint()
    total = seen.filter(F.col("_line").isNull()).select("_host_key", F.col("_n").alias("_pages"))
    common = (seen.filter(F.col("_line").isNotNull()).join(total, "_host_key")
              .filter(F.col("_n") > float(max_ratio) * F.col("_pages"))
              .groupBy("_host_key").agg(F.collect_list("_line").alias("_common")))
    joined = attach_by_key(rows, common, "_host_key", "_common", F.struct(key, text))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_common", _line_key(x)), F.lit(False)))
    out = joined.withColumn("_kept", F.when(F.col("_common").isNull(), lines).otherwise(kept))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    extra = {"n_lines": n_lines, "n_dropped": n_lines - F.coalesce(F.size("_kept"), F.lit(0))} if counts else {}
    columns = [F.array_join("_kept", "\n").alias(text) if c == text else F.col(c) for c in docs.columns if c not in extra]
    return out.select(*columns, *[v.alias(k) for k, v in extra.items()])
