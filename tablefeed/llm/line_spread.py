"""Boilerplate lines: those that appear on many different sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved

#: A line on so many different sites is boilerplate.
MIN_SITES = 10
#: Relative error of a line's sketched number of sites (32 registers).
SKETCH_ERROR = 0.2
#: Sketched numbers between these multiples of the threshold are counted exactly.
NEAR = (0.4, 2.0)
#: Texts are compared by their runs of so many words, of which the so many smallest hashes are looked at.
RUN_WORDS = 4
SKETCHED = 64
#: Texts are near copies if all minima of one band agree: nearly sure at 80 % equal runs, rare below 25 %.
BANDS = 8
BAND_MINIMA = 3
#: A line of at least twice so many words is recognised after edits by runs of so many at its start and end.
ANCHOR_WORDS = 4
#: Boilerplate lines whose hashes are sent to every task; more are joined by shuffling.
SENT_LINES = 1_000_000


def line_hash(line: Column) -> Column:
    """Hash of a line without white space at its ends; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line) for every line hash of ``lines (line, site)`` that occurs on ``min_sites`` sites or more.

    Sketches of each line's sites merge before and after the shuffle, so a
    line that a third of all documents hold costs no more than another.  Only
    lines near the threshold have their sites counted exactly.  A null site is
    none.
    """
    sketched = F.approx_count_distinct("site", SKETCH_ERROR)
    spread = saved(lines.groupBy("line").agg(sketched.alias("sites")).where(F.col("sites") >= NEAR[0] * min_sites))
    near = spread.where(F.col("sites") < NEAR[1] * min_sites).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") >= NEAR[1] * min_sites).select("line").union(exact.select("line"))


def without_lines(lines: str) -> Column:
    """The lines of ``text`` whose hashes are not in the array column ``lines``."""
    return F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains(lines, line_hash(x)), F.lit(False)))


def text_bands(sketch: str) -> Column:
    """Hashes of a text's bands of minima; near copies have at least one in common."""
    def minimum(band: Column, k: int) -> Column:
        return F.array_min(F.transform(sketch, lambda run: F.xxhash64(run, band, F.lit(k))))
    return F.transform(F.array(*map(F.lit, range(BANDS))),
                       lambda band: F.xxhash64(band, *[minimum(band, k) for k in range(BAND_MINIMA)]))


def line_anchors(lines: DataFrame) -> DataFrame:
    """(doc_id, line, anchor): the first two and last two runs of words of every longer line of ``lines (doc_id, line, said)``."""
    words = lines.select("doc_id", "line", F.split(F.btrim("said", F.lit(" \t\r")), " ").alias("words"))
    starts = [F.lit(0), F.lit(ANCHOR_WORDS), F.size("words") - ANCHOR_WORDS, F.size("words") - 2 * ANCHOR_WORDS]
    runs = [F.xxhash64(F.lit(k), *[F.get("words", at + j) for j in range(ANCHOR_WORDS)]) for k, at in enumerate(starts)]
    return words.where(F.size("words") >= 2 * ANCHOR_WORDS).select("doc_id", "line", F.explode(F.array(*runs)).alias("anchor"))


def boilerplate_lines(pages: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line) for the spread lines that ``min_sites`` sites or more have in different texts.

    ``pages (site, text, spread, akin)`` holds texts, the hashes of spread lines
    and those of spread lines and edited forms of them.  What a page says
    besides these tells whether it is another text; a page that says nothing
    else is compared as a whole.  Copies and near copies count as one text, so
    the lines of a widely copied document are no boilerplate.

    Each text stands for one site.  One that several sites have is divided
    among them, and no site counts more than once.
    """
    hashes = F.transform(F.split("text", "\n"), line_hash)
    own = F.array_remove(F.split(F.array_join(without_lines("akin"), " "), " "), "")
    words = F.when(F.size("own") > 0, F.col("own")).otherwise(F.array_remove(F.split("text", r"[ \n]"), ""))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - RUN_WORDS, F.lit(0))),
                       lambda at: F.xxhash64(*[F.get("words", at + k) for k in range(RUN_WORDS)]))
    sketch = F.slice(F.sort_array(runs), 1, SKETCHED)
    uses = (pages.where("site IS NOT NULL").select("site", "spread", "text", hashes.alias("lines"), own.alias("own"))
            .select("site", "spread", "lines", words.alias("words"))
            .select("site", F.array_intersect("lines", "spread").alias("held"), sketch.alias("sketch"))
            .select("site", "held", text_bands("sketch").alias("bands")))
    uses = saved(uses.select("site", F.explode("held").alias("line"), F.xxhash64("bands").alias("page"), "bands").distinct())
    bands = uses.select("page", "bands").distinct().select("page", F.explode("bands").alias("band"))
    common = bands.groupBy("band").agg(F.count("*").alias("pages"))
    texts = bands.join(common, "band").groupBy("page").agg(F.max(F.struct("pages", "band"))["band"].alias("text"))
    by_site = uses.select("line", "site", "page").join(texts, "page").select("line", "text", "site").distinct()
    share = 1 / F.count("*").over(Window.partitionBy("line", "text"))
    return (by_site.select("line", "site", share.alias("share")).groupBy("line", "site").agg(F.sum("share").alias("share"))
            .groupBy("line").agg(F.sum(F.least("share", F.lit(1.0))).alias("sites"))
            .where(F.col("sites") > min_sites - 1 + 1e-6).select("line"))


def lines_held(lines: DataFrame, found: DataFrame, name: str, key: str = "line") -> DataFrame:
    """(doc_id, name): which lines of each document have a found ``key``."""
    found = saved(found)
    found = F.broadcast(found) if found.count() <= SENT_LINES else found
    return lines.join(found, key).groupBy("doc_id").agg(F.collect_set("line").alias(name))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source") -> DataFrame:
    """Every row of ``docs`` with the boilerplate lines taken out of ``text``, plus ``n_removed``.

    Lines are compared without white space at their ends; blank lines stay.
    Boilerplate goes whatever share of a document it makes up; a document that
    says nothing else becomes an empty text.  Null and empty texts, rows
    without a ``doc_id``, and the other columns stay as they are; an existing
    ``n_removed`` is replaced.  Rows that share a ``doc_id`` are judged by their
    own texts.
    """
    docs = docs.drop("n_removed")
    lines = docs.select("doc_id", F.col(site_col).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("doc_id", "site", F.col("line").alias("said"), line_hash(F.col("line")).alias("line")).where("line IS NOT NULL")
    found = saved(spread_lines(lines.select("line", "site"), min_sites))
    anchors = line_anchors(lines)
    known = anchors.join(found, "line").select("anchor").distinct()
    spread = lines_held(lines, found, "spread").join(lines_held(anchors, known, "akin", "anchor"), "doc_id", "left")
    akin = F.array_union("spread", F.coalesce("akin", F.array().cast("array<bigint>"))).alias("akin")
    pages = docs.select("doc_id", F.col(site_col).alias("site"), "text").join(spread.select("doc_id", "spread", akin), "doc_id")
    held = lines_held(lines, boilerplate_lines(pages, min_sites), "boilerplate")
    marked = (docs.select("doc_id", F.struct("*").alias("row")).join(held, "doc_id", "left")
              .select("row", "boilerplate", F.col("row.text").alias("text"))
              .select("row", "text", F.when(F.col("boilerplate").isNotNull(), without_lines("boilerplate")).alias("kept")))
    removed = F.size(F.split("text", "\n")) - F.size("kept")
    says_more = F.exists("kept", lambda x: line_hash(x).isNotNull())
    text = F.when(says_more | (removed == 0), F.array_join("kept", "\n")).when(removed > 0, "").otherwise(F.col("text"))
    return marked.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
                         F.when(F.col("kept").isNotNull(), removed).otherwise(0).alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many those were."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return without_boilerplate(docs).select("doc_id", "source", "n_removed", "text")
