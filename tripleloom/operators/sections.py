"""Sections and pages of readable report texts.

A report's text is split into lines at LF and form feed, each form feed also
starting a new page.  A line beginning with ``#`` is a heading and opens a
section.  The text is cut before every heading line with one regular
expression, and page numbers come from counting form feeds in the pieces
before.  No shuffle is needed when texts are partitioned by report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripleloom.sources.documents import NON_BLANK

# Cut points: just before a '#' that begins a line (after LF or form feed).
HEADING_CUT = r"(?<=[\n\f])(?=#)"
# Page range 'a' or 'a-b' with decimal page numbers; white space around it is ignored.
PAGE_RANGE = r"^\s*([0-9]+)\s*(?:-\s*([0-9]+)\s*)?$"

# Terms whose document frequencies are broadcast: how many at most, and how long each may be.
FREQUENT_TERMS = 10_000
FREQUENT_TERM_LENGTH = 100


def _ff_count(c: Column) -> Column:
    return F.octet_length(c) - F.octet_length(F.replace(c, F.lit("\f"), F.lit("")))


def segment_sections(texts: DataFrame) -> DataFrame:
    """Split every text (``report_id, text``) at heading lines into numbered sections.

    Returns ``report_id, chunk_pos, chunk_id, heading, page_range, text``.
    Lines before the first heading form a section with heading ``''`` only
    when one of them is non-blank.  ``page_range`` spans the pages of the
    section's lines, heading included; ``text`` joins its other lines with LF.

    The text is cut before every heading line with one regular expression,
    and the pieces become rows.  Pages and section numbers are running sums
    over a report's pieces, so the work grows with the text alone, however
    many headings it has.  These windows need no shuffle when the texts are
    already partitioned by report.
    """
    t = texts.select("report_id", F.posexplode(F.split("text", HEADING_CUT, -1)).alias("_i", "_p"))
    w = Window.partitionBy("report_id").orderBy("_i")
    before = F.coalesce(F.sum(_ff_count(F.col("_p"))).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Every piece but the last ends with the separator before the next heading.
    p = F.col("_p")
    body = F.when(F.lead("_i").over(w).isNull(), p).otherwise(F.substring(p, 1, F.char_length(p) - 1))
    t = t.select("report_id", "_i", body.alias("body"), (before + 1).cast("int").alias("page_first"))
    body = F.col("body")
    t = t.select("report_id", "_i", "page_first", "body", body.startswith("#").alias("is_heading"),
                 F.substring_index(F.substring_index(body, "\n", 1), "\f", 1).alias("head_line"))
    head_line, is_head = F.col("head_line"), F.col("is_heading")
    heading = F.regexp_replace(F.regexp_replace(head_line, "^#+", ""), r"(?U)^\s+|\s+$", "")
    after = F.substring(body, F.char_length(head_line) + 2, 1 << 30)
    has_rest = F.octet_length(body) > F.octet_length(head_line)
    sec_text = F.when(is_head, F.when(has_rest, after).otherwise(F.lit(""))).otherwise(body)
    t = t.select("report_id", "_i", F.when(is_head, heading).otherwise(F.lit("")).alias("heading"), "is_heading",
                 "page_first", (F.col("page_first") + _ff_count(body)).alias("page_last"),
                 F.replace(sec_text, F.lit("\f"), F.lit("\n")).alias("text"))
    t = t.filter(F.col("is_heading") | F.col("text").rlike(NON_BLANK))
    t = t.withColumn("chunk_pos", (F.row_number().over(Window.partitionBy("report_id").orderBy("_i")) - 1).cast("int"))
    return t.select(
        "report_id", "chunk_pos",
        F.format_string("chunk-%03d", F.col("chunk_pos") + 1).alias("chunk_id"),
        "heading",
        F.format_string("%d-%d", F.col("page_first"), F.col("page_last")).alias("page_range"),
        "text",
    )


def section_lines(sections: DataFrame) -> DataFrame:
    """``report_id, chunk_pos, line_pos, line``: each section's text split on LF."""
    return sections.select("report_id", "chunk_pos",
                           F.posexplode(F.split("text", "\n", -1)).alias("line_pos", "line")).withColumn(
        "line_pos", F.col("line_pos").cast("int"))


def select_chunk_pages(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Give each chunk (``report_id, chunk_pos, page_range``) the text of its pages.

    ``texts`` holds ``report_id, text``; pages are the text split on form
    feed, numbered from 1.  ``a-b`` or ``a`` selects pages a to b; any other
    range selects every page.  Pages outside the document are skipped.

    A report is split once, before its chunks join it; each chunk then copies
    only the pages it selects.
    """
    c = chunks.select("report_id", "chunk_pos", "page_range")
    pages = texts.select("report_id", F.split("text", "\f", -1).alias("_pages"))
    j = c.join(pages, "report_id", "left")
    last = F.size("_pages")
    first_digits, last_digits = (F.regexp_extract("page_range", PAGE_RANGE, group) for group in (1, 2))

    def page(digits: Column) -> Column:
        """The page number, at most one past the document's last page, however many digits it has."""
        return F.coalesce(F.least(digits.try_cast("decimal(38,0)"), last + 1), last + 1).cast("int")

    lo = F.greatest(page(first_digits), F.lit(1))
    hi = F.least(page(F.when(last_digits == "", first_digits).otherwise(last_digits)), last)
    chosen = F.when(F.col("page_range").rlike(PAGE_RANGE), F.slice("_pages", lo, F.greatest(hi - lo + 1, F.lit(0))))
    j = j.withColumn("_sel", F.when(F.col("_pages").isNotNull(), chosen.otherwise(F.col("_pages"))))
    return j.select("report_id", "chunk_pos", "page_range",
                    F.coalesce(F.size("_sel"), F.lit(0)).cast("int").alias("n_pages"),
                    F.array_join("_sel", "\n").alias("text"))


def describe_chunks(sections: DataFrame, n_terms: int = 5) -> DataFrame:
    """Describe each section by its heading and its top TF-IDF terms over the corpus.

    Terms are runs of two or more letters in the lower-cased text.  ``weight
    = tf * ln(N / df)`` with N the number of sections.  Document frequencies
    come from one aggregation (map-side combined, so a term found everywhere
    costs one row per task).  The counts of the ``FREQUENT_TERMS`` most frequent
    terms are broadcast, so that no task gets all sections of a common term; the
    other terms join by shuffle.  The per-section top-k is a ranked window that
    Spark limits before its shuffle.
    """
    # N is a one-row aggregate joined on a constant key, so building the plan runs no job.
    n_sections = sections.agg(F.count(F.lit(1)).cast("double").alias("_n")).withColumn("_one", F.lit(1))
    toks = sections.select("report_id", "chunk_pos",
                           F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), 0)).alias("term"))
    tf = toks.groupBy("report_id", "chunk_pos", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = (tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn("_one", F.lit(1))
          .join(F.broadcast(n_sections), "_one"))
    common = (df.filter(F.length("term") <= FREQUENT_TERM_LENGTH).orderBy(F.col("df").desc(), "term").limit(FREQUENT_TERMS)
              .select("term", F.col("df").alias("_common"), F.col("_n").alias("_n_common")))
    # Digits occur in no term, so the rows of common terms find nothing in the shuffled join and spread over its tasks.
    spread = F.xxhash64("report_id", "chunk_pos").cast("string")
    counted = (tf.join(F.broadcast(common), "term", "left")
               .withColumn("_key", F.when(F.col("_common").isNull(), F.col("term")).otherwise(spread))
               .join(df.select(F.col("term").alias("_key"), "df", "_n"), "_key", "left")
               .withColumns({"df": F.coalesce("_common", "df"), "_n": F.coalesce("_n_common", "_n")}))
    w = counted.withColumn("weight", F.col("tf") * F.log(F.col("_n") / F.col("df")))
    rank = Window.partitionBy("report_id", "chunk_pos").orderBy(F.col("weight").desc(), F.col("term").asc())
    top = w.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= n_terms)
    terms = top.groupBy("report_id", "chunk_pos").agg(
        F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
    terms = terms.select("report_id", "chunk_pos", F.transform("_t", lambda x: x["term"]).alias("terms"))
    j = sections.select("report_id", "chunk_pos", "heading").join(terms, ["report_id", "chunk_pos"], "left")
    t = F.coalesce("terms", F.array().cast("array<string>"))
    desc = F.when(F.size(t) > 0, F.concat("heading", F.lit(": "), F.array_join(t, ", "))).otherwise(F.col("heading"))
    return j.select("report_id", "chunk_pos", desc.alias("description"), t.alias("terms"))
