"""Report documents: routing stored report rows and reading report files.

A report row names its document by ``document_uri`` and may carry the stored
text (text objects, inline documents) or the raw bytes (PDFs and local files).
Routing decides, per row and in a fixed order, what a downstream extractor is
given:

1. ``remote``  -- a ``gs://`` URI (case-sensitive prefix); passed by reference,
   ``application/pdf`` when the lower-cased URI ends in ``.pdf``, else ``text/plain``.
2. ``pdf``     -- stored bytes under a ``.pdf`` name (any case); opaque bytes.
3. ``text``    -- other stored bytes, decoded as UTF-8 with invalid sequences
   dropped and CRLF / lone CR turned into LF (a BOM is kept).
4. ``inline``  -- no usable file but stored text with a non-blank character.
5. ``unreadable`` -- nothing to read.

Everything runs as JVM expressions, the decoding of bytes that are not valid
UTF-8 included.
"""

from __future__ import annotations

import re
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# A character that is not white space (Unicode-aware).
NON_BLANK = r"(?U)\S"


def has_text(c: Column) -> Column:
    """True when ``c`` holds at least one non-white-space character."""
    return F.coalesce(c.rlike(NON_BLANK), F.lit(False))


def unify_line_ends(c: Column) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(c, "\r\n?", "\n")


def _drop_invalid(raw: Column) -> Column:
    """``raw`` without its invalid UTF-8 sequences.

    Spark puts U+FFFD in their place.  Those that the text already has are kept: they are written
    as U+0001 and ``b`` meanwhile, and U+0001 itself as U+0001 and ``a``.
    """
    kept = F.replace(F.replace(raw, F.lit("\x01"), F.lit("\x01a")), F.lit("\ufffd"), F.lit("\x01b"))
    valid = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(valid, F.lit("\x01b"), F.lit("\ufffd")), F.lit("\x01a"), F.lit("\x01"))


def _decode_bytes(df: DataFrame, bytes_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` (lossy UTF-8 text of ``bytes_col``) and ``had_invalid``."""
    raw = F.col(bytes_col).cast("string")
    return df.withColumn("had_invalid", ~F.is_valid_utf8(raw)).withColumn(
        out_col, unify_line_ends(F.when(F.col("had_invalid"), _drop_invalid(raw)).otherwise(raw)))


def route_documents(reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify every report row as remote, pdf, text, inline or unreadable.

    Returns ``report_id, kind, mime_type, text, n_bytes`` and the ``keep``
    columns of ``reports``; ``text`` is what the
    rule-based extractor reads (stored text for remote and inline documents,
    decoded bytes for local text files, null for PDFs and unreadable rows).
    """
    uri = F.col("document_uri")
    luri = F.lower(uri)
    is_remote = F.coalesce(uri.startswith("gs://"), F.lit(False))
    has_bytes = F.col("content").isNotNull()
    is_pdf_name = F.coalesce(luri.endswith(".pdf"), F.lit(False))
    kind = (F.when(is_remote, "remote")
            .when(has_bytes & is_pdf_name, "pdf")
            .when(has_bytes, "text")
            .when(has_text(F.col("text")), "inline")
            .otherwise("unreadable"))
    kept = [F.col(c).alias(f"_keep_{c}") for c in keep]
    base = reports.select("report_id", "document_uri", "text", "content", kind.alias("kind"),
                          F.length("content").cast("bigint").alias("n_bytes"), *kept)
    # Only local text files need their bytes decoded.
    only_files = base.withColumnRenamed("text", "_stored").withColumn(
        "_bytes", F.when(F.col("kind") == "text", F.col("content")))
    routed = _decode_bytes(only_files, "_bytes", "_decoded")
    routed = routed.withColumn("text", F.when(F.col("kind") == "text", F.col("_decoded")).otherwise(F.col("_stored")))
    mime = (F.when(F.col("kind") == "remote",
                   F.when(F.lower(F.col("document_uri")).endswith(".pdf"), "application/pdf")
                   .otherwise("text/plain"))
            .when(F.col("kind") == "pdf", "application/pdf")
            .when(F.col("kind") == "text", "text/plain"))
    text = F.when(F.col("kind").isin("remote", "text", "inline"), F.col("text"))
    return routed.select("report_id", "kind", mime.alias("mime_type"), text.alias("text"), "n_bytes",
                         *(F.col(f"_keep_{c}").alias(c) for c in keep))


def readable_texts(reports: DataFrame) -> DataFrame:
    """``report_id, text`` for every routed report that has text to read."""
    return route_documents(reports).filter(F.col("text").isNotNull()).select("report_id", "text")


def document_uri_or_synthetic(uri: Column, report_id: Column) -> Column:
    """The stored URI, or ``doc:<report_id>`` when it is null or blank."""
    return F.when(has_text(uri), uri).otherwise(F.concat(F.lit("doc:"), report_id.cast("string")))


def inline_documents(reports: DataFrame) -> DataFrame:
    """Reports without a usable URI but with stored text, as inline documents.

    The synthetic URI ``doc:<report_id>`` stands in for the missing one; the
    text is kept exactly, blank text included.
    """
    uri = F.col("document_uri")
    keep = ~has_text(uri) & F.col("text").isNotNull()
    return reports.filter(keep).select(
        "report_id",
        F.concat(F.lit("doc:"), F.col("report_id").cast("string")).alias("document_uri"),
        "text",
        F.char_length("text").cast("bigint").alias("n_chars"),
    )


def _empty_files(files: DataFrame, glob: str | None) -> DataFrame:
    """The ``path`` of each file without any bytes: Spark's readers list such files, but give no row for them."""
    spark = files.sparkSession
    # All names come in one call, since one call for each file takes far longer than reading it.
    listed = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    # Rows name a file without the empty host that the list has.
    paths = [re.sub("^([^:/]+):///", r"\1:/", unquote(p)) for p in listed.split("\n") if p]
    paths = [(p,) for p in paths if fnmatchcase(p.rsplit("/", 1)[-1], glob or "*")]
    return spark.createDataFrame(paths, "path string").join(files.select("path"), "path", "left_anti")


def read_text_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read every file below ``path`` whole as one UTF-8 document.

    Returns ``path, text, n_chars, had_invalid``.  Invalid byte sequences are
    dropped, line ends unified to LF, and a leading BOM kept; an empty file
    gives an empty string.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    out = _decode_bytes(files, "content", "text").select(
        "path", "text", F.char_length("text").cast("bigint").alias("n_chars"), "had_invalid")
    return out.union(_empty_files(files, glob).select("path", F.lit(""), F.lit(0).cast("bigint"), F.lit(False)))


# Case-insensitive ``.pdf`` suffix as a file-name glob; 255044462D is the hex of ``%PDF-``.
PDF_GLOB = "*.[pP][dD][fF]"


def read_pdf_files(spark: SparkSession, path: str) -> DataFrame:
    """Read PDF files below ``path`` as opaque bytes tagged ``application/pdf``.

    Only names ending in ``.pdf`` in any letter case are listed, so other
    files are never opened.  Returns ``path, content, mime_type, n_bytes,
    starts_pdf``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", PDF_GLOB).load(path)
             .select("path", "content"))
    return files.select(
        "path", "content", F.lit("application/pdf").alias("mime_type"),
        F.length("content").cast("bigint").alias("n_bytes"),
        F.coalesce(F.hex(F.substring("content", 1, 5)) == F.lit("255044462D"), F.lit(False)).alias("starts_pdf"),
    )
