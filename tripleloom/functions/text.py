"""Text helpers shared by the rule-based extraction jobs.

Character classes follow Unicode: a *letter* is ``\\p{L}``, an
*alphanumeric* is a letter or ``\\p{N}``, and white space includes the
no-break space.  NFKC folding has no function of its own in Spark, so the ICU
library that Spark brings along does it, and only on values that are not plain
ASCII (ASCII text is already in NFKC form).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F

LETTER = r"\p{L}"
ALNUM = r"[\p{L}\p{N}]"
#: What each of these classes holds of ASCII.
IN_ASCII = {LETTER: string.ascii_letters, ALNUM: string.ascii_letters + string.digits}
ASCII_ONLY = r"^[\x00-\x7F]*$"


def nfkc(c: Column) -> Column:
    """NFKC form of ``c``, without a round trip to Python."""
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(True))
    return F.when(F.coalesce(c.rlike(ASCII_ONLY), F.lit(True)), c).otherwise(composed)


def fold(c: Column) -> Column:
    """NFKC-normalised and lower-cased, the comparison form of names and terms."""
    return F.lower(nfkc(c))


def py_regex_quote(s: str) -> str:
    """Literal-match form of ``s`` for Java regular expressions."""
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"
