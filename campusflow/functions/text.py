"""Text column builders shared by the file lane and the reports.

All builders return JVM-side expressions, so they stay inside whole-stage
code generation (title case uses a higher-order function, which is still
evaluated in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a raw extract field may hold instead of a value; such a field
# (compared on its whole text) is read as null.
NULL_TOKENS = [
    "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan",
]

# Label written where a contract type or cancellation reason is missing.
NOT_INFORMED = "Nao informado"

# The characters Python's str.strip removes: Unicode white space (tabs,
# line breaks, no-break and ideographic spaces) plus the ASCII separators
# U+001C..U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A character without case (digit, punctuation, tab...) other than the
# plain space, after which a new word starts for title casing.
_UNCASED_NOT_SPACE = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ])"
# Marker put after such characters while ``initcap`` runs; it is removed
# again exactly, even where the text itself holds the marker character.
_WORD_MARK = "\u0001 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """Null when the whole text is empty or one of ``NULL_TOKENS``."""
    c = _col(c)
    return F.when((c == "") | c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case a cased letter at the start or after a caseless character,
    lower-case every other cased letter ('pós-graduação d'água' becomes
    'Pós-Graduação D'Água', 'EAD' becomes 'Ead')."""
    # initcap starts words only after spaces: a space-preceded marker after
    # every other caseless character makes it start words there too. All of
    # it is generated code (no higher-order function or UDF).
    marked = F.regexp_replace(_col(c), _UNCASED_NOT_SPACE, "$1" + _WORD_MARK)
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def capitalize_first(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case ('ATIVO' -> 'Ativo')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def clean_label(c: Column | str) -> Column:
    """Strip surrounding white space, keep case (grouping key for labels)."""
    return strip(c)
