"""Column expressions for cleaning text cells, headers and match keys.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that a CSV reader conventionally reads as a missing value (the pandas
# default list), compared after stripping edge white space.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

REPLACEMENT_CHAR = "\ufffd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (plain ``trim`` only drops spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def remove_replacement_chars(c: Column | str) -> Column:
    """Delete every U+FFFD left by a lossy decode."""
    return F.replace(_col(c), F.lit(REPLACEMENT_CHAR), F.lit(""))


def clean_text(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Remove U+FFFD, strip Unicode white space, then null missing-value tokens.

    Idempotent: a cleaned value is never a token and has no edge white space.
    """
    s = strip_unicode(remove_replacement_chars(c))
    return F.when(s.isin(list(tokens)), F.lit(None).cast("string")).otherwise(s)


def strip_text(c: Column | str) -> Column:
    """Remove U+FFFD and strip edge white space, keeping empty text as it is."""
    return strip_unicode(remove_replacement_chars(c))


def clean_array(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Apply :func:`clean_text` to every element of an array of strings."""
    return F.transform(_col(c), lambda x: clean_text(x, tokens))


def header_name(c: Column | str) -> Column:
    """Header normalisation: strip edge white space and lower-case.

    Accents, inner spaces and punctuation are kept.
    """
    return F.lower(strip_unicode(c))


def snake(c: Column | str) -> Column:
    """Replace every space with an underscore."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))


def upper_key(c: Column | str) -> Column:
    """Match key: full Unicode upper case, accents kept, nothing trimmed."""
    return F.upper(_col(c))


def full_name_key(first: Column | str, last: Column | str) -> Column:
    """``FIRST LAST`` key, null unless both names are present."""
    first, last = _col(first), _col(last)
    return F.when(first.isNotNull() & last.isNotNull(),
                  F.upper(F.concat(first, F.lit(" "), last)))


def dedupe_names(names: Column) -> Column:
    """Suffix repeated names of an array with ``_2``, ``_3`` ... in position order.

    The first occurrence keeps its name, and suffixed names that the header
    already holds are skipped, so all names of the result differ. Works on the
    array in place, so a header needs no shuffle to be made unique.
    """
    def add(done: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(names) + 2), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(numbered, lambda n: ~F.exists(done, lambda x: x.eqNullSafe(n)) & ~F.exists(names, lambda x: x.eqNullSafe(n)))
        taken = F.exists(done, lambda x: x.eqNullSafe(name)) & name.isNotNull()
        return F.concat(done, F.array(F.when(taken, F.element_at(free, 1)).otherwise(name)))

    return F.aggregate(names, F.array().cast("array<string>"), add)
