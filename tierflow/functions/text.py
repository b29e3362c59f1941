"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the silver clean: ASCII letters, digits, underscore, white
# space, hyphen, full stop, comma and round brackets. Java's \w and \s are ASCII
# only, so every non-ASCII letter and the no-break space are deleted.
KEEP_CLASS = r"[^\w\s\-.,()]"

# The same deletion for text whose white-space runs are already one blank: the
# blank is the only white space left, so it stands in for \s. Java matches this
# class several times faster than KEEP_CLASS, and the result is the same.
KEEP_CLASS_COLLAPSED = r"[^\w .,()-]"

# A run of white space: blank, tab, line feed, carriage return, form feed and
# vertical tab (Java's \s).
WHITESPACE_RUN = r"\s+"

# The white-space runs whose replacement by one blank changes the text: runs of
# two or more, and a single white-space character other than the blank. A lone
# blank is left alone, so the result equals replacing every WHITESPACE_RUN, at
# about half the cost.
WHITESPACE_TO_BLANK = r"\s{2,}|[^\S ]"


def clean_text(c: Column) -> Column:
    """Silver text clean.

    White-space runs become one blank, then every character outside
    ``KEEP_CLASS`` is deleted, then edge blanks go. The order matters: runs are
    collapsed before the deletion, so ``'a & b'`` gives ``'a  b'``. Null stays
    null, and a value left empty is ``''``.
    """
    collapsed = F.regexp_replace(c, WHITESPACE_TO_BLANK, " ")
    kept = F.regexp_replace(collapsed, KEEP_CLASS_COLLAPSED, "")
    # only blanks are left as white space, so trimming blanks removes the edges
    return F.trim(kept)


def collapse_blanks(c: Column) -> Column:
    """White-space runs to one blank, then trim; letters and case are kept."""
    return F.trim(F.regexp_replace(c, WHITESPACE_TO_BLANK, " "))


def fold_name(c: Column) -> Column:
    """Name comparison key: case folded, no-break spaces as blanks, runs collapsed, trimmed."""
    return collapse_blanks(F.lower(F.regexp_replace(c, "\u00a0", " ")))


def _nfkc_fold(names):
    import unicodedata

    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).casefold().split()),
        na_action="ignore",
    )


def name_key(c: Column) -> Column:
    """Person-matching name key: Unicode NFKC, full case folding, white-space runs to one blank, trimmed.

    Accents, apostrophes and hyphens are kept. Spark SQL has no NFKC or full
    case folding, so this runs as an Arrow-batched pandas UDF.
    """
    from pyspark.sql.functions import pandas_udf

    fold = pandas_udf(_nfkc_fold, "string")
    return fold(c)
