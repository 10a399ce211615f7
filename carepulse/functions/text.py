"""Text normalisation: Unicode trimming and letter-run title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space (the White_Space property): ASCII space and controls, NEL,
#: no-break space, Ogham space, the U+2000 block, line/paragraph separators,
#: narrow no-break, medium mathematical and ideographic spaces.
_SPACE = r"[\t\n\x0B\f\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGE_SPACE = f"^{_SPACE}+|{_SPACE}+$"
_RUNS = r"(\p{L}+|\P{L}+)"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(c: Column) -> Column:
    """Title-case by letter runs: first letter of each maximal run of letters upper, the rest lower.

    Unlike plain ``initcap`` this capitalises after any non-letter (O'Velan,
    Mara-Lin, P000000396). A space is put after every non-letter so that
    ``initcap`` starts a word there, and each such space is removed again; all
    steps are code-generated string functions.
    """
    spaced = F.regexp_replace(F.lower(c), r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def title_case_by_runs(c: Column) -> Column:
    """The same result computed run by run (slower; kept as an independent check)."""
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def clean_text(c: Column) -> Column:
    """Trim, then title-case."""
    return title_case(strip_unicode(c))
