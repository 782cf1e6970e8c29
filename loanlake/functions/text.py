"""Text folding for free-text fields such as employment titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java regex with the UNICODE_CHARACTER_CLASS flag).
_SPACE_RUN = "(?U)\\s+"
_OUTER_SPACE = "(?U)^\\s+|\\s+\\z"


def normalize_title(c) -> Column:
    """Trim, collapse inner white space to one space and lower-case; blank -> NULL.

    Accents are kept, so ``Técnico`` and ``Tecnico`` stay different titles.
    """
    c = F.col(c) if isinstance(c, str) else c
    folded = F.lower(F.regexp_replace(F.regexp_replace(c, _OUTER_SPACE, ""), _SPACE_RUN, " "))
    return F.when(folded != "", folded)
