"""Word tokenizing with JVM ``split`` semantics, as one array expression.

A line is lower-cased (Unicode rules) and split at every maximal run of
characters other than ASCII letters, digits and underscore.  Accented letters,
apostrophes and dashes are therefore separators.  As with the JVM's split:

* a line that starts with a separator yields a leading empty token;
* trailing empty tokens are dropped;
* an empty line yields one empty token;
* a line made only of separators yields no token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: anything but ASCII letters, digits and underscore.
WORD_SEPARATORS = "[^A-Za-z0-9_]+"


def word_tokens(line: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Array of lower-cased tokens of ``line``."""
    low = F.lower(line)
    parts = F.split(low, separators, -1)
    n = F.size(parts)
    # Separator runs are maximal, so at most one trailing empty part exists.
    no_tail = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
    only_separators = (F.size(no_tail) == 1) & (F.element_at(no_tail, 1) == F.lit(""))
    return (
        F.when(low == F.lit(""), F.array(F.lit("")))
        .when(only_separators, F.array().cast("array<string>"))
        .otherwise(no_tail)
    )
