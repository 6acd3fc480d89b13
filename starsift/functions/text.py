"""Two tokenizers for review text.

*Words* feed the frequency reports and keep underscores and short words. *Tokens* feed the
classifier and keep neither. Both are ASCII only, and both split on apostrophes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"\w+"
# A single zero-width match at the start of text that is empty or has a separator before its words.
EMPTY_WORD_PATTERN = r"\A(?=\W++\w|\z)"
TOKEN_PATTERN = r"[a-z0-9]{4,}"


def words(text: Column, empty_word: bool = False) -> Column:
    """Extract runs of ASCII letters, digits and underscores from ``text``, preserving case.

    With ``empty_word``, text that is empty or starts with a separator also yields one ``''``,
    as it would when split on separators.
    """
    pattern = f"{WORD_PATTERN}|{EMPTY_WORD_PATTERN}" if empty_word else WORD_PATTERN
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokens(text: Column) -> Column:
    """Lowercase ``text`` and extract runs of four or more ASCII letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
