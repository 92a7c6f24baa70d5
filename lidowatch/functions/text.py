"""Clean and format manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.coalesce(F.trim(text, F.lit(_WHITESPACE)), F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def fill_empty(text: Column, placeholder: str = "—") -> Column:
    """Replace null or empty strings with a placeholder. "0" is not treated as empty."""
    return F.coalesce(empty_to_null(text), F.lit(placeholder))
