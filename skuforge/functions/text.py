"""String expressions: white-space stripping, URL pieces and product ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
LSTRIP_PATTERN = rf"(?U)^{_WS}+"

# A product page path: '/p/' then decimal digits (any script), then '/', '?', '#' or the end.
PRODUCT_ID_PATTERN = r"(?U)/p/(\d+)(?:[/?#]|$)"

# The query string of a URL: after the first '?' and before any '#'.
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and separators included."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def lstrip_ws(col: Column) -> Column:
    """Remove leading white space only."""
    return F.regexp_replace(col, LSTRIP_PATTERN, "")


def product_id(url: Column) -> Column:
    """Digits of the first '/p/<digits>' segment that ends a path part; null when there is none."""
    return F.nullif(F.regexp_extract(url, PRODUCT_ID_PATTERN, 1), F.lit(""))


def query_value(url: Column, name: str) -> Column:
    """First non-blank value of a query parameter, URL-decoded, or null.

    Pairs are split on '&'; a pair without '=' or with an empty raw value is
    skipped, and names are compared after decoding.  A value that cannot be
    decoded is returned as it appears in the URL.
    """
    query = F.regexp_extract(url, QUERY_PATTERN, 1)
    pairs = F.split(query, "&")
    hits = F.filter(
        pairs,
        lambda p: (F.locate("=", p) > 0)
        & (F.coalesce(F.try_url_decode(F.substring_index(p, "=", 1)), F.substring_index(p, "=", 1)) == F.lit(name))
        & (F.length(p) > F.locate("=", p)),
    )
    first = F.get(hits, 0)
    value = F.regexp_extract(first, r"(?s)^[^=]*=(.*)$", 1)
    return F.coalesce(F.try_url_decode(value), value)


def words_of(col: Column) -> Column:
    """The non-empty pieces of a text between white space."""
    return F.filter(F.split(col, rf"(?U){_WS}+"), lambda word: word != "")


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL: between '://' and the next '/', '?', '#' or the end; null when missing or empty."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def plain_decimal(number: Column) -> Column:
    """A double as decimal text with all its digits: no exponent, no trailing zeros, equal texts for equal numbers."""
    text = (number + F.lit(0.0)).cast("string")  # adding 0 turns -0.0 into 0.0
    pattern = r"^-?(\d)\.(\d+)E(-?\d+)$"
    digits = F.concat(F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2))
    power = F.regexp_extract(text, pattern, 3).try_cast("int")
    large = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    spelled = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(F.substring(large, F.lit(1), power + 1), F.lit("."), F.substring(large, power + 2, F.length(large)))
    )
    plain = F.when(power.isNotNull(), F.concat(F.when(text.startswith("-"), "-").otherwise(""), spelled)).otherwise(text)
    return F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", "")
