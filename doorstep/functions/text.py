"""Parse and normalise the register's free-text fields: codes, street names and house numbers."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    when,
)

from doorstep.batches import batch_udf

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
CODE_LENGTH = 6

_WHITE_SPACE_PATTERN = re.compile(f"[{WHITE_SPACE}]+")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def pad_code(code: Column) -> Column:
    """Left-pad a municipality code with zeros. Longer codes are never truncated."""
    return lpad(code, greatest(length(code), lit(CODE_LENGTH)), "0")


def extract_province_code(code: Column) -> Column:
    """Return the first three digits of a six-digit code, or null for any other code."""
    return when(code.rlike(r"\A[0-9]{6}\z"), code.substr(1, 3))


def parse_house_number(number: Column | str = "civico") -> Column:
    """Parse a house number of one to nine digits; return null for values like '7/A' or 'SNC'."""
    digits = regexp_extract(number, r"(?U)\A\s*+([0-9]{1,9})\s*+\z", 1)
    return digits.try_cast("bigint")


@batch_udf("string")
def street_key(names: pa.Array) -> pa.Array:
    """Normalise a street name's case, whitespace and Unicode form; return null if it is blank.

    Spark has no Unicode normalisation, so this runs in Python, once per distinct name in a batch.
    """
    encoded = names.dictionary_encode()
    nfc_names = (
        unicodedata.normalize("NFC", name) for name in encoded.dictionary.to_pylist()
    )
    keys = [
        _WHITE_SPACE_PATTERN.sub(" ", name.upper()).strip(" ") or None
        for name in nfc_names
    ]
    return pa.array(keys, pa.string()).take(encoded.indices)
