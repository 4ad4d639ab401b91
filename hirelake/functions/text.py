"""Column expressions for cleaning, splitting and hashing text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode whitespace plus the separators U+001C to U+001F, matching Python's str.strip.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITE_SPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]++"
# Regex character class for any Unicode letter or decimal digit.
WORD_CHARACTERS = r"\p{javaLetterOrDigit}"


def as_column(value: Column | str) -> Column:
    """Accept a column or a column name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Strings such as ``NA`` or ``null`` are left unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; a plain ``trim`` removes only spaces."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def tidy_text(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE_PATTERN, " "))


def fold_text(text: Column | str) -> Column:
    """Normalize Unicode form (NFKC), case and whitespace. Blank text becomes null."""

    @F.pandas_udf(StringType())
    def nfkc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFKC")

    return empty_to_null(tidy_text(F.lower(nfkc(text))))


def split_lines(text: Column | str) -> Column:
    """Split on newlines, keeping empty lines."""
    return F.split(text, "\n", -1)


def join_lines(lines: Column | str) -> Column:
    """Join with newlines. A null array stays null."""
    return F.array_join(lines, "\n")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, in order. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(F.lower(text), F.lit("")), F.lit(f"{WORD_CHARACTERS}++"), 0
    )


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 bytes."""
    return F.sha2(text, 256)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 64-bit hash of the columns that, unlike ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])
