"""Extract and parse advertised pay ranges from description text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[0-9]{1,3}(?:[, \u00a0][0-9]{3}){1,2}|[0-9]{1,9}"
_PAY_RANGE_PATTERN = rf"(?=[0-9])(?<![0-9])({_NUMBER_PATTERN}) ?[-–] ?({_NUMBER_PATTERN}) (?:EUR|€) per (month|year)"


def contains_currency(text: Column) -> Column:
    """Return whether the text contains the currency code or symbol."""
    return text.contains("EUR") | text.contains("€")


def extract_pay_range(text: Column | str) -> Column:
    """Extract the first pay range, such as ``3 500 - 4 200 EUR per month``, or an empty string if there is none.

    Single amounts and hourly rates are not matched.
    """
    return F.regexp_extract(text, _PAY_RANGE_PATTERN, 0)


def parse_pay_range(range_text: Column | str) -> dict[str, Column]:
    """Parse :func:`extract_pay_range` output into ``pay_low``, ``pay_high``, ``period`` and ``monthly_mid``."""
    first_amount, second_amount = (
        F.translate(
            F.regexp_extract(range_text, _PAY_RANGE_PATTERN, group), ", \u00a0", ""
        ).try_cast("bigint")
        for group in (1, 2)
    )
    period = F.substring_index(range_text, " ", -1)
    return {
        "pay_low": F.least(first_amount, second_amount),
        "pay_high": F.greatest(first_amount, second_amount),
        "period": period,
        "monthly_mid": (first_amount + second_amount)
        / 2
        / F.when(period == "year", 12).otherwise(1),
    }
