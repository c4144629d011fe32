"""Cleaning rules that convert raw field values to silver values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_digits(phone: Column) -> Column:
    """Keep ASCII digits only. A value with no digits, such as ``n/a``, becomes empty, not null."""
    return F.regexp_replace(phone, "[^0-9]", "")


def is_plausible_phone(phone: Column) -> Column:
    """Check that a cleaned phone has at least 7 digits and isn't a placeholder like ``0000000``."""
    return phone.rlike(r"^(?!([0-9])\1*+\z)[0-9]{7,}+\z")


def trim_postal_code(postal_code: Column) -> Column:
    """Trim leading and trailing spaces, preserving tabs, non-breaking spaces and inner spaces."""
    return F.trim(postal_code)


def has_web_scheme(url: Column) -> Column:
    """Check whether the URL starts with lowercase ``http://`` or ``https://``."""
    return url.startswith("http://") | url.startswith("https://")


def web_url_or_null(url: Column) -> Column:
    """Return the URL if it has an HTTP(S) scheme, otherwise null."""
    return F.when(has_web_scheme(url), url)


CLEANERS: dict[str, Callable[[Column], Column]] = {
    "phone": phone_digits,
    "postal_code": trim_postal_code,
    "website_url": web_url_or_null,
}
