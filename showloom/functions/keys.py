"""Surrogate keys: either a prefix with a zero-padded number, or a hash of the name."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from showloom.model import KEY_PREFIX


def format_padded_key(
    number: Column, digits: int | Column, prefix: str = KEY_PREFIX
) -> Column:
    """Format a key like ``dt00209``. Numbers wider than ``digits`` are never truncated."""
    text = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0")
    )


def key_number(key: Column, prefix: str = KEY_PREFIX) -> Column:
    """Extract the numeric part of a padded key, or return null for any other key format.

    The result is a decimal because manually entered keys can overflow a 64-bit integer.
    """
    is_padded_key = key.rlike(rf"^{re.escape(prefix)}0*[0-9]{{1,36}}\z")
    return F.when(
        is_padded_key, F.substr(key, F.lit(len(prefix) + 1)).try_cast("decimal(36,0)")
    )


def hash_key(name: Column) -> Column:
    """Return a deterministic key: the hex SHA-256 digest of the name's UTF-8 bytes."""
    return F.sha2(name, 256)
