"""Column expressions that turn a row number into repeatable synthetic values.

Every draw is a pure function of a salt and the row key, so the same key gives
the same employee on every run and on any number of executors: nothing depends
on partitioning, task order or a random seed held by the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(key: Column | str, salt: str, modulus: int) -> Column:
    """Repeatable draw in ``[0, modulus)`` from ``salt`` and ``key``.

    Spark's 32-bit Murmur3 ``hash`` of the text ``salt || key``; its absolute
    value is taken as a 64-bit integer, so the minimum 32-bit hash cannot
    overflow, and the remainder is returned as an int.
    """
    text = F.concat(F.lit(salt), _col(key).cast("string"))
    return (F.abs(F.hash(text).cast("long")) % F.lit(modulus)).cast("int")


def pick_category(key: Column | str, salt: str, values: Sequence[str] | Column,
                  size: int | Column | None = None) -> Column:
    """Pick an entry of a vocabulary by a zero-based draw.

    ``values`` is either a Python list (folded into a literal array) or an
    array column, such as a vocabulary carried on every row after a broadcast
    join; ``size`` is then the array length.
    """
    if isinstance(values, Column):
        n = size if size is not None else F.size(values)
        text = F.concat(F.lit(salt), _col(key).cast("string"))
        idx = (F.abs(F.hash(text).cast("long")) % n.cast("long")).cast("int")
        return F.get(values, idx)
    arr = F.array(*[F.lit(v) for v in values])
    return F.get(arr, hash_bucket(key, salt, len(values)))


def padded_id(key: Column | str, prefix: str, width: int = 5) -> Column:
    """``prefix`` followed by the key zero-padded to at least ``width`` digits.

    ``lpad`` would truncate longer keys and repeat ids, so the width is only a
    minimum here.
    """
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(key).cast("long")))


def templated_email(key: Column | str, user: str = "employee", domain: str = "company.com") -> Column:
    """``<user><key>@<domain>`` with the key unpadded."""
    return F.concat(F.lit(user), _col(key).cast("string"), F.lit("@" + domain))


def uniform_amount(key: Column | str, salt: str, low: int, span: int) -> Column:
    """Whole amount in ``[low, low + span)``."""
    return F.lit(low) + hash_bucket(key, salt, span)


def uniform_date(key: Column | str, salt: str, start: dt.date | str, days: int) -> Column:
    """Date in ``[start, start + days)``."""
    start_col = F.lit(start if isinstance(start, dt.date) else dt.date.fromisoformat(start))
    return F.date_add(start_col, hash_bucket(key, salt, days))


def weighted_label(key: Column | str, salt: str, pct: int, hit: str, miss: str) -> Column:
    """``hit`` for a draw below ``pct`` out of 100, otherwise ``miss``."""
    return F.when(hash_bucket(key, salt, 100) < pct, F.lit(hit)).otherwise(F.lit(miss))
