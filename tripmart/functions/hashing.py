"""Row-level hashes and fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.names import quoted


def row_hash(names: Sequence[str]) -> Column:
    """Return the hex MD5 of the columns cast to strings and joined by ``|``. Nulls become empty fields."""
    string_exprs = ", ".join(
        f"coalesce(cast({quoted(name)} AS string), '')" for name in names
    )
    return F.expr(f"md5(concat_ws('|', {string_exprs}))")


def fingerprint(names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns, which is much cheaper than ``row_hash``.

    ``xxhash64`` skips nulls, so (null, 1) and (1, null) would collide. Hashing a null indicator
    for each column prevents this.
    """
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in names)
    return F.expr(f"xxhash64({int(seed)}, {hash_args})")


def compact_hash(names: Sequence[str]) -> Column:
    """Combine two fingerprints into 16 bytes, as wide as ``row_hash``, for keys that need not be human-readable."""
    return F.unhex(
        F.concat(*(F.lpad(F.hex(fingerprint(names, seed)), 16, "0") for seed in (1, 2)))
    )
