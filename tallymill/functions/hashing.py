"""Seeded hashing of row keys for deterministic sampling and fold assignment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 123
HASH_RANGE = 2**32


def key_hash(salt: str, seed: int, keys: Sequence[str]) -> Column:
    """Return the first 32 bits of MD5('salt:seed:key:...') as an unsigned integer.

    The hash is reproducible in any SQL engine. Different salts give independent hashes of the same key, so
    that a sample is still distributed across all folds. Keys should be non-null integers or strings.
    """
    digest = md5(concat_ws(":", lit(f"{salt}:{seed}"), *keys))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
