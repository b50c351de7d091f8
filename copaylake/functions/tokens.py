"""Keyed tokenization of identifiers using HMAC-SHA256 (RFC 2104), built on Spark's native ``sha2``."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MIN_SECRET_BYTES = 16

# The SHA-256 block size, and the ipad and opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class Tokenizer:
    """Generates tokens that cannot be forged or reversed without the secret.

    The key is passed to tasks as a single-row DataFrame rather than a literal, which keeps it out of
    query plans and event logs.
    """

    def __init__(self, spark: SparkSession, secret: bytes):
        if len(secret) < MIN_SECRET_BYTES:
            raise ValueError(
                f"The token secret needs at least {MIN_SECRET_BYTES} bytes"
            )
        key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
        self._inner_key = _padded_key(spark, key, _INNER_PAD)
        self._outer_key = _padded_key(spark, key, _OUTER_PAD)

    def token(self, namespace: str, identifier: Column) -> Column:
        """Return the identifier's hex token, scoped to ``namespace``. A null identifier yields null."""
        message = F.concat(F.lit(f"{namespace}:"), identifier).cast("binary")
        inner_digest = F.unhex(F.sha2(F.concat(self._inner_key, message), 256))
        return F.sha2(F.concat(self._outer_key, inner_digest), 256)


def _padded_key(spark: SparkSession, key: bytes, pad: int) -> Column:
    block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
    return spark.createDataFrame(pa.table({"key": [block]})).scalar()
