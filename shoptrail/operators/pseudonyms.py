"""Events without what tells who a visitor is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_BLOCK_BYTES = 64


def keyed_digest(message: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text, in hexadecimal: without the secret, nobody can compute it or check a guess."""
    if len(secret) > _BLOCK_BYTES:
        raise ValueError(f"a secret has at most {_BLOCK_BYTES} bytes")
    pad = lambda byte: F.lit(bytes(k ^ byte for k in secret.ljust(_BLOCK_BYTES, b"\0")))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), message.cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def pseudonymous_events(silver: DataFrame, secret: bytes) -> DataFrame:
    """Time, action, page and country of each event, with visitors and sessions under pseudonyms.

    Equal ids have equal pseudonyms for as long as the secret is the same. Pages lose their query
    string. Keys made from the secret stand in the query's plan: keep plan texts and event logs as
    safe as the secret itself.
    """
    user, session = F.col("user_id"), F.col("session_id")
    pair = F.concat(F.lit("session:"), F.length(user).cast("string"), F.lit(":"), user, session)
    return silver.select(
        "event_id", "event_ts", "action", F.regexp_extract("page_url", r"\A[^?#]*", 0).alias("page"), "country",
        keyed_digest(F.concat(F.lit("visitor:"), user), secret).alias("visitor"), keyed_digest(pair, secret).alias("session"),
    )
