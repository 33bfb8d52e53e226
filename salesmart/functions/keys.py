"""Stable surrogate keys for source ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_of, na_to_null, strip

# Namespace of the name-based (version 5) UUIDs given to source ids.
KEY_NAMESPACE = "550e8400-e29b-41d4-a716-446655440000"


def _dashed(hex32: Column) -> Column:
    return F.concat_ws("-", *[F.substring(hex32, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def _digest(text: Column, namespace: str) -> Column:
    return F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), F.encode(text, "UTF-8")))


def _v5_from_digest(digest: Column) -> Column:
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),  # version nibble
        F.substring(digest, 14, 3),
        F.lit("-"),
        F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"),  # variant bits
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def uuid5(text: Column, namespace: str = KEY_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID of a text's UTF-8 bytes, lower-case and dashed."""
    return _v5_from_digest(_digest(text, namespace))


def normalized_id(c: str | Column) -> Column:
    """Source id as keys see it: NULL for missing cells, else stripped with one trailing `.0` removed."""
    return F.regexp_replace(strip(na_to_null(c)), r"\.0\z", "")


def _bare_uuid(text: Column) -> Column:
    """The text without `urn:`, `uuid:`, outer braces and hyphens, as a UUID parser reads it."""
    bare = F.replace(F.replace(text, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    return F.replace(F.btrim(bare, F.lit("{}")), F.lit("-"), F.lit(""))


def _is_uuid(bare: Column) -> Column:
    return (F.octet_length(bare) == 32) & bare.rlike("^[0-9a-fA-F]{32}$")  # the length alone settles most ids


def _key(bare: Column, digest: Column) -> Column:
    return F.when(_is_uuid(bare), _dashed(F.lower(bare))).otherwise(_v5_from_digest(digest))


def _packed_key(bare: Column, digest: Column) -> Column:
    """The 16 bytes of the UUID that `_key` spells out."""
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    v5 = F.concat(F.substring(digest, 1, 12), F.lit("5"), F.substring(digest, 14, 3), variant, F.substring(digest, 18, 15))
    return F.unhex(F.when(_is_uuid(bare), bare).otherwise(v5))


def packed_keys(df: DataFrame) -> DataFrame:
    """The table with its surrogate keys (text columns named `*_id`) as 16 bytes instead of 36 characters.

    Packed keys are equal and ordered as their texts are.  They suit tables
    that are still to be shuffled; `text_keys` spells them out again.
    """
    pack = lambda c: F.unhex(F.replace(F.col(c), F.lit("-"), F.lit(""))).alias(c)
    return df.select(*[pack(c) if c.endswith("_id") and t == "string" else F.col(c) for c, t in df.dtypes])


def text_keys(df: DataFrame) -> DataFrame:
    """The table with its packed keys as lower-case, dashed UUIDs."""
    spell = lambda c: F.when(F.col(c).isNotNull(), _dashed(F.lower(F.hex(c)))).alias(c)
    return df.select(*[spell(c) if t == "binary" else F.col(c) for c, t in df.dtypes])


def surrogate_key(c: str | Column) -> Column:
    """UUID key of a source id, as one expression (see `with_surrogate_key` for tables).

    Missing cells give NULL.  An id that already spells a UUID (optionally with
    `urn:`/`uuid:` prefixes, braces or without hyphens) keeps that UUID;
    anything else becomes the version-5 UUID of its normalised text.  So `1`,
    ` 1 ` and `1.0` share a key while `01` and `1.00` do not.
    """
    text = normalized_id(col_of(c))
    return _key(_bare_uuid(text), _digest(text, KEY_NAMESPACE))


def with_surrogate_key(df: DataFrame, source: str, out: str, packed: bool = False) -> DataFrame:
    """Adds column `out`, the surrogate key of column `source`, on demand packed (see `packed_keys`).

    The normalised text and its digest are projected once and referenced by
    name, so the plan stays small however many keys a table derives.
    """
    t, b, d = f"_{out}_text", f"_{out}_bare", f"_{out}_digest"
    staged = df.withColumn(t, normalized_id(source))
    staged = staged.withColumn(b, _bare_uuid(F.col(t))).withColumn(d, _digest(F.col(t), KEY_NAMESPACE))
    return staged.withColumn(out, (_packed_key if packed else _key)(F.col(b), F.col(d))).drop(t, b, d)
