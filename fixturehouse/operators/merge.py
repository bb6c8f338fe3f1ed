"""Keyed merges: insert-if-absent, selective upsert and history folding.

Parquet files cannot be updated in place, so a merge reads the current
table, computes the next version as a DataFrame and leaves writing to the
caller (see :mod:`fixturehouse.storage`).

``upsert`` updates only the listed columns of matched keys; other columns
keep the values of the key's first insertion. An incoming NULL does
overwrite (no ``coalesce``), and keys absent from the source are kept.

``fold_history`` computes the same end state for a whole sequence of
batches at once: applying batches in order with ``upsert`` leaves, for each
key, the frozen columns of the first batch that had it and the updated
columns of the last one. One partially aggregated shuffle replaces one merge
per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The source of a merge holds a key more than once."""


def first_by(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key in ``order`` (a partial aggregate, skew-safe)."""
    rest = [c for c in rows.columns if c not in keys]
    g = rows.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return g.select(*keys, "_r.*")


def last_by(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row per key in ``order`` (a partial aggregate, skew-safe)."""
    rest = [c for c in rows.columns if c not in keys]
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return g.select(*keys, "_r.*")


def insert_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose key is not yet in ``target`` (to append)."""
    return rows.join(target.select(*keys), keys, "left_anti")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update: list[str],
    check_unique: bool = True,
) -> DataFrame:
    """Next version of ``target`` after merging ``source`` on ``keys``.

    New keys insert every column, matched keys take ``update`` columns from
    the source (NULL included), all other rows stay. With ``check_unique``
    a key repeated in ``source`` raises :class:`DuplicateKeyError`; pass a
    deduplicated source (``first_by`` / ``last_by``) to choose a row instead.
    """
    if check_unique and not duplicate_keys(source, keys).isEmpty():
        raise DuplicateKeyError(f"source holds repeated keys {keys}")
    cols = [c for c in target.columns]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        elif c in update:
            out.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return j.select(*out)


def fold_history(rows: DataFrame, keys: list[str], order: str, update: list[str],
                 first: str | None = None) -> DataFrame:
    """End state of upserting ``rows`` batch by batch in ``order``.

    ``rows`` must hold each key at most once per ``order`` value. Columns in
    ``update`` come from the key's last batch, all others from its first.
    With ``first``, a column of that name holds the batch that inserted the
    key (so per-batch insert counts need no second pass).
    """
    frozen = [c for c in rows.columns if c not in keys and c not in update and c != order]
    extra = [F.min(order).alias(first)] if first else []
    g = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*frozen), F.col(order)).alias("_f") if frozen else F.lit(None).alias("_f"),
        F.max_by(F.struct(*update), F.col(order)).alias("_u"),
        *extra,
    )
    return g.select(*keys, *[F.col(f"_f.{c}") for c in frozen], *[F.col(f"_u.{c}") for c in update],
                    *([F.col(first)] if first else []))


def history_roles(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Mark each row ``inserted`` (first batch of its key) or updated.

    The per-key group holds one row per batch, so its size is bounded by the
    number of batches, not by the data.
    """
    firsts = rows.groupBy(*keys).agg(F.min(order).alias("_first"))
    return rows.join(firsts, keys).withColumn("inserted", F.col(order) == F.col("_first")).drop("_first")
