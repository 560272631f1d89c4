"""Skew-aware joins for data where one product or one account holds a large share of the rows."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import compress
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    FloatType,
    StringType,
    StructType,
)

from ratingloom.cluster import (
    broadcast_budget,
    checkpoint,
    run_concurrently,
    shuffle_partition_count,
)

ROWS_PER_SALT = 20_000
# More salts than this per shuffle partition would replicate lookup rows without reducing skew further.
MAX_SALTS_PER_PARTITION = 4
# Caps the broadcast list of hot keys. Any key beyond the cap holds less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
# String columns that are known to be short, and therefore cheap to hash.
SHORT_STRINGS = ("reviewer_id", "asin")

Keys = str | Sequence[str]

_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    The table is measured and broadcast if it is small. Otherwise, hot keys are detected and salted
    across several tasks. Measuring scans the table, so pass a stored or checkpointed one.
    ``how`` is ``left`` or ``inner``. Detecting hot keys takes a pass over ``df``, unless
    ``row_count`` names a column of the table that holds the number of ``df`` rows for each key.
    """
    return lookup_join_all(df, [(table, on)], how, row_count)


def lookup_join_all(
    df: DataFrame,
    tables: Sequence[tuple[DataFrame, Keys]],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Apply :func:`lookup_join` to several tables, with at most one extra pass over ``df`` to detect hot keys.

    The ``row_count`` column is only used to detect hot keys and is dropped from the result.
    """
    joins = [(table, [on] if isinstance(on, str) else list(on)) for table, on in tables]
    broadcastable = run_concurrently(
        df.sparkSession, *(partial(is_broadcastable, table) for table, _ in joins)
    )
    shuffle_joins = [
        join for join, can_broadcast in zip(joins, broadcastable) if not can_broadcast
    ]
    helper_cols = [row_count] if row_count else []

    # Run the shuffle joins first to avoid shuffling the columns of the broadcast tables.
    if shuffle_joins:
        counts = (
            _precomputed_key_counts(shuffle_joins, row_count, df.schema)
            if row_count
            else _count_keys(df, shuffle_joins)
        )
        hot_keys = _find_hot_keys(counts)
        salt_hash = _deterministic_salt(df.schema)
        for table, keys in shuffle_joins:
            df = _salted_join(
                df, table.drop(*helper_cols), keys, how, hot_keys, salt_hash
            )
    for table, keys in compress(joins, broadcastable):
        df = df.join(broadcast(table.drop(*helper_cols)), keys, how)
    return df


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if its measured size allows it."""
    return broadcast(table) if is_broadcastable(table) else table


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is within the session's broadcast threshold.

    Spark's own estimate relies on compressed file sizes and heuristics, and can be far too low.
    The size is cached, so a DataFrame is measured only once however often it is joined.
    """
    if table not in _measured_bytes:
        row_size_sql = " + ".join(
            _value_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
        )
        _measured_bytes[table] = table.selectExpr(
            f"coalesce(sum({row_size_sql}), 0)"
        ).first()[0]
    return _measured_bytes[table] <= broadcast_budget(table.sparkSession)


def _count_keys(
    df: DataFrame, joins: Sequence[tuple[DataFrame, list[str]]]
) -> DataFrame:
    hashes = array_distinct(array(*(_key_hash(keys, df.schema) for _, keys in joins)))
    return df.select(explode(hashes).alias("_hot_key")).groupBy("_hot_key").count()


def _precomputed_key_counts(
    joins: Sequence[tuple[DataFrame, list[str]]], row_count: str, schema: StructType
) -> DataFrame:
    key_counts = (
        table.select(_key_hash(keys, schema).alias("_hot_key"), row_count)
        for table, keys in joins
    )
    hot_keys = reduce(DataFrame.union, key_counts).filter(
        col(row_count) > ROWS_PER_SALT
    )
    return hot_keys.groupBy("_hot_key").agg(F.max(row_count).alias("count"))


def _find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the hash of each key with too many rows for one task, and the number of ``_salts`` it needs."""
    max_salts = MAX_SALTS_PER_PARTITION * shuffle_partition_count(counts.sparkSession)
    hot_keys = (
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(max_salts))
    return checkpoint(hot_keys.select("_hot_key", num_salts.alias("_salts")))


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    salt_hash: Column,
) -> DataFrame:
    """Run a shuffle join that salts hot keys by ``salt_hash`` and replicates only their lookup rows."""

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        hashed = side_df.withColumn("_hot_key", _key_hash(keys, df.schema))
        hashed = hashed.join(broadcast(hot_keys), "_hot_key", "left")
        return hashed.withColumn("_salt", salt).drop("_hot_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    replicated = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return (
        with_salt(df, pmod(salt_hash, num_salts))
        .join(replicated.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _deterministic_salt(schema: StructType) -> Column:
    """Build a salt that varies among the rows of one key but, unlike a random one, is stable across task retries.

    Hashing the narrow columns distinguishes rows within a partition; the partition id also spreads exact duplicates.
    """
    narrow_cols = [
        f"`{field.name}`"
        for field in schema
        if field.name in SHORT_STRINGS or _has_fixed_width(field.dataType)
    ]
    return spark_partition_id().cast("long") + F.hash(lit(0), *narrow_cols)


def _key_hash(keys: list[str], schema: StructType) -> Column:
    """Hash the join key, including null, which can be the hottest key. A collision only causes unnecessary salting."""
    return xxhash64(
        lit(",".join(keys)), *(col(key).try_cast(schema[key].dataType) for key in keys)
    )


def _has_fixed_width(dtype: DataType) -> bool:
    return isinstance(dtype, AtomicType) and not isinstance(
        dtype, (StringType, BinaryType)
    )


def _value_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of one value, in bytes."""
    if _has_fixed_width(dtype):
        return "8L"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if not isinstance(dtype, ArrayType):
        return f"16L + coalesce(octet_length(cast({expr} AS string)), 0)"
    if _has_fixed_width(dtype.elementType):
        return f"16L + {4 if isinstance(dtype.elementType, FloatType) else 8}L * coalesce(array_size({expr}), 0)"
    element_size = _value_size_sql("element", dtype.elementType)
    return f"16L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
