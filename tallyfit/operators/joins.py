"""Equi-joins that handle data skew from hot keys. The many-to-one joins are null-safe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from tallyfit.functions.literals import quoted
from tallyfit.session import broadcast_limit, shuffle_partitions, task_rows
from tallyfit.sources.scratch import Measured, measure, materialize

# A key is hot if it alone would fill both this fraction of a shuffle partition (which bounds the
# number of hot keys in terms of the partition count) and this fraction of a task's row capacity.
_HOT_SHARE_OF_PARTITION = 0.25
_HOT_SHARE_OF_TASK = 0.02
# Hot keys are detected in a sample expected to contain at least this many rows of each. Sampling
# only affects the join strategy used for a row, never the result.
_HOT_SAMPLE_ROWS = 100
# Hot keys are few, but their rows may be wide, so cap the size of their broadcast.
_HOT_BROADCAST_BYTES = 2**26
# A Bloom filter is a table with one 64-bit word per row: keys per word, and row size in bytes.
_BLOOM_KEYS_PER_WORD = 6
_BLOOM_WORD_BYTES = 24


def lookup(
    fact_df: DataFrame,
    table: Measured,
    keys: Sequence[str],
    like: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left join ``fact_df`` to the lookup ``table``, which must have one row per key.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, but rows
    with hot keys are salted across tasks and joined to a broadcast of just those keys, or to
    replicated rows if even that is too large. Pass the result of :func:`find_hot_keys` as ``hot``
    to skip detection; otherwise hot keys are sampled from ``like``, which defaults to ``fact_df``.
    Streaming DataFrames cannot be sampled for hot keys.
    """
    if table.fits_broadcast:
        return _broadcast_join(fact_df, table.frame, keys)
    hot = hot or sample_hot_keys(like or fact_df, keys)
    if hot is None:
        return _left_join(fact_df, table.frame, keys)
    value_columns = [name for name in table.frame.columns if name not in keys]
    hot_lookup_df = _with_salt(table.frame, hot).filter("_salt > 0").drop("_salt")
    if (
        table.size > _HOT_BROADCAST_BYTES
        and measure(hot_lookup_df).size > _HOT_BROADCAST_BYTES
    ):
        return _left_join(
            *_salt_and_replicate(fact_df, table.frame, hot), [*keys, "_lane"]
        ).drop("_lane")
    hot_lookup_df = hot_lookup_df.withColumnsRenamed(
        {name: f"_hot_{name}" for name in value_columns}
    )
    # A literal salt would be folded into a filter and dropped from the shuffle key.
    zero_salt_df = table.frame.withColumn("_salt", expr("explode(array(0))"))
    joined_df = _left_join(_with_salt(fact_df, hot), zero_salt_df, [*keys, "_salt"])
    return _broadcast_join(joined_df, hot_lookup_df, keys).selectExpr(
        *map(quoted, fact_df.columns),
        *(
            f"coalesce({quoted(c)}, {quoted(f'_hot_{c}')}) AS {quoted(c)}"
            for c in value_columns
        ),
    )


def join_lookup_tables(
    fact_df: DataFrame,
    tables: Mapping[str, Measured],
    hot: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Chain one :func:`lookup` per key column, without running a join just to find hot keys."""
    enriched_df = fact_df
    for key, table in tables.items():
        enriched_df = lookup(enriched_df, table, [key], fact_df, hot and hot[key])
    return enriched_df


def find_hot_keys(counts_df: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Return the hot keys, given per-key row counts in column ``n`` and the ``total`` row count."""
    spark = counts_df.sparkSession
    threshold = max(total / _max_hot_keys(spark), _HOT_SHARE_OF_TASK * task_rows(spark))
    return counts_df.filter(col("n") >= threshold).selectExpr(*map(quoted, keys))


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``, preserving duplicates."""
    distinct_keys = _materialize_distinct_keys(other_df, keys)
    candidates_df = df
    if not distinct_keys.fits_broadcast:
        candidates_df = (
            with_bloom_match(df, distinct_keys, keys)
            .filter("_possible")
            .drop("_possible")
        )
    return (
        lookup(candidates_df, distinct_keys, keys, df)
        .filter("_matched")
        .drop("_matched")
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``, preserving duplicates."""
    return (
        lookup(df, _materialize_distinct_keys(other_df, keys), keys)
        .filter("_matched IS NULL")
        .drop("_matched")
    )


def inner_join(df: DataFrame, table: Measured, keys: Sequence[str]) -> DataFrame:
    """Inner join on equal, non-null keys; either side may contain duplicate keys.

    Unless the table is broadcast, rows with a hot key are salted, and the table's rows for that key
    are replicated for every salt value.
    """
    if table.fits_broadcast:
        return df.join(broadcast(table.frame), list(keys))
    hot_keys = sample_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(table.frame, list(keys))
    salted_df, replicated_df = _salt_and_replicate(df, table.frame, hot_keys)
    return salted_df.join(replicated_df, [*keys, "_lane"]).drop("_lane")


def with_bloom_match(
    df: DataFrame, build_side: Measured, keys: Sequence[str]
) -> DataFrame:
    """Add ``_possible``: true for every key in ``build_side``, with a few false positives.

    The flag comes from a broadcast Bloom filter, so only candidate rows need to be shuffled for an
    exact match. The filter is capped at the broadcast limit, and its false positive rate rises as
    it saturates.
    """
    max_words = broadcast_limit(df.sparkSession) // _BLOOM_WORD_BYTES
    num_words = min(build_side.rows // _BLOOM_KEYS_PER_WORD + 1, max_words)
    probe_dtypes, build_dtypes = (
        side.selectExpr(*map(quoted, keys)).dtypes for side in (df, build_side.frame)
    )
    # Equal keys may hash differently if their types differ or they use a collation.
    if (
        num_words < 1
        or probe_dtypes != build_dtypes
        or any("collate" in dtype for _, dtype in probe_dtypes)
    ):
        return df.withColumn("_possible", lit(True))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )

    def with_bloom_bits(table: DataFrame) -> DataFrame:
        hashed_df = table.withColumn("_hash", xxhash64(*map(quoted, keys)))
        word_index = f"pmod(shiftright(_hash, 18), {num_words}) AS _word"
        return hashed_df.selectExpr("*", word_index, f"{bitmask} AS _bits")

    bloom_df = (
        with_bloom_bits(build_side.frame)
        .groupBy("_word")
        .agg(expr("bit_or(_bits) AS _filled"))
    )
    probed_df = with_bloom_bits(df).join(broadcast(bloom_df), "_word", "left")
    return probed_df.selectExpr(
        *map(quoted, df.columns), "(_filled & _bits) <=> _bits AS _possible"
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot and hot rows; the latter is None if there are no hot keys."""
    hot_keys = sample_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    flagged_df = _flag_hot_keys(df, hot_keys)
    return flagged_df.filter("_hot IS NULL").drop("_hot"), flagged_df.filter(
        "_hot"
    ).drop("_hot")


def _materialize_distinct_keys(df: DataFrame, keys: Sequence[str]) -> Measured:
    return materialize(df.select(*keys).distinct().withColumn("_matched", lit(True)))


def _left_join(fact_df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = fact_df.join(
        table.withColumnsRenamed(aliases), expr(join_condition), "left"
    )
    return joined_df.drop(*aliases.values())


def _broadcast_join(
    fact_df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a :func:`_left_join` with ``table`` broadcast to every executor.

    Spark looks up a single integer key faster than the (value, null flag) pair that ``<=>``
    produces. For such keys, null is coalesced to 0 and distinguished from it after the lookup.
    """
    key_types = (
        f.dataType for side in (fact_df, table) for f in side.schema if f.name in keys
    )
    if len(keys) != 1 or [isinstance(dtype, IntegralType) for dtype in key_types] != [
        True,
        True,
    ]:
        return _left_join(fact_df, broadcast(table), keys)
    key, table = quoted(keys[0]), broadcast(table.withColumnRenamed(keys[0], "_key_0"))
    join_condition = (
        f"coalesce({key}, 0) = coalesce(_key_0, 0)"
        f" AND IF({key} IS NULL, _key_0 IS NULL, _key_0 IS NOT NULL)"
    )
    return fact_df.join(table, expr(join_condition), "left").drop("_key_0")


def _max_hot_keys(spark: SparkSession) -> int:
    return int(shuffle_partitions(spark) / _HOT_SHARE_OF_PARTITION)


def sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the most frequent keys in a sample of ``df``, which include all hot keys.

    Return None if no key is frequent enough or ``df`` is streaming.
    """
    if df.isStreaming:
        return None
    spark = df.sparkSession
    fraction = min(1.0, _HOT_SAMPLE_ROWS / (_HOT_SHARE_OF_TASK * task_rows(spark)))
    counts_df = (
        df.select(*keys)
        .sample(fraction, 0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    frequent_df = counts_df.filter(f"_rows >= {_HOT_SAMPLE_ROWS}").orderBy(
        desc("_rows")
    )
    hot_keys = materialize(frequent_df.limit(_max_hot_keys(spark)).drop("_rows"))
    return hot_keys.frame if hot_keys.rows else None


def _flag_hot_keys(df: DataFrame, hot: DataFrame) -> DataFrame:
    """Add ``_hot``: true for rows whose key is in ``hot``, and null otherwise."""
    return _broadcast_join(df, hot.withColumn("_hot", lit(True)), hot.columns)


def _salt_and_replicate(
    df: DataFrame, table: DataFrame, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``_lane`` to both sides, replicating the table's hot rows per salt."""
    num_salts = shuffle_partitions(df.sparkSession)
    salt = expr(f"IF(_hot, spark_partition_id() % {num_salts}, 0)")
    all_salts = expr(f"explode(sequence(0, IF(_hot, {num_salts - 1}, 0)))")
    salted_df = _flag_hot_keys(df, hot).withColumn("_lane", salt).drop("_hot")
    replicated_df = (
        _flag_hot_keys(table, hot).withColumn("_lane", all_salts).drop("_hot")
    )
    return salted_df, replicated_df


def _with_salt(df: DataFrame, hot: DataFrame) -> DataFrame:
    """Add ``_salt``: the input partition ID plus 1 for rows with a hot key, and 0 otherwise."""
    salt = expr("IF(_hot, spark_partition_id() + 1, 0)")
    return _flag_hot_keys(df, hot).withColumn("_salt", salt).drop("_hot")
