"""Join and checkpoint helpers for large, skewed tables, where one key may account for a third of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, when

from blotter.workspace import materialize

MAX_HOT_KEYS = 20_000
HOT_KEY_ROW_THRESHOLD = 200
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark delete its upstream shuffle files.

    Without cleanup, shuffle files remain until the application's next garbage collection, so a multi-step job needs
    enough disk space for all its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Rebuild a checkpointed DataFrame without the optimizer's size estimate.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In a loop, the number
    of digits doubles with every join, until planning an iteration takes far longer than executing it.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def skew_join(df: DataFrame, lookup: DataFrame, key: str, count_col: str) -> DataFrame:
    """Inner-join `df` to `lookup`, a materialized table with one narrow row per `key` and its count in `count_col`.

    Lookup rows for the `MAX_HOT_KEYS` most frequent keys are broadcast, and the matching rows of `df` are salted to
    spread them evenly across shuffle partitions. No other key can account for more than 1 / `MAX_HOT_KEYS` of the rows.
    """
    packed = lookup.select(key, struct(*lookup.drop(key).columns).alias("_group"))
    count = col("_group")[count_col]
    hot_keys = (
        packed.filter(count > HOT_KEY_ROW_THRESHOLD)
        .orderBy(count.desc(), key)
        .limit(MAX_HOT_KEYS)
        .toDF(key, "_hot")
    )
    salt = when(col("_hot").isNull(), 0).otherwise(F.hash(*df.columns).bitwiseOR(1))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    # The optimizer would fold a literal zero into a filter, removing the salt from the shuffle key.
    unsalted = packed.withColumn("_salt", (count < 0).cast("int"))
    joined = salted.join(unsalted.hint("merge"), [key, "_salt"], "left")
    matched = joined.withColumn("_group", coalesce("_hot", "_group")).filter(
        "_group IS NOT NULL"
    )
    return matched.select(*df.columns, "_group.*")
