"""Shared helpers for operators that make multiple passes over a corpus."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.llm.expressions import doc_id, text_bytes

TEXT_KEY = ["doc_id", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection.

    Intended for steps that write their result to a table, so their shuffle output is never needed again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle to include its class definition, which a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and binary ``text``, where ``variant`` distinguishes texts that share an id.

    ``variant`` is a hash of the text if any id is duplicated. Otherwise it is 0, which adds no storage overhead.
    """
    has_duplicate_ids = documents.agg(
        F.count("doc_id") > F.count_distinct("doc_id")
    ).first()[0]
    variant = F.hash(text_bytes()) if has_duplicate_ids else F.lit(0)
    return documents.select(doc_id(), variant.alias("variant"), text_bytes())


def with_items(texts: DataFrame, items: DataFrame, item: Column, how: str) -> DataFrame:
    """Collect ``item`` values by text key and join them to the keyed texts as an ``items`` array column.

    Intended for items tied to positions in a text, so the array size is bounded by the text length.
    """
    grouped_items = items.groupBy(*TEXT_KEY).agg(F.collect_list(item).alias("items"))
    return texts.join(grouped_items, TEXT_KEY, how)
