"""Shared pieces of the text operators: reading, Arrow batches, label samples, written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.session import fresh_dir
from shelfwise.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast any object of this package; tasks get it by calling the result."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(sent.value)


def fold(doc_id: str, parts: int) -> Column:
    """Fold 0 .. parts-1 of a document, from the CRC-32 of its id as text; null ids have none."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def annotate(rows: DataFrame, text: str, make: Callable[[], Callable[[list], list]], fields: str,
             keep_text: bool = False) -> DataFrame:
    """Replace column ``text`` by the columns ``fields`` (a DDL string) computed from it.

    ``make()`` runs once per task and returns a function from a list of texts
    (nulls included) to one list or array per added column.  All other columns
    pass through unchanged, as Arrow data, so no id is ever converted; one that
    has the name of an added column is replaced.
    """
    added = StructType.fromDDL(fields)
    kept = [f for f in rows.schema if (keep_text or f.name != text) and f.name not in added.names]
    names = [f.name for f in kept]
    types = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            if batch.num_rows:
                values = measure(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n) for n in names] + [pa.array(v, type=t.type) for v, t in zip(values, types)],
                    names=names + [t.name for t in types])

    return rows.mapInArrow(run, StructType(kept + added.fields))


def labelled_sample(labels: DataFrame, doc_id: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of every label, chosen by a hash of the id.

    Returns (doc_id, label).  The rows of each label are counted first, and a
    bound on the hash then leaves little more than ``per_class`` of them to rank,
    however many there are.  (That it leaves fewer has a chance below 1e-12.)  A
    repeated id counts once, with its smallest label; null ids and labels are left out.
    """
    one = (labels.select(doc_id, label).where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
           .groupBy(doc_id).agg(F.min(label).alias(label)))
    share_kept = (per_class + 8 * per_class ** 0.5 + 50) / F.count("*")
    sizes = one.groupBy(label).agg(share_kept.alias("_share"))  # one row per label
    place = F.xxhash64(doc_id) / F.lit(2.0 ** 64) + 0.5
    order = Window.partitionBy(label).orderBy(F.xxhash64(doc_id), doc_id)
    return (one.join(F.broadcast(sizes), label).where(place <= F.col("_share")).select(doc_id, label)
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_class).drop("_rank"))


def sampled_texts(docs: DataFrame, sample: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts of the documents in a ``labelled_sample``, whose bounded size allows the broadcast."""
    return docs.select(doc_id, text).join(F.broadcast(sample), doc_id)
