"""How many documents a Python worker holds at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

DOCUMENTS_AT_ONCE = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same documents, after telling the session to hand texts to Python in small batches.

    Texts are long, so Spark's usual 10,000 rows would fill a worker's memory. A smaller
    setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    now = int(conf.get(name, "10000"))
    if not 0 < now <= DOCUMENTS_AT_ONCE:
        conf.set(name, str(DOCUMENTS_AT_ONCE))
    return docs
