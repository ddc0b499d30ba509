"""A history of the warehouse's data quality over its refreshes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.config import DEFAULT, Params
from landflow.operators import quality
from landflow.plans.refresh import monthly_refreshes
from landflow.schemas import PRIMARY_KEYS, WAREHOUSE_TABLES
from landflow.sources import RawTables, TableStore, read_raw
from landflow.sources.shared import fresh_root

#: Columns of the facts that must be found in a dimension.
REFERENCES = {
    "fact_coverage": {"geocode": ("dim_municipality", "geocode"), "class_id": ("dim_class", "class_id")},
    "fact_transition": {"geocode": ("dim_municipality", "geocode"), "class_id_from": ("dim_class", "class_id"),
                        "class_id_to": ("dim_class", "class_id")},
}
RESULTS = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("changed", T.BooleanType()), T.StructField("null_values", T.LongType()), T.StructField("repeated_keys", T.LongType()),
    T.StructField("missing_references", T.LongType())])
#: Beside its results, the history keeps which files a table had, and a sum over its rows' hashes.
HISTORY = T.StructType([*RESULTS.fields, T.StructField("files", T.StringType()), T.StructField("content", T.DecimalType(38, 0))])


def _read_through(df: DataFrame, name: str) -> tuple[int, int, int]:
    """Rows, nulls in required columns, and the sum of all rows' hashes, in one pass."""
    # A null leaves a hash as it is, so the places of nulls are hashed too.
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    nulls = sum((F.count_if(F.col(c).isNull()) for c in quality.required_columns(name)), F.lit(0))
    found = df.agg(F.count("*"), nulls, F.coalesce(F.sum(row.cast("decimal(20, 0)")), F.lit(0))).first()
    return tuple(found)


def audit(store: TableStore, month: str) -> None:
    """Store the check results of all warehouse tables as they are now under ``month``."""
    _audit(store, month, store.relations(WAREHOUSE_TABLES), store.read_all(WAREHOUSE_TABLES))


def _audit(store: TableStore, month: str, files: dict[str, str], tables: dict[str, DataFrame]) -> None:
    """Store the check results of the given state of all warehouse tables under ``month``.

    A table whose files are those of the last audit is not read. If its files are new but
    its rows are not, it is read once and keeps its results. A fact is also checked
    again when a dimension it refers to has changed. A month that was audited stays as it is.
    """
    history = store.read_all({"refresh_audit": HISTORY})["refresh_audit"]
    if not history.where(F.col("month") == month).isEmpty():
        return
    last = history.groupBy("table_name").agg(F.max_by(F.struct(*HISTORY.names), "month").alias("r")).select("r.*")
    last = {row.table_name: row for row in last.collect()}

    def read_if_new(name: str) -> tuple[int, int, int]:
        before = last.get(name)
        return (before.row_count, before.null_values, before.content) if before and before.files == files[name] else _read_through(tables[name], name)

    with ThreadPoolExecutor() as pool:
        found = dict(zip(tables, pool.map(read_if_new, tables)))
        changed = {name for name, (rows, _, content) in found.items()
                   if name not in last or (rows, content) != (last[name].row_count, last[name].content)}

        def checked(name: str) -> tuple:
            rows, nulls, content = found[name]
            keys, references = PRIMARY_KEYS.get(name), REFERENCES.get(name, {})
            repeated, missing = (last[name].repeated_keys, last[name].missing_references) if name in last else (None, None)
            if keys and name in changed:
                repeated = quality.check_unique(tables[name], keys).count()
            if references and changed & {name, *(parent for parent, _ in references.values())}:
                missing = quality.check_foreign_keys([(column, tables[name], column, tables[parent], key) for column, (parent, key) in references.items()]
                                                     ).agg(F.sum("missing_rows")).first()[0]
            return month, name, rows, name in changed, nulls, repeated, missing, files[name], content

        results = list(pool.map(checked, tables))
    store.append("refresh_audit", store.spark.createDataFrame(results, HISTORY).coalesce(1))


def audit_refreshes(spark: SparkSession, input_dir: str, store: TableStore | None = None, params: Params = DEFAULT,
                    raw: RawTables | None = None) -> DataFrame:
    """Refresh a new warehouse month by month, and return each month's check results for every table."""
    store = store or TableStore(spark, fresh_root(spark, "audited"))
    # Committed files never change, so one month is audited, in order, while the next is loaded.
    with ThreadPoolExecutor(max_workers=1) as beside:
        audits = [beside.submit(_audit, store, month, store.relations(WAREHOUSE_TABLES), store.read_all(WAREHOUSE_TABLES))
                  for month, _ in monthly_refreshes(store, raw or read_raw(spark, input_dir), params)]
        for done in audits:
            done.result()
    return store.read_all({"refresh_audit": HISTORY})["refresh_audit"].select(*RESULTS.names)
