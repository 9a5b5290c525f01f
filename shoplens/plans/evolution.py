"""Loading shards whose columns differ from those of the raw table.

Columns and nested fields match by name. New ones are added to the table,
whose stored files stay as they are; what a row lacks is NULL. Values of
another type are converted if all of a shard's fit; otherwise the whole shard
is refused before anything is written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schema as S
from shoplens.functions.dates import check_day
from shoplens.plans import ingest
from shoplens.sources.tables import Warehouse, add_columns


def merged(stored: T.DataType, arriving: T.DataType) -> T.DataType:
    """The stored type with the fields that are new in the arriving one at its end."""
    if isinstance(stored, T.StructType) and isinstance(arriving, T.StructType):
        new = {f.name.lower(): f for f in arriving}
        fields = []
        for f in stored:
            other = new.pop(f.name.lower(), None)
            fields.append(T.StructField(f.name, merged(f.dataType, other.dataType) if other else f.dataType))
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in new.values()])
    if isinstance(stored, T.ArrayType) and isinstance(arriving, T.ArrayType):
        return T.ArrayType(merged(stored.elementType, arriving.elementType))
    return stored


def fitted(value: Column, arriving: T.DataType, stored: T.DataType) -> tuple[Column, Column | None]:
    """The value in the stored type, and whether it doesn't fit (None if it always does)."""
    if arriving.simpleString() == stored.simpleString():
        return value, None
    if isinstance(stored, T.StructType) and isinstance(arriving, T.StructType):
        have = {f.name.lower(): f for f in arriving}
        fields, misfits = [], []
        for f in stored:
            other = have.get(f.name.lower())
            if other is None:
                fields.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            field, misfit = fitted(value[other.name], other.dataType, f.dataType)
            fields.append(field.alias(f.name))
            misfits += [misfit] if misfit is not None else []
        return F.when(value.isNotNull(), F.struct(*fields)), reduce(Column.__or__, misfits) if misfits else None
    if isinstance(stored, T.ArrayType) and isinstance(arriving, T.ArrayType):
        types = arriving.elementType, stored.elementType
        misfit = None
        if fitted(F.lit(None), *types)[1] is not None:
            misfit = F.coalesce(F.exists(value, lambda x: fitted(x, *types)[1]), F.lit(False))
        return F.transform(value, lambda x: fitted(x, *types)[0]), misfit
    if isinstance(stored, (T.StructType, T.ArrayType)) or isinstance(arriving, (T.StructType, T.ArrayType)):
        return F.lit(None).cast(stored), value.isNotNull()
    cast = value.try_cast(stored)
    misfit = value.isNotNull() & cast.isNull()
    if isinstance(arriving, T.NumericType):  # a conversion that would round doesn't fit either
        misfit |= F.coalesce(cast.try_cast(arriving) != value, F.lit(False))
    return cast, misfit


def load_changed_shards(
    spark: SparkSession, deliveries: Iterable[DataFrame], warehouse: Warehouse, ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Load daily shards into an existing raw table, whatever columns they have.

    Each delivery holds shards of equal columns, with ``table_suffix`` and
    ``event_date`` among them. A shard replaces its day; good and refused rows
    are told apart as in any load. One row per shard with its status
    (``loaded`` or ``refused``) and the rows loaded.
    """
    result = []
    for delivery in deliveries:
        delivery = delivery.where(F.col(S.SHARD_COLUMN).rlike("^[0-9]{8}$"))
        refused = spark.table(warehouse.quarantined).schema
        source = T.StructType([f for f in refused if f.name not in (S.SHARD_COLUMN, "reason", S.INGESTION_COLUMN)])
        wanted = merged(source, delivery.drop(S.SHARD_COLUMN).schema)
        have = {f.name.lower(): f for f in delivery.schema}
        columns, misfits = [F.col(S.SHARD_COLUMN)], []
        for f in wanted:
            other = have.get(f.name.lower())
            if other is None:
                columns.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            value, misfit = fitted(F.col(f"`{other.name}`"), other.dataType, f.dataType)
            columns.append(value.alias(f.name))
            misfits += [misfit] if misfit is not None else []
        bad = F.count_if(reduce(Column.__or__, misfits)) if misfits else F.lit(0)
        shards = delivery.groupBy(S.SHARD_COLUMN).agg(bad.alias("misfits")).collect()
        good = sorted(r[S.SHARD_COLUMN] for r in shards if not r["misfits"])
        result += [(check_day(r[S.SHARD_COLUMN]), "refused", 0) for r in shards if r["misfits"]]
        if not good:
            continue
        if wanted != source:
            _widen(spark, warehouse.raw, wanted)
            _widen(spark, warehouse.quarantined, wanted)
        chosen = F.col(S.SHARD_COLUMN).isin(good)
        days = ingest.replace_days(
            spark, delivery.select(columns), warehouse, {check_day(x): x for x in good}, chosen, ingested_at=ingested_at
        )
        result += [(day, "loaded", count.rows_good) for day, count in days.items()]
    return spark.createDataFrame(result, "load_date DATE, status STRING, rows_loaded BIGINT")


def _widen(spark: SparkSession, name: str, source: T.StructType) -> None:
    """Give a stored table the columns of the source beside its own ones."""
    wide = {f.name: f for f in source}
    fields = [wide.pop(f.name, f) for f in spark.table(name).schema]
    add_columns(spark, name, T.StructType(fields[:-1] + list(wide.values()) + fields[-1:]))
