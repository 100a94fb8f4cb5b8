"""Declared schemas of the delivered tables.

Reading with a declared schema skips the inference pass over every file and keeps
numeric-looking text (basement area, lot frontage) as text, so cleaning decides what is a
number rather than the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

PASSENGER_FIELDS = [
    ("PassengerID", T.LongType()),
    ("Survived", T.IntegerType()),
    ("Pclass", T.IntegerType()),
    ("Name", T.StringType()),
    ("Sex", T.StringType()),
    ("Age", T.DoubleType()),
    ("SibSp", T.IntegerType()),
    ("Parch", T.IntegerType()),
    ("Ticket", T.StringType()),
    ("Fare", T.DoubleType()),
    ("Cabin", T.StringType()),
    ("Embarked", T.StringType()),
]

HOUSE_FIELDS = [
    ("Id", T.LongType()),
    ("LotFrontage", T.StringType()),
    ("LotArea", T.IntegerType()),
    ("Neighborhood", T.StringType()),
    ("Condition1", T.StringType()),
    ("OverallQual", T.IntegerType()),
    ("OverallCond", T.IntegerType()),
    ("YearBuilt", T.IntegerType()),
    ("TotalBsmtSF", T.StringType()),
    ("CentralAir", T.StringType()),
    ("GrLivArea", T.IntegerType()),
    ("PoolQC", T.StringType()),
    ("MoSold", T.IntegerType()),
    ("YrSold", T.IntegerType()),
    ("SalePrice", T.DoubleType()),
]

FLAG_COUNT = 40
METRIC_FLAG_COUNT = 7


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _without(fields, name):
    return [f for f in fields if f[0] != name]


SCHEMAS: dict[str, T.StructType] = {
    "passenger_manifest": _struct(PASSENGER_FIELDS),
    "passenger_pending": _struct(_without(PASSENGER_FIELDS, "Survived")),
    "house_sales": _struct(HOUSE_FIELDS),
    "house_listings": _struct(_without(HOUSE_FIELDS, "SalePrice")),
    "flag_matrix": _struct([("ID", T.LongType()), ("Target", T.IntegerType())]
                           + [(f"Column_{i}", T.DoubleType()) for i in range(1, FLAG_COUNT + 1)]),
    "metric_flags": _struct([("Benchmark", T.StringType())]
                            + [(f"Column_{i}", T.DoubleType())
                               for i in range(1, METRIC_FLAG_COUNT + 1)]),
    "distance_lookup": _struct([("column1", T.StringType()), ("column2", T.LongType()),
                                ("column3", T.DoubleType())]),
    "distance_probes": _struct([("ID", T.LongType()), ("column1", T.StringType()),
                                ("column2", T.LongType())]),
}


def schema_of(table: str) -> T.StructType:
    """Declared schema of a delivered table."""
    return SCHEMAS[table]


def flag_columns(count: int = FLAG_COUNT) -> list[str]:
    return [f"Column_{i}" for i in range(1, count + 1)]
