"""tabforge: table preparation and supervised learning on Spark.

The package turns delimited exports of two prediction tasks (passenger survival and house
prices), a wide 0/1 profile matrix and a two-key distance lookup into stored tables, reports,
fitted models and published predictions. Every step is a DataFrame or ``pyspark.ml`` operator
that Spark plans, partitions and shuffles; only model-sized results reach the driver.

Layout:

- ``sources``: declared schemas, file readers, catalog tables, upserts.
- ``functions``: column expressions (text parsing, recoding, rule lookups).
- ``operators``: reusable DataFrame operators (cleaning, profiling, quantiles, joins,
  ordering, features, models).
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``llm`` (optional): operators that turn raw text into training data.
- ``streaming``: Structured Streaming versions of the ingestion, profiling and scoring jobs.
"""

__version__ = "0.5.0"
