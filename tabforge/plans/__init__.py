"""End-to-end jobs. Each job is a function of ``(spark, data_dir, ...)`` that reads the
delivered tables from ``data_dir`` and returns a DataFrame.

- ``passengers``: survival preparations and passenger reports.
- ``survival``: the tuned boosted-tree survival model and its reports.
- ``ingest``: raw loads, keyed upserts and the missing-value report.
- ``houses``: basement parsing, category maps, scaling and price summaries.
- ``price``: the tuned elastic-net price model and its reports.
- ``flags``: profiles, conversions and chi-square selection on the 0/1 matrix.
- ``lookup``: two-key distance enrichment.
"""
