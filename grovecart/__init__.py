"""grovecart: market-basket mining and decision-tree classification on Spark DataFrames.

The package turns raw exported text (basket lines, headered CSV lines, LibSVM and
numeric CSV points) and long fact tables into frequent itemsets, association rules,
encoded feature vectors, fitted decision trees, scored rows and readable tree rules.
Every step is a DataFrame-in, DataFrame-out function on ``pyspark.sql`` and
``pyspark.ml``; only model-sized data (dictionaries, tree nodes) reaches the driver.

Modules:

- ``grovecart.sources``: scans of text lines into typed rows, and writers.
- ``grovecart.functions``: column expressions shared by the operators.
- ``grovecart.operators``: itemsets, rules, encoding, splitting and trees.
- ``grovecart.plans``: end-to-end jobs over a folder of Parquet tables.
- ``grovecart.streaming``: incremental versions of those jobs.
"""

__version__ = "0.1.0"
