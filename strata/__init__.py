"""strata: a Spark-native bronze/silver/gold lake for question-and-answer site data.

Raw posts and votes arrive as yearly Parquet slices.  The library loads them into a
bronze layer, cleans and deduplicates them into keyed silver tables, and aggregates
votes per post and month into a gold table, together with the profiling, reconciliation
and streaming jobs a data team needs around that flow.  Every step is a lazy Spark
DataFrame plan built from built-in expressions.
"""

__version__ = "0.1.0"
