"""meteoscope: relate daily weather-station readings to city visitor counts on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that chain with
``df.transform``, grouped by concern:

``sources``    readers and writers for raw CSV readings, the city list, JSON Lines
               daily extracts, CSV predictions and text reports.
``functions``  column expressions: strict date parsing, id validation, white-space
               cleaning, the Student t tail and the normality statistic.
``operators``  filters, the element pivot, imputation, yearly summaries, grouped
               statistics, LOWESS, the visitor model, validation and profiling.
``plans``      end-to-end jobs and named queries that read a folder of tables.
``streaming``  Structured Streaming versions of ingestion and monitoring.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
