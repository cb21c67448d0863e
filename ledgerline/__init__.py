"""ledgerline: multi-label classification of budget lines on Spark.

The package classifies school-district budget lines into nine label groups
from their free text and two numbers.  Every step is a Spark job over
DataFrames: CSV ingest of district uploads, label cleaning against a
catalog, exact-size label-aware sampling and splitting, text tokenizing and
bag-of-words features, per-class logistic regression and random forests,
scoring from stored coefficient tables, and evaluation metrics.

Sub-packages:

* ``sources``   - reading tables and CSV text (uploads, files), writing CSV.
* ``functions`` - column expressions: label cleaning, text, numbers, hashing.
* ``operators`` - DataFrame -> DataFrame building blocks (labels, sampling,
  vocabulary, features, scoring, metrics, profiling).
* ``models``    - per-class logistic regression and random forests.
* ``plans``     - end-to-end jobs that chain the operators.
* ``streaming`` - Structured Streaming ingest and scoring.
"""

__all__ = ["schema"]
