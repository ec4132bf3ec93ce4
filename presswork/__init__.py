"""presswork: a Spark-native news-section classifier.

The package turns raw news stories and person-name sources into cleaned
documents, TF-IDF features, fitted classifiers and voted section labels.
Every step is a DataFrame transformation (or a pyspark.ml fit) so that it
partitions and scales with the input.

Sub-packages:

* ``sources``   -- table schemas, readers and writers.
* ``functions`` -- Column -> Column building blocks (normalisation,
  tokenising, tagging, lemmatising, Porter stemming).
* ``operators`` -- DataFrame -> DataFrame steps (corpus cleaning, name
  lists, masking, term statistics, TF-IDF, splits, metrics, voting).
* ``models``    -- classifiers over the long-form feature table.
* ``plans``     -- whole jobs that chain operators and models.
* ``streaming`` -- Structured Streaming versions of the ingest and
  scoring jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "models"]
