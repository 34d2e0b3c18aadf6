"""reviewlens: sentiment analytics over rated review text, built on Spark SQL and pyspark.ml.

The package turns raw review records and a word lexicon into validated, scored and
labelled reviews, builds lexicon, TF-IDF and hybrid features, tunes class-weighted
logistic regression and complement naive Bayes models by cross-validation, and
reports rating distributions, model diagnostics and metric comparisons -- all as
DataFrames, so every step runs distributed.

Layout:
    sources    reading and writing tables, the JSON Lines feed, the lexicon, metric files
    functions  column expressions (tokenisers, keyed hashing, metric formulas)
    operators  DataFrame -> DataFrame building blocks (scoring, sampling, features, models)
    plans      jobs over a folder of tables: one function per report or batch job
    streaming  Structured Streaming jobs over the landing feed
"""

__version__ = "0.1.0"
