"""basketry: review analytics and market-basket mining on Spark DataFrames.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   reading raw tables, JSON drops, CSV exports and word lists
* ``functions`` column expressions: portable hash, tokeniser, year
* ``operators`` review statistics, categories, words, partitioning,
                baskets, frequent itemsets (A-Priori, PCY, SON, sampling),
                sketches (HyperLogLog, Count-Min), similarity
* ``plans``     end-to-end jobs that read a table folder and write reports
* ``streaming`` Structured Streaming versions of the review jobs
"""

__version__ = "0.1.0"
