"""Jobs that prepare text corpora for language-model training.

Each module holds one job: the general operator, DataFrame in and DataFrame
out, and a ``(spark, source_dir)`` entry point that applies it to the whole
``documents`` table. Nothing else in the library imports this package.
"""
