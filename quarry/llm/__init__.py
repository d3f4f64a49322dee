"""Jobs that prepare text for training language models.

Each module holds one operation on a table of documents (or vectors, or web captures)
and works on any DataFrame with the named columns; ``jobs`` binds the operations to
the tables of a folder.  Spark reads, partitions and joins the rows; Python code runs
inside tasks on Arrow batches and keeps no state that grows with the corpus.
"""
