"""Jobs over a folder of tables.

Each job takes a session and the folder holding the input tables
(``doc_records.parquet``, ``stop_words.parquet``, ``uploads.parquet``, ...)
and returns the result as a DataFrame. Jobs only wire sources to operators;
the semantics live in ``termweave.operators``.
"""
