"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* other columns are ignored, regardless of their names;
* null text is treated as an empty string, and text is never truncated;
* rows with a null ``doc_id`` cannot be referenced and are dropped;
* duplicate rows are treated as separate documents, each with its own output row;
* empty input produces an empty result with the usual output schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its in-flight tasks.
"""
