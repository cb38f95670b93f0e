"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* null text is treated as empty, and text is never truncated;
* an empty input produces an empty result with the usual schema;
* extra columns never affect the result. An operator that returns its input rows passes them
  through, overwriting any that share a name with a column it adds.

``queries`` applies each operator to a directory of tables. The rest of the library does not depend
on this package.
"""
