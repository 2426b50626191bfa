"""Text corpus preparation for language model training: filtering, deduplication, scrubbing and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that
add columns overwrite input columns of the same name and pass the rest through; operators that
return a new table ignore extra columns. Empty input produces an empty result.

The rest of the library does not depend on this package.
"""
