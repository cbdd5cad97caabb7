"""Text preprocessing for language-model training: reading, filtering, deduplication, scoring and packing.

Operators take and return DataFrames. Unless documented otherwise, null text is treated as empty,
null and duplicate ids pass through, empty input produces an empty result with the usual schema,
and output columns overwrite input columns of the same name.

Multi-pass operators materialize intermediate tables in the session's shared scratch directory, so
losing an executor only reruns its active tasks. The rest of the library does not depend on this package.
"""
