"""DataFrame transformations for analysing invoice lines.

The name of the first parameter indicates the expected input:

- ``raw``: rows as loaded, before type casting.
- ``lines``: typed lines that still include returns, anonymous sales and duplicates.
- ``sales``: valid lines. Duplicates do not affect the result, so cleaned lines also work.
- ``clean``: the output of ``clean_sales``, or data read from a clean store.

Most are lazily evaluated. Those that reuse an intermediate result materialize it in the shared scratch
directory first, and therefore trigger Spark jobs when called.
"""
