"""Ready-to-run queries. Each takes a session and the input directory, and returns a DataFrame.

A plan reads and validates its inputs, calls a report, job or model, and publishes the result where
required. Additional parameters are keyword-only; omitted dates are derived from the UTC clock and
`defaults`. A plan that persists output writes under `output_dir`, or to a new directory in
`spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries for the tests.
"""
