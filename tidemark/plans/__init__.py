"""Jobs and reports that run operators against an input directory of exports and an output directory of stored tables.

Each subpackage's `jobs` module defines entry points of the form `job(spark, input_dir, output_dir=None, ...)` that
return a DataFrame. Its optional `steps` module contains logic shared by several jobs. Tables written to `output_dir` by
earlier jobs take precedence over the exports they were seeded from. If `output_dir` is omitted, jobs write to a
temporary directory. `as_of` is the run timestamp.

A `.sql` file next to a module defines the result of the job with the same name in DuckDB SQL; see `tidemark.plans.sql`.
"""
