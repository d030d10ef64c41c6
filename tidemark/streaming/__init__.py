"""Structured Streaming versions of the batch jobs, which keep stored tables up to date as export files arrive.

Late rows are not dropped by default, so each stream matches its batch job's output over the rows processed so far.
"""
