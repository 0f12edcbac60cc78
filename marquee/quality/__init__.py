"""Declarative data-quality checks, suites and column profiling.

Suites are lists of ``{expectation_type, kwargs}`` in the usual
``expect_...`` vocabulary. Every check of a suite is evaluated in a single
aggregate pass over the suite's batch (plus one grouped pass per uniqueness
check), and each check becomes one result row.
"""
