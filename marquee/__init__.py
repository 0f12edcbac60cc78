"""marquee: a Spark warehouse for product catalogues and ratings.

Loads semi-structured product records and rating files, models them as a star
schema refreshed by key, ranks products per month, checks and profiles tables
with declarative data-quality suites, and exports the marts as CSV. Every step
is a DataFrame transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
