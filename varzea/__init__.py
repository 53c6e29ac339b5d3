"""varzea: a football-league warehouse built on Apache Spark.

Cleaned feeds of tournaments, teams, stadiums, players, matches and in-match
events are turned into a star schema (four dimensions, two facts and a league
table), checked with declarative data-quality rules, and analysed with a set of
reports.  Every job is a DataFrame plan: Catalyst and Tungsten do the work.

Layout:

* ``functions``  column expressions: surrogate keys, match outcomes, cleaning.
* ``operators``  reusable DataFrame operators: current-row selection, skew-safe
  ranking, side unpivoting, keyed upserts, quality rules.
* ``sources``    feed readers, the versioned gold table store, raw file landing,
  clustering rewrites.
* ``plans``      the warehouse models and reports, one function per job.
* ``streaming``  Structured Streaming versions of the event and standings loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
