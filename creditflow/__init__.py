"""creditflow: Spark-native cleaning, quarantine and credit scoring of consumer-loan feeds.

Four raw feeds (members, loans, repayments, credit history) arrive as text.
The library types and cleans them, quarantines members whose records are
ambiguous, publishes trusted tables and grades every scorable loan from A to F
with a configurable weighted scorecard.  Everything is expressed with
DataFrame / SQL built-ins so Catalyst can prune, push down and code-generate.

Layout:

* ``sources``   typed scans of the feeds, CSV round trips, writers, catalog tables
* ``functions`` column-level parsers and scorecard rules (pure ``Column`` builders)
* ``operators`` reusable ``DataFrame -> DataFrame`` steps (cleaning, dedup, quality, ranking)
* ``plans``     the lending recipes, analytics and the publication run, plus the
                named jobs taking ``(spark, tables_dir)``
* ``streaming`` Structured Streaming versions of cleaning, quarantine, scoring and landing counts
"""

__version__ = "0.1.0"
