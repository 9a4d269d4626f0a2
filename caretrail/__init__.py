"""caretrail: batch analytics for funded home-care services on Apache Spark.

The library reads raw extracts of clients, workers, funders, funding
allocations, service visits, claims and reconciliation exceptions; checks
their quality; splits valid from rejected rows; keeps a star schema current
through repeatable merges; reports on funding use, claim outcomes, worker
capacity, documentation delays and exception aging; and ranks claims for
manual review with an MLlib logistic regression.

Every operator is a function from Spark DataFrames to a lazy DataFrame, so
Catalyst plans the whole query and the work scales out with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
