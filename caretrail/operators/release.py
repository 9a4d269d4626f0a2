"""Visit data for outside study, without names, ids or dates."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.shaping import conform

ATTRIBUTES = ("city", "service_program", "intake_year")


def keyed(kind: str, column: str, secret: str) -> Column:
    """A key for each id of a kind, which only the holder of the secret can derive; null for null.

    The secret travels inside the function, because a literal would show in
    query plans and the event log.
    """
    own = hmac.new(secret.encode(), kind.encode(), hashlib.sha256).digest()

    def keys(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else hmac.digest(own, i.encode(), "sha256").hex() for i in ids.to_pylist()], pa.string())

    return F.arrow_udf(keys, "string")(F.col(column))


def shared_attributes(clients: DataFrame, k: int) -> DataFrame:
    """Each combination of client attributes with what may be told of it (``shown``); those left out are absent.

    All three attributes are shown if at least ``k`` clients share them. Of the
    others, program and year are shown if at least ``k`` share both, and nothing
    of the rest, who are left out if they are fewer than ``k``. Only the
    combinations are compared, with their numbers of clients.
    """
    groups = clients.groupBy(*ATTRIBUTES).agg(F.count("*").alias("clients"))
    rare = F.when(F.col("clients") < k, F.col("clients"))
    groups = groups.withColumn("sharing_two", F.sum(rare).over(Window.partitionBy("service_program", "intake_year")))
    level = F.when(F.col("clients") >= k, 3).when(F.col("sharing_two") >= k, 2).otherwise(0)
    groups = groups.withColumn("level", level)
    rest = groups.where("level = 0").agg(F.sum("clients").alias("rest"))
    shown = F.struct(F.when(F.col("level") == 3, F.col("city")).alias("city"),
                     *(F.when(F.col("level") >= 2, F.col(c)).alias(c) for c in ATTRIBUTES[1:]))
    return groups.crossJoin(F.broadcast(rest)).where((F.col("level") > 0) | (F.col("rest") >= k)).select(
        *ATTRIBUTES, shown.alias("shown"))


def deidentified_release(visits: DataFrame, clients: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """One row per visit of a known client, with keys for ids and days since the client's first visit for dates.

    Equal ids have equal keys in every release with the same secret.
    """
    if k < 1 or not secret:
        raise ValueError("a release needs a secret and a group size of at least one")
    people = clients.select("client_id", "city", "service_program", F.year("intake_date").alias("intake_year"))
    allowed = shared_attributes(people, k)
    same = [people[c].eqNullSafe(allowed[c]) for c in ATTRIBUTES]
    first = visits.groupBy("client_id").agg(F.min("service_date").alias("first_date"))
    told = people.join(allowed, same).select(people["client_id"], "shown").join(first, "client_id")
    return conform(visits.join(told, "client_id").select(
        keyed("client", "client_id", secret).alias("client_key"), keyed("worker", "worker_id", secret).alias("worker_key"),
        "shown.*", F.date_diff("service_date", "first_date").alias("day_number"), "service_type", "visit_status", "completed_hours"), (
        "client_key string, worker_key string, city string, service_program string, intake_year int, day_number int, "
        "service_type string, visit_status string, completed_hours decimal(5,1)"))
