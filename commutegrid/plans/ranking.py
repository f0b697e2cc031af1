"""The order in which routes add the most commuters to a core network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import with_positions


def core_route_ranking(served: DataFrame) -> DataFrame:
    """Ranks routes so that each adds the most commuters whom no route before it carries; ties go to the first route id.

    ``served`` has flows with ``commuters`` above 0 and ``routes``, all that carry them.  Flows with the same routes are
    summed first.  A route that gains more than every route with which it shares a flow comes before all of these, so what
    it adds is settled, whatever happens elsewhere.  Each round therefore picks all such routes at once, which takes few
    rounds, and sorting by the commuters added gives the ranking.
    """
    sets = (served.groupBy(F.array_sort("routes").alias("routes")).agg(F.sum("commuters").alias("commuters")).checkpoint())
    everyone = sets.agg(F.sum("commuters")).first()[0]
    left, picked = sets.filter(F.size("routes") > 0), []
    while not picked or not left.isEmpty():
        members = left.select("routes", "commuters", F.explode("routes").alias("route_id"))
        gains = members.groupBy("route_id").agg(F.sum("commuters").alias("gain"))
        leader = F.min(F.struct((-F.col("gain")).alias("loss"), "route_id")).alias("leader")
        led = members.join(gains, "route_id").groupBy("routes", "commuters").agg(leader).checkpoint()
        leads = led.select(F.explode("routes").alias("route_id"), "leader").groupBy("route_id").agg(
            F.bool_and(F.col("leader.route_id") == F.col("route_id")).alias("leads"), (-F.min("leader.loss")).alias("added_commuters"))
        picked.append(leads.filter("leads").select("route_id", "added_commuters").checkpoint())
        settled = picked[-1].select(F.col("route_id").alias("_settled"))
        left = led.join(settled, F.col("leader.route_id") == F.col("_settled"), "left_anti").select("routes", "commuters")
    order = [F.col("added_commuters").desc(), F.col("route_id").asc()]
    ranked = with_positions(reduce(DataFrame.unionByName, picked), order, "added_commuters")
    return ranked.select(F.col("position").cast("int").alias("position"), "route_id", "added_commuters",
                         (F.col("running") / F.lit(everyone)).alias("covered_share"))
