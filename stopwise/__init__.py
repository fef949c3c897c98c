"""stopwise: transit schedule reliability analytics on Spark.

The package turns a published transit schedule (routes, stops, trips,
stop_times, calendar) and a feed of realtime delay reports into a stop-event
fact table, rule or model delay risk, transfer reliability, what-if schedule
edits and risk reports. Every step is a lazy DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
