"""tripwright: Spark-native ingest and analytics for delivered vehicle-trip files.

Raw CSV deliveries of trips (region, two WKT points, a start time and a data
source) are normalised, deduplicated per file, validated, parsed and split into
clean trips; new trips are merged into an append-only warehouse table together
with weekly per-region counts; reports answer which regions a data source
covers, which source reported most recently, and how deliveries behave.

Everything is expressed with DataFrame / SQL operators so that Catalyst plans
the work and it scales out with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
