"""chargeflow: Spark jobs for electric-vehicle charging-site feeds.

The library turns nested site snapshots (from a REST feed or a landing
folder of JSON files) into a bronze table with lineage, normalises it into
location, charging-device (EVSE) and connector tables, assigns time zones
with a distributed point-in-polygon join and publishes gold views and
reports.  Every step is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
