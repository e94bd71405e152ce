"""distrilake: a Spark lakehouse for a consumer-goods distributor.

Raw sales, GPS delivery, inventory and CRM feeds are landed in bronze,
cleaned into silver, joined into gold and shaped into a star schema with
dashboard views, row-level security, masking and audit trails.  Every job
is a composition of DataFrame / Spark SQL operations so that Catalyst
plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
