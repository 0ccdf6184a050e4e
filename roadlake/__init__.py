"""roadlake: a PySpark lakehouse for hourly road-traffic sensor measurements.

Repeated, overlapping CSV deliveries are loaded into a raw layer with row-level
lineage (bronze), typed and quality-graded (silver), reduced to the latest
version of every hourly measurement (gold fact) and rolled up into daily KPIs
that stay additive, so coarser metrics can be derived from them exactly.
Everything runs as DataFrame operations so Catalyst plans every step.
"""

__version__ = "0.1.0"
