"""gustguard: fleet-wide bad-reading detection for wind-farm power series on Spark.

The library turns raw site folders (a file listing, the lines of every CSV file,
per-site metadata records and gridded forecast snapshots) into flagged power
series, per-site reports and fleet summaries. Every step is a DataFrame
transformation keyed by ``site_id``, so the whole fleet runs as one Spark plan.
"""

from gustguard.settings import Settings

__all__ = ["Settings"]
