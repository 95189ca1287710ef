"""The two anomaly models of the detectors, fitted per site.

* weather-aware sites: a forest over hourly (mw, ws, wd) of all complete hours;
* power-only sites: a forest over raw (mw, hour of day) of the non-null rows,
  only when a site has more than ``min_forest_rows`` of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.operators.forest import failed_groups, fit_forest, label_scores, quantile_threshold, store_scores
from gustguard.plans import reports
from gustguard.plans.fleet import Fleet
from gustguard.session import materialize, shuffled


class SiteModels:
    def __init__(self, fleet: Fleet, power_routes: tuple[str, ...] = ("ISOLATED",)):
        self.fleet = fleet
        self.power_routes = power_routes
        self.settings = fleet.settings

    @cached_property
    def hybrid_rules(self) -> DataFrame:
        return materialize(reports.hybrid_rules(self.fleet))

    @cached_property
    def _weather_features(self) -> DataFrame:
        return self.hybrid_rules.select("site_id", "hour_ts", "mw", "ws", "wd")

    @cached_property
    def _weather_nodes(self) -> DataFrame:
        s = self.settings
        return fit_forest(
            self._weather_features, "site_id", ["hour_ts"], ["mw", "ws", "wd"], s.hybrid_trees, s.max_samples, s.hybrid_seed
        )

    @cached_property
    def _weather_scores(self) -> DataFrame:
        chunk = self.settings.score_chunk_rows
        return store_scores(
            self._weather_features, self._weather_nodes, "site_id", ["hour_ts"], ["mw", "ws", "wd"], chunk, "hour_ts timestamp_ntz"
        )

    @cached_property
    def weather_failures(self) -> DataFrame:
        """site_id, error of the weather-aware sites whose model failed."""
        return failed_groups(self._weather_nodes, self._weather_scores).withColumnRenamed("group_key", "site_id")

    @cached_property
    def _weather_labels(self) -> DataFrame:
        limits = quantile_threshold(self._weather_scores, 1.0 - self.settings.contamination)
        return label_scores(self._weather_scores, limits, "site_id", ["hour_ts"])

    @property
    def weather_anomalies(self) -> DataFrame:
        """site_id, hour_ts, score, is_anomaly for every complete hour of weather-aware sites."""
        return self._weather_labels

    @property
    def _power_only(self) -> DataFrame:
        """Readings of the sites that the power-only detector covers."""
        sites = self.fleet.routes.where(F.col("route").isin(*self.power_routes)).select("site_id")
        return self.fleet.production.join(sites, "site_id", "left_semi")

    @cached_property
    def _time_of_day_features(self) -> DataFrame:
        prod = self._power_only
        eligible = self.fleet.sample_gate.where(F.col("forest_ok")).select("site_id")
        return (
            prod.where(F.col("mw").isNotNull())
            .join(eligible, "site_id", "left_semi")
            .select("site_id", "ts", "mw", F.hour("ts").cast("double").alias("hour"))
        )

    @cached_property
    def _time_of_day_nodes(self) -> DataFrame:
        s = self.settings
        s.isolated_mode()
        return fit_forest(
            self._time_of_day_features, "site_id", ["ts"], ["mw", "hour"], s.isolated_trees, s.max_samples, s.isolated_seed
        )

    @cached_property
    def _time_of_day_scores(self) -> DataFrame:
        chunk = self.settings.score_chunk_rows
        return store_scores(
            self._time_of_day_features, self._time_of_day_nodes, "site_id", ["ts"], ["mw", "hour"], chunk, "ts timestamp_ntz"
        )

    @cached_property
    def time_of_day_failures(self) -> DataFrame:
        """site_id, error of the power-only sites whose model failed."""
        if self.settings.isolated_method != "ISO_FOREST":
            return self.fleet.routes.limit(0).select("site_id", F.lit("").alias("error"))
        return failed_groups(self._time_of_day_nodes, self._time_of_day_scores).withColumnRenamed("group_key", "site_id")

    @property
    def failures(self) -> DataFrame:
        """site_id, error of every site whose model failed; all other sites are flagged as usual."""
        return self.weather_failures.union(self.time_of_day_failures)

    @cached_property
    def _time_of_day_labels(self) -> DataFrame:
        limits = quantile_threshold(self._time_of_day_scores, 1.0 - self.settings.contamination)
        return label_scores(self._time_of_day_scores, limits, "site_id", ["ts"])

    @property
    def time_of_day_anomalies(self) -> DataFrame:
        """site_id, ts, score, is_anomaly for every reading of power-only sites."""
        prod = self._power_only.select("site_id", "ts")
        if self.settings.isolated_method != "ISO_FOREST":
            return prod.select("site_id", "ts", F.lit(None).cast("double").alias("score"), F.lit(False).alias("is_anomaly"))
        labels = self._time_of_day_labels
        return prod.join(shuffled(labels), ["site_id", "ts"], "left").select(
            "site_id", "ts", "score", F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly")
        )

    @property
    def model_nodes(self) -> DataFrame:
        """Node tables of both forests, one row per (model, site, tree, node)."""
        weather = self._weather_nodes.withColumn("model", F.lit("weather"))
        parts = [weather]
        if self.settings.isolated_method == "ISO_FOREST":
            parts.append(self._time_of_day_nodes.withColumn("model", F.lit("time_of_day")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(
            "model", F.col("group_key").alias("site_id"), "tree", "node", "depth", "feature", "split",
            "left", "right", "size", "sample_size",
        )

    @cached_property
    def hybrid_hourly_frame(self) -> DataFrame:
        from gustguard.plans.detect import hybrid_macro

        return materialize(hybrid_macro(self.hybrid_rules, self.weather_anomalies))
