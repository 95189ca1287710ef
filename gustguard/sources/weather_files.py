"""Stored per-site weather files: one wind speed and direction per timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustguard.functions.text import cell_at, csv_cells, parse_decimal, parse_local_time
from gustguard.session import materialize
from gustguard.sources.production import keep_first_line


def read_stored_weather(weather_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each site's stored weather; column 0 is the time, ``WS``/``WD`` the wind.

    ``weather_files`` holds (site_id, weather_path) of the sites to read.
    """
    headers = lines.where(F.col("line_no") == 0).select(
        F.col("path").alias("weather_path"), csv_cells(F.col("line")).alias("cells")
    )

    def index_of(name: str):
        pos = F.array_position(F.col("cells"), F.lit(name))
        return F.when(pos > 0, pos - 1).cast("int")

    layout = weather_files.join(headers, "weather_path", "left").select(
        "site_id", F.col("weather_path").alias("path"), index_of("WS").alias("ws_index"), index_of("WD").alias("wd_index")
    )
    # Stored, so that Spark knows its size and moves it rather than the lines while it is small.
    layout = materialize(layout, "weather-layouts")
    data = lines.where(F.col("line_no") >= 1).join(layout, "path")
    cells = F.col("cells")
    parsed = (
        data.select("site_id", "line_no", csv_cells(F.col("line")).alias("cells"), "ws_index", "wd_index")
        .select(
            "site_id",
            "line_no",
            parse_local_time(cell_at(cells, F.lit(0))).alias("ts"),
            F.when(F.col("ws_index").isNotNull(), parse_decimal(cell_at(cells, F.col("ws_index")))).alias("ws"),
            F.when(F.col("wd_index").isNotNull(), parse_decimal(cell_at(cells, F.col("wd_index")))).alias("wd"),
        )
    )
    return keep_first_line(parsed, ["ws", "wd"]).select("site_id", "ts", "ws", "wd")
