"""Reports over decoded track plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc

from sluicework.functions.times import to_utc_ntz
from sluicework.operators.ranking import get_first_row_per_key, get_top_n_per_group
from sluicework.storage import materialize

PLAY_KEY_COLUMNS = ("user_id", "track_id", "timestamp")


def get_distinct_plays(plays: DataFrame) -> DataFrame:
    """Drop plays with a null key column and deduplicate redelivered messages."""
    return plays.select(*PLAY_KEY_COLUMNS).dropna().distinct()


def build_daily_chart(plays: DataFrame, tracks: DataFrame, size: int = 10) -> DataFrame:
    """Return the most played tracks per UTC day. Tracks missing from the catalogue are ranked with a null name."""
    play_date = to_utc_ntz(col("timestamp")).cast("date").alias("play_date")
    daily_counts = plays.groupBy(play_date, "track_id").agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )
    # Materialize the chart so Spark knows it is small and can look up its tracks without shuffling the catalogue.
    chart = materialize(
        get_top_n_per_group(
            daily_counts, ["play_date"], [desc("plays"), "track_id"], size
        ),
        "chart",
    )
    chart_tracks = tracks.withColumnRenamed("id", "track_id").join(
        chart, "track_id", "left_semi"
    )
    enriched = chart.join(
        get_first_row_per_key(chart_tracks, "track_id", "row_no"), "track_id", "left"
    )
    return enriched.select(
        "play_date", "rank", "track_id", "name", "artists", "plays", "listeners"
    )
