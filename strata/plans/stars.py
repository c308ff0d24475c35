"""The detail star and the lake star of the same landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.config import TableConfig
from strata.plans import detail, lake, sales
from strata.session import materialize


def both_stars(landing: DataFrame, channels: DataFrame, cfg: TableConfig) -> tuple[detail.DetailStar, lake.LakeStar]:
    """Both stars, for which repeated lines are looked for only once.

    Each star reads its rows several times, so the columns it uses are stored in the shared folder.
    """
    configured, strict = sales.clean_both_ways(landing, cfg)
    silver = materialize(sales.enrich_with_channel(configured, channels).select(*lake.SILVER_COLUMNS), "silver")
    rows = materialize(strict.select(*detail.STRICT_COLUMNS), "strict")
    return (detail.build_detail_star(rows, sales.channel_lookup_clean(channels), persist=False),
            lake.build_lake_star(silver, persist=False))
