"""Raw files to league table, late matches, staging views and the small silver refreshes."""

from __future__ import annotations

import datetime as dt
import json
from varzea.sources.feeds import SILVER_FEEDS, feed_path, read_feed
from varzea.sources.staging import create_staging_views

DAY = dt.datetime(2024, 1, 1)


def csv(folder, name: str, columns: str, *rows: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([columns, *rows]) + "\n")


def match(match_id: int, home: int, away: int, goals: str, loaded: str) -> str:
    return f"{match_id},71,{home},{away},,2023-05-0{match_id} 20:00:00,2023,R1, Match Finished ,,{goals},,,,,,{loaded}"


def test_views_show_rows_added_after_their_creation(spark, tiny, tmp_path):
    for feed in SILVER_FEEDS:
        read_feed(spark, tiny, feed).limit(5).coalesce(1).write.parquet(feed_path(str(tmp_path), feed))
    views = create_staging_views(spark, str(tmp_path))
    for feed, view in zip(SILVER_FEEDS, views):
        more = read_feed(spark, tiny, feed).limit(3)
        assert spark.table(view).count() == 5 and spark.table(view).dtypes == more.dtypes
        more.write.mode("append").parquet(feed_path(str(tmp_path), feed))
        assert spark.sql(f"SELECT * FROM {view}").count() == 8
