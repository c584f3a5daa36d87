import os
import tempfile

from assetlens.plans.assets import ingest_assets
from assetlens.streaming import stream_asset_feed
from tests.conftest import data_dir


def test_stream_ingest_matches_batch_and_resumes(spark):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "assets.parquet"))
    first, second = raw.randomSplit([0.6, 0.4], seed=7)
    work = tempfile.mkdtemp(prefix="feed-")
    feed, store, checkpoint = os.path.join(work, "feed"), os.path.join(work, "store"), os.path.join(work, "ckpt")
    first.write.mode("append").parquet(feed)

    stream_asset_feed(spark, feed, store, checkpoint, schema=raw.schema).awaitTermination()
    valid = spark.read.parquet(os.path.join(store, "tables", "assets_normalized"))
    assert valid.count() == ingest_assets(first)[0].count()

    second.write.mode("append").parquet(feed)
    stream_asset_feed(spark, feed, store, checkpoint, schema=raw.schema).awaitTermination()
    valid = spark.read.parquet(os.path.join(store, "tables", "assets_normalized"))
    quarantine = spark.read.parquet(os.path.join(store, "tables", "asset_quarantine"))
    expected_valid, expected_quarantine = ingest_assets(raw)
    assert valid.count() == expected_valid.count()
    assert quarantine.count() == expected_quarantine.count()
    cols = [c for c in expected_valid.columns]
    assert valid.select(*cols).exceptAll(expected_valid).count() == 0
