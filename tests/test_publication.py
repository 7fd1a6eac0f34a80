"""Publishing a month: what is compared, and what readers see if a run fails or disagrees."""

import pytest
from pyspark.sql import functions as F

from brandpulse import jobs
from brandpulse.plans import publication
from brandpulse.plans.publication_sql import PUBLISH_MONTH_SQL
from brandpulse.sources import storage
from brandpulse.sources.sinks import read_csv
from tests.compare import assert_same


def test_only_whole_and_agreeing_outputs_are_published(spark, small_dir, duck_small, monkeypatch):
    target = storage.dataset_dir(spark, small_dir, "published", "20261001-20261031")
    assert_same(jobs.publish_month(spark, small_dir), duck_small, PUBLISH_MONTH_SQL)
    first = publication.published_folder(spark, target)
    names = {"Overview-20261001-20261031.csv", "Medium-20261001-20261031.csv", "Pages-20261001-20261031.csv", "feed", "quarantine", "comparison"}
    assert set(storage.list_names(spark, first)) == names
    assert {r[0] for r in read_csv(spark, f"{first}/feed").select("Data Type").distinct().collect()} == {"Website"}
    assert spark.read.parquet(f"{first}/quarantine").where("reason is null").isEmpty()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(publication, "write_feed", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.publish_month(spark, small_dir)
    assert publication.published_folder(spark, target) == first

    real = publication._write_reports

    def lose_desktop(*args):
        written = real(*args)
        return written | {"medium": written["medium"].where(F.col("Device") != "desktop")}

    with monkeypatch.context() as patched:
        patched.setattr(publication, "_write_reports", lose_desktop)
        assert not jobs.publish_month(spark, small_dir).where("not agrees").isEmpty()
    assert publication.published_folder(spark, target) == first

    assert_same(jobs.publish_month(spark, small_dir), duck_small, PUBLISH_MONTH_SQL)
    assert publication.published_folder(spark, target) != first
