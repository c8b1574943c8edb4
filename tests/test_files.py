"""Where jobs keep their own folders."""

from __future__ import annotations

from sluice.sources import files as fsutil


def test_checkpoint_root_reads_the_session(spark):
    assert fsutil.checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_checkpoint_root_falls_back_to_the_warehouse(spark, scratch):
    registered = []

    class Conf:
        def get(self, key, default=None):
            if key == "spark.checkpoint.dir":
                return None
            if key == "spark.sql.warehouse.dir":
                return scratch + "/warehouse"
            return spark.conf.get(key, default)

    class Unset:
        def isDefined(self):
            return False

    class Context:
        def sc(self):
            return self

        def getCheckpointDir(self):
            return Unset()

    class SparkContext:
        _jsc = Context()

        def setCheckpointDir(self, path):
            registered.append(path)

    class Session:
        conf = Conf()
        sparkContext = SparkContext()
        _jvm = spark._jvm
        _jsc = spark._jsc

    root = fsutil.checkpoint_root(Session())
    assert root.endswith("/warehouse/_sluice_checkpoints")
    assert root.startswith("file:")
    assert registered == [root]


def test_fresh_dirs_are_new(spark):
    assert fsutil.fresh_dir(spark, "a") != fsutil.fresh_dir(spark, "a")
