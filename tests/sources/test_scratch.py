from pathlib import Path
from types import SimpleNamespace

import pytest

from wardflow.sources.scratch import (
    LOCAL_SCRATCH_ENV_VAR,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)


def make_stub_session(
    master: str, warehouse_dir: str = "hdfs://shared/"
) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_never_falls_back_to_local_dir(master, monkeypatch):
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/local")
    assert get_shared_folder(make_stub_session(master)) == "hdfs://shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(
            make_stub_session(master, "file:/home/someone/spark-warehouse")
        )


def test_local_session_does_not_require_checkpoint_dir(monkeypatch):
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR, raising=False)
    assert get_shared_folder(make_stub_session("local[2]")) == "hdfs://shared"
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/local")
    assert get_shared_folder(make_stub_session("local[2]")) == "/local"


def test_short_lived_scratch_cleans_up_only_its_own_files(spark):
    shared_dir = Path(get_shared_folder(spark))
    long_lived_df = materialize(spark.range(3))
    paths_before = set(shared_dir.rglob("*"))
    with short_lived_scratch(spark):
        assert materialize(long_lived_df.filter("id > 0")).count() == 2
        assert set(shared_dir.rglob("*")) > paths_before
    assert set(shared_dir.rglob("*")) == paths_before
