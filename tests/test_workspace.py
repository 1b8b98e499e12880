"""Tests for intermediate storage in the shared checkpoint directory."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillroll.workspace import (
    CHECKPOINT_SETTING,
    materialise,
    scratch_space,
    shared_folder,
    run_concurrently,
)


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialise(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_defaults_to_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        shared_folder(session)
        == shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    def write_file() -> Path:
        return Path(materialise(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file, scratch_files = write_file(), []
    with scratch_space(spark):
        run_concurrently(spark, lambda: scratch_files.append(write_file()))
        assert scratch_files[0].exists()
    assert existing_file.exists() and not scratch_files[0].exists()


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: None, lambda: 1 / 0)
