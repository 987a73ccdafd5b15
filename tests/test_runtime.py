from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyway.runtime.files import ClusterPath
from tallyway.runtime.parallel import run_concurrently
from tallyway.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    get_shared_folder,
)


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    (shared_dir / "of-another-job").touch()
    paths_before = set(shared_dir.iterdir())
    with ScratchFolder(spark) as scratch:
        materialised_df, metrics = scratch.keep_measured(
            spark.range(5), total=F.sum("id")
        )
        assert metrics == {"total": 10} and materialised_df.count() == 5
        assert all(str(shared_dir) in file for file in materialised_df.inputFiles())
    assert set(shared_dir.iterdir()) == paths_before


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_move_does_not_overwrite_existing_file(spark, tmp_path: Path):
    source, destination = (ClusterPath(spark, str(tmp_path)) / name for name in "ab")
    source.write_text("é")
    destination.write_text("kept")
    with pytest.raises(OSError, match="could not move"):
        source.move_to(destination)
    assert (source.read_text(), destination.read_text()) == ("é", "kept")


def test_run_concurrently_raises_only_after_all_actions_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(9).count())
        )
    assert row_counts == [9]
