"""Check that shuffle files from completed jobs are deleted to free disk space."""

import time
from pathlib import Path
from riskloom.runtime import release_shuffle_files


def test_shuffle_files_of_finished_jobs_are_released(spark):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(100).repartition(3)
    shuffled_df.collect()
    new_files = list_shuffle_files() - existing_files
    del shuffled_df
    release_shuffle_files(spark)
    deadline = time.monotonic() + 10
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert new_files and not new_files & list_shuffle_files()
