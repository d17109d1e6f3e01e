import time
from pathlib import Path

from micspark.scratch import materialize, release_shuffles


def test_release_shuffles_deletes_shuffle_files_from_latest_write(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    materialize(spark.range(1000).repartition(4, "id"), "shuffled")
    new_files = list_shuffle_files() - existing_files
    release_shuffles(spark)
    deadline = time.monotonic() + 10
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.2)
    assert new_files and not new_files & list_shuffle_files()
