import time
from pathlib import Path

from tablewright.runtime import materialize


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    df = spark.range(1_000).repartition(3, "id")
    checkpointed_df = materialize(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert sorted(checkpointed_df.collect()) == sorted(df.collect())
