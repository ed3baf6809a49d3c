"""Test that results are deterministic when Spark recomputes lost shuffle output."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from riskloom.operators import ordering, sizing
from riskloom.plans import portfolio
from riskloom.session import build_session


def files_before_and_after_a_loss(data_dir):
    sizing.TINY_BYTES, ordering.MIN_SLICE_ROWS = -1, 2
    with build_session("local[4]", {"spark.sql.shuffle.partitions": "32"}) as spark:
        spark.sparkContext.setLogLevel("OFF")
        client_details_df = portfolio.client_files(spark, data_dir)
        rows_before = client_details_df.collect()
        [local_dir] = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
        )
        shuffle_files = Path(local_dir.getPath()).rglob("shuffle_*.data")
        largest_file = max(shuffle_files, key=lambda file: file.stat().st_size)
        largest_file.unlink()
        return rows_before, client_details_df.collect()


def test_row_numbers_are_stable_after_shuffle_file_loss(small_sample_dir):
    # Spark treats the executor with the missing file as lost, so the shared session cannot be used.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        rows_before, rows_after = pool.submit(
            files_before_and_after_a_loss, small_sample_dir
        ).result()
    assert rows_before and rows_before == rows_after
