"""Jobs must work on a file system accessible only through Hadoop, as on a cluster."""

import uuid

import pytest

from tests.support import assert_rows_equal
from tillwise.plans import live


@pytest.mark.parametrize(
    "job", [live.stream_file_ingest, live.stream_clean_feed, live.merge_customer_totals]
)
def test_results_do_not_depend_on_file_system(spark, small_data, tmp_path, job):
    mount_table = f"cluster{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )

    result_df = job(spark, small_data, f"viewfs://{mount_table}/shared/output")

    assert_rows_equal(result_df, job(spark, small_data).collect())
    assert (tmp_path / "output").is_dir()
