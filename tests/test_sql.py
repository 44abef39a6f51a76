"""SQL views and functions over small archives."""

from boundqa.plans import sql
from boundqa.sources.tables import read_table
from tests.conftest import data_dir


def test_archive_health_counts_every_archive(spark):
    root = data_dir("odd")
    got = {r.release: r.archives for r in sql.register_sql(spark, root).collect()}
    archives = read_table(spark, root, "archives").select("release", "rel_path").distinct().groupBy("release").count()
    assert got == {r.release: r["count"] for r in archives.collect()}
