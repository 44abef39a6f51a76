import pytest

from boundqa.plans import archives as A
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

JOBS = {
    "archive_select": (A.archive_select, A.ARCHIVE_SELECT_SQL),
    "orphan_archives": (A.orphan_archives, A.ORPHAN_ARCHIVES_SQL),
    "duplicate_archives": (A.duplicate_archives, A.DUPLICATE_ARCHIVES_SQL),
    "misplaced_archives": (A.misplaced_archives, A.MISPLACED_ARCHIVES_SQL),
    "release_diff": (A.release_diff, A.RELEASE_DIFF_SQL),
}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_listing_job_matches_oracle_sql(spark, which, name):
    root = data_dir(which)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, root), duck(root), sql)


def test_release_diff_with_one_name_compares_neighbours(spark, scratch):
    files = [(name, path, False, size) for name, path, size in
             [("r1", "a", 1), ("r2", "a", 2), ("r2", "b", 1), ("r3", "b", 1)]]
    spark.createDataFrame(files, "release string, rel_path string, is_dir boolean, size long").write.parquet(
        f"{scratch}/release_files.parquet")
    spark.createDataFrame([], "release string, rel_path string, content binary").write.parquet(f"{scratch}/archives.parquet")

    def changes(**names):
        return {r.rel_path: r.change for r in A.release_diff(spark, scratch, **names).collect()}

    assert changes(new="r3") == changes(old="r2") == {"a": "removed", "b": "same"}
    assert changes(old="r1", new="r3") == {"a": "removed", "b": "added"}
    assert changes(new="r1") == {"a": "added"}
