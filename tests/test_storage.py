from types import SimpleNamespace

import pytest

from tidemark.storage import (
    SharedPath,
    cache_in_scope,
    materialize,
    create_scratch_path,
    get_scratch_root,
    temporary_tables,
    tidies_up,
)


@pytest.fixture
def tidy_scratch():
    """Disable scratch cleanup, since the scratch paths here belong to a mock cluster."""


def mock_cluster_session(settings):
    """Return a mock cluster session with only the attributes needed to resolve a scratch path."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (str(create_scratch_path(session, "job")) for _ in range(2))
    assert first.startswith("hdfs:///shared/tidemark/job-")
    assert first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_path(mock_cluster_session({}), "job")


def test_write_text_overwrites_without_leaving_temp_files(spark, tmp_path):
    directory = SharedPath(spark, tmp_path) / "new"
    for text in ("first, and longer", "\N{SNOWMAN}"):
        (directory / "note").write_text(text)
        assert (directory / "note").read_text() == text
    assert directory.names("") == ["note"]


def test_create_marker_succeeds_only_once(spark, tmp_path):
    marker = SharedPath(spark, tmp_path) / "marker"
    assert marker.create_marker().exists()
    assert marker.create_marker() is None


def test_move_fails_if_target_exists(spark, tmp_path):
    source, target = (
        (SharedPath(spark, tmp_path) / name).make_folder() for name in "ab"
    )
    with pytest.raises(OSError):
        source.move_to(target)


def test_cleanup_retains_only_tables_referenced_by_result(spark):
    @tidies_up
    def filter_above_min():
        doubled_df = materialize(materialize(spark.range(3)).selectExpr("2 * id as id"))
        min_df = materialize(doubled_df.selectExpr("min(id) as least"))
        return doubled_df.filter(doubled_df["id"] > min_df.scalar())

    with temporary_tables():
        result = cache_in_scope(filter_above_min())
        assert len(get_scratch_root(spark).names("table-")) == 2
        assert result.count() == 2 and result.is_cached
    assert not get_scratch_root(spark).names("table-") and not result.is_cached
