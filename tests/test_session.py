"""Where a session keeps its intermediate tables."""
from types import SimpleNamespace

import pytest

from tidemark.session import checkpoint_root, is_file


def _session(setting=None, chosen=None, master="local[2]"):
    context = SimpleNamespace(getCheckpointDir=lambda: chosen, master=master, applicationId=f"{setting}{chosen}{master}")
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: setting), sparkContext=context)


def test_work_folder_follows_the_session():
    assert checkpoint_root(_session("hdfs://a/b/")) == "hdfs://a/b"
    assert checkpoint_root(_session("/a/b", "file:/a/b/1234")) == "/a/b"
    assert checkpoint_root(_session("/a/b", "hdfs://c/1234")) == "hdfs://c/1234"
    assert checkpoint_root(_session(None, "hdfs://c/1234", "yarn")) == "hdfs://c/1234"
    own = _session()
    assert checkpoint_root(own) == checkpoint_root(own)
    for master in ("yarn", "local-cluster[2,1,1024]", "spark://host:7077"):
        with pytest.raises(ValueError):
            checkpoint_root(_session(master=master))


def test_files_and_folders_are_told_apart(spark, tmp_path):
    (tmp_path / "one").write_text("x")
    assert is_file(spark, str(tmp_path / "one")) and is_file(spark, f"file://{tmp_path}/one")
    assert not is_file(spark, str(tmp_path)) and not is_file(spark, str(tmp_path / "none"))
