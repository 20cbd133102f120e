from types import SimpleNamespace

import pytest

from millrace.session import SHARED_DIR_CONFIG_KEY, resolve_output_dir, get_shared_dir


def _session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_output_dir_defaults_to_unique_path_under_shared_dir():
    cluster_session = _session("yarn", {SHARED_DIR_CONFIG_KEY: "hdfs:///shared"})
    first_dir, second_dir = (
        resolve_output_dir(cluster_session, "job", None) for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/job-")
    assert (
        resolve_output_dir(cluster_session, "job", "hdfs:///chosen") == "hdfs:///chosen"
    )


def test_cluster_session_requires_shared_dir_config():
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(_session("yarn", {}))


def test_local_session_creates_and_reuses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = _session("local[2]", {})
    assert (
        get_shared_dir(local_session)
        == get_shared_dir(local_session)
        == str(next(tmp_path.iterdir()))
    )
