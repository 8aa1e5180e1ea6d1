"""The shared work folder comes from the session, and is made only when the session names none."""

import pytest

from labourcost import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed at run time")


class _Context:
    def __init__(self, master):
        self.folder = None
        self.master = master

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/context-id"


class _Session:
    def __init__(self, configured, master="local[2]"):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    assert session.shared_dir(_Session("hdfs://cluster/shared/")) == "hdfs://cluster/shared"


def test_missing_folder_is_made_once():
    s = _Session(None)
    first = session.shared_dir(s)
    assert first.endswith("/context-id")
    assert session.shared_dir(s) == first
    assert session.fresh_dir(s, "run").startswith(first + "/run-")


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_its_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(_Session(None, master))
