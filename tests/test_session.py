import pytest

from changeloom.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/ctx"


class _Session:
    def __init__(self, value, master, folder=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master, folder)


def test_setting_is_used_and_applied_to_the_context():
    s = _Session("/shared/ck/", "spark://cluster")
    assert checkpoint_root(s) == "/shared/ck"
    assert s.sparkContext.folder == "/shared/ck/ctx"


def test_local_session_without_setting_gets_a_temporary_folder():
    s = _Session(None, "local[4]")
    root = checkpoint_root(s)
    assert root.endswith("/ctx") and checkpoint_root(s) == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, "yarn"))
