import pyarrow.fs as pafs

from irisvec.sources.storage import open_storage


def test_spark_uris(tmp_path):
    for uri in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        storage, path = open_storage(uri)
        assert storage.get_file_info(path).type == pafs.FileType.Directory
    storage, path = open_storage("file:/a%20b/c")
    assert path == "/a b/c"


def test_s3a_is_read_as_s3(monkeypatch):
    seen = []
    real = pafs.FileSystem

    class Recorded:
        @staticmethod
        def from_uri(uri):
            seen.append(uri)
            return real.from_uri("file:///")

    monkeypatch.setattr(pafs, "FileSystem", Recorded)
    open_storage("s3a://bucket/folder")
    assert seen == ["s3://bucket/folder"]
