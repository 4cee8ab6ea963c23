"""Tests that Spark session settings propagate to the filesystem clients used for task writes.

All hosts and credentials are fake, and each remote store is stubbed with a local directory.
"""

import pickle

import pytest
from pyarrow import fs

from polypin.sources.shapefiles.writer import get_file_access

SETTINGS = {
    "fs.s3a.access.key": "general-key",
    "fs.s3a.secret.key": "general-secret",
    "fs.s3a.endpoint": "store.example:9000",
    "fs.s3a.endpoint.region": "north",
    "fs.s3a.bucket.maps.access.key": "maps-key",
    "fs.s3a.bucket.maps.path.style.access": "true",
    "fs.s3a.bucket.maps.connection.ssl.enabled": "false",
    "dfs.nameservices": "lake",
}


@pytest.fixture
def write(spark, configure, monkeypatch, tmp_path):
    """Provide a function that writes a file as a task would and returns the connection args."""
    for name, value in SETTINGS.items():
        configure(name, value)

    def write_file(fs_class_name, path):
        calls = []

        def fake_filesystem(*args, **kwargs):
            calls.append((args, kwargs))
            return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())

        with monkeypatch.context() as patch:
            patch.setattr(fs, fs_class_name, fake_filesystem)
            pickle.loads(pickle.dumps(get_file_access(spark, path))).write(
                path, b"content"
            )
        return calls[0]

    return write_file


@pytest.mark.parametrize(
    "bucket, own",
    [
        (
            "maps",
            {
                "access_key": "maps-key",
                "force_virtual_addressing": False,
                "scheme": "http",
            },
        ),
        ("other", {"access_key": "general-key", "force_virtual_addressing": True}),
    ],
)
def test_per_bucket_settings_override_global_settings(write, tmp_path, bucket, own):
    _, options = write("S3FileSystem", f"s3a://{bucket}/layer/a.shp")
    endpoint_options = {"endpoint_override": "store.example:9000", "region": "north"}
    assert options == {"secret_key": "general-secret", **endpoint_options, **own}
    assert fs.S3FileSystem(**options).region == "north"
    assert (tmp_path / bucket / "layer/a.shp").read_bytes() == b"content"


@pytest.mark.parametrize(
    "authority, place", [("lake", ("lake", 0)), ("node:90", ("node", 90))]
)
def test_hdfs_client_receives_only_dfs_settings(write, tmp_path, authority, place):
    host_and_port, options = write(
        "HadoopFileSystem", f"hdfs://{authority}/layer/a.shp"
    )
    assert host_and_port == place
    assert options["extra_conf"]["dfs.nameservices"] == "lake"
    assert all(name.startswith("dfs.") for name in options["extra_conf"])
    assert (tmp_path / "layer/a.shp").read_bytes() == b"content"
