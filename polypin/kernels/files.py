"""Read and write individual files from inside a task, on any file system that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Mapping

from pyarrow import fs

_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.S
)
_S3_SCHEMES = ("s3", "s3a", "s3n")

# Prefixes of the Hadoop config keys that ``FileSystemClient`` uses, by URI scheme.
SETTING_PREFIXES = {"hdfs": "dfs.", **dict.fromkeys(_S3_SCHEMES, "fs.s3a.")}

# Maps Hadoop S3A config keys to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class FileSystemClient:
    """Access files by fully qualified Hadoop path, caching one connection per file system.

    HDFS and S3 connections are configured from the Hadoop ``settings``. Arrow falls back to the
    environment for anything that is not set.
    """

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._settings = dict(settings or {})
        self._roots: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def read(self, path: str, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes from ``offset``, stopping at the end of the file."""
        filesystem, resolved_path = self._locate(path)
        with filesystem.open_input_file(resolved_path) as file:
            available = min(length, file.size() - offset)
            return file.read_at(available, offset) if available > 0 else b""

    def head(self, path: str, length: int) -> bytes | None:
        """Read up to ``length`` bytes from the start of a file; return None if it doesn't exist."""
        try:
            return self.read(path, 0, length)
        except FileNotFoundError:
            return None

    def write(self, path: str, content: bytes) -> None:
        """Write to a hidden temp file and rename it, so a failed task leaves no partial output."""
        filesystem, resolved_path = self._locate(path)
        parent_dir = posixpath.dirname(resolved_path)
        filesystem.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        filesystem.move(temp_path, resolved_path)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        parts = _QUALIFIED_PATH.fullmatch(path)
        root = parts["scheme"], parts["authority"] or ""
        if root not in self._roots:
            self._roots[root] = self._connect(*root)
        filesystem, prefix = self._roots[root]
        return filesystem, prefix.rstrip("/") + parts["path"]

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        """Connect to a file system and return it with its path prefix."""
        if scheme in _S3_SCHEMES:
            return fs.S3FileSystem(**self._s3_options(authority)), authority
        if scheme == "hdfs":
            host, _, port = authority.partition(":")
            return (
                fs.HadoopFileSystem(host, int(port or 0), extra_conf=self._settings),
                "",
            )
        return fs.FileSystem.from_uri(f"{scheme}://{authority}/")

    def _s3_options(self, bucket: str) -> dict[str, str | bool]:
        """Build Arrow's S3 options. As in Hadoop, per-bucket settings override global ones."""

        def get_setting(name: str) -> str:
            default = self._settings.get(f"fs.s3a.{name}", "")
            return self._settings.get(f"fs.s3a.bucket.{bucket}.{name}", default)

        options = {
            option: get_setting(name)
            for name, option in _S3_OPTIONS.items()
            if get_setting(name)
        }
        if get_setting("connection.ssl.enabled").lower() == "false":
            options["scheme"] = "http"
        if "endpoint_override" in options:
            options["force_virtual_addressing"] = (
                get_setting("path.style.access").lower() != "true"
            )
        elif "region" not in options:
            options["region"] = fs.resolve_s3_region(bucket)
        return options
