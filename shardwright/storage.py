"""Access to a folder or bucket prefix from inside Spark tasks.

Spark's built-in file sources skip hidden and empty files and offer no control over output file
names, so jobs access individual files through Arrow file systems instead.
"""

from __future__ import annotations

import ctypes
import errno
import fcntl
import io
import itertools
import math
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext, suppress
from functools import cached_property
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

from shardwright.buckets import PageLister, get_page_lister

_REMOTE_URI_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*):(?=/)(?://([^/]*))?(.*)", re.DOTALL
)
_FILE_SCHEME_PATTERN = re.compile(r"\Afile:(//(?=/))?", re.IGNORECASE)
_OBJECT_STORE_SCHEMES = ("s3:", "s3a:", "gs:", "gcs:", "abfs:", "abfss:")
_WRITE_BUFFER_BYTES = 1 << 18
_UNREADABLE_FILE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)
_LOCK_UNSUPPORTED_ERRNOS = (errno.ENOLCK, errno.ENOSYS, errno.EOPNOTSUPP)

Connector = Callable[[str], tuple[fs.FileSystem, str]]

# Arrow commits an upload when its stream is garbage collected, so keep failed uploads referenced.
# The extra refcount keeps them alive even during interpreter shutdown.
_unfinished_uploads: set[BinaryIO] = set()
ctypes.pythonapi.Py_IncRef(ctypes.py_object(_unfinished_uploads))


def _is_safe_relative_path(rel_path: str) -> bool:
    """Check that a path stays under its root. Paths come from input data and are untrusted."""
    return "\0" not in rel_path and {"", ".", ".."}.isdisjoint(rel_path.split("/"))


class Entry(NamedTuple):
    """An entry in a folder listing. ``modified_micros`` is microseconds since the Unix epoch.

    A file has no size until its metadata is loaded; use :meth:`Folder.stat` to load it.
    """

    rel_path: str
    is_folder: bool
    size_bytes: int | None = None
    modified_micros: int | None = None


class Folder:
    """A mounted directory, or a URI such as ``gs://bucket/captures``. Paths are treated literally.

    ``connect`` resolves a URI to an Arrow file system and path, and is called in every task. Pass
    it for credentials or endpoints that ``FileSystem.from_uri`` cannot discover. With a custom
    connector, paginated listing also requires a ``pager`` with the same access.
    """

    def __init__(
        self,
        location: Location,
        connect: Connector | None = None,
        pager: PageLister | None = None,
    ):
        if isinstance(location, Folder):
            connect = connect or location._connect
            pager = pager or location._pager
            location = location.uri
        self._connect = connect
        self._pager = pager
        location_str = os.fspath(location or "")
        if not location_str:
            raise ValueError("a folder or bucket location is required")
        location_str = _FILE_SCHEME_PATTERN.sub("", location_str)
        remote_match = _REMOTE_URI_PATTERN.fullmatch(location_str)
        self.is_mounted = remote_match is None
        if remote_match:
            self._origin = f"{remote_match[1].lower()}://{remote_match[2] or ''}"
            self._path = "".join(
                f"/{part}" for part in remote_match[3].split("/") if part
            )
        else:
            self._origin = "file://"
            self._path = os.path.abspath(location_str)

    def __str__(self) -> str:
        return self._path if self.is_mounted else self.uri

    def __reduce__(self):
        return Folder, (self.uri, self._connect, self._pager)

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self._connect, self._pager)

    @property
    def uri(self) -> str:
        """The location as a URI for Spark writers."""
        return self._origin + self._path

    @property
    def glob(self) -> str:
        """The URI with glob metacharacters escaped, for Spark readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.is_mounted:
            return fs.LocalFileSystem(), self._path
        connect = self._connect or fs.FileSystem.from_uri
        return connect(self._origin.replace("s3a://", "s3://") + quote(self._path))

    @property
    def filesystem(self) -> fs.FileSystem:
        return self._connection[0]

    @property
    def is_object_store(self) -> bool:
        return self._origin.startswith(_OBJECT_STORE_SCHEMES)

    @cached_property
    def pager(self) -> PageLister | None:
        """The paginated lister for this location, or None if unavailable."""
        if self._pager or self._connect:
            return self._pager
        return get_page_lister(self._origin.partition(":")[0])

    def shares_store_with(self, other: Folder) -> bool:
        """Check whether both folders share a bucket or server, allowing server-side moves."""
        return not self.is_mounted and self._origin == other._origin

    def path(self, rel_path: str = "") -> str:
        """Resolve ``rel_path`` to its full path on :attr:`filesystem`."""
        base = self._connection[1]
        return f"{base}/{rel_path}" if rel_path else base

    def exists(self) -> bool:
        if self.pager and not self.is_empty():
            return True
        return self.filesystem.get_file_info(self.path()).type == fs.FileType.Directory

    def is_empty(self) -> bool:
        if self.pager:
            return not any(self.pages())
        return not self.exists() or next(self.entries(), None) is None

    def pages(self, start_after: str = "") -> Iterator[list[Entry]]:
        """Yield pages of a recursive object listing in key order, starting after ``start_after``.

        Empty pages are skipped. Keys that end in a slash are directory markers.
        """
        prefix = f"{self._path}/"[1:]
        last_key = prefix + start_after
        for page in self.pager(self._origin.partition("://")[2], prefix, last_key):
            entries = []
            for key, *metadata in page:
                if key <= last_key or not key.startswith(prefix):
                    raise OSError(
                        f"{self} listed {key!r} out of order, after {last_key!r}"
                    )
                entries.append(Entry(key[len(prefix) :], key.endswith("/"), *metadata))
                last_key = key
            if entries:
                yield entries

    def entries(
        self, rel_path: str = "", max_stats: float = math.inf
    ) -> Iterator[Entry]:
        """List the files and folders directly inside ``rel_path``, including hidden and empty ones.

        Mounted folders are listed lazily. They need one ``stat`` call per file size, so files
        after the first ``max_stats`` entries are returned without a size.
        """
        if self.is_mounted:
            return self._mounted_entries(rel_path, max_stats)
        return self._remote_entries(rel_path)

    def _mounted_entries(self, parent: str, max_stats: float) -> Iterator[Entry]:
        with os.scandir(self.path(parent).encode()) as dir_entries:
            for index, dir_entry in enumerate(dir_entries):
                rel_path = posixpath.join(
                    parent, dir_entry.name.decode(errors="backslashreplace")
                )
                if dir_entry.is_dir(follow_symlinks=False):
                    yield Entry(rel_path, True)
                elif dir_entry.is_file():
                    yield (
                        self.stat(rel_path)
                        if index < max_stats
                        else Entry(rel_path, False)
                    )

    def stat(self, rel_path: str) -> Entry:
        """Return the entry for a file in a mounted folder. Missing files are reported as empty."""
        try:
            stat = os.stat(self.path(rel_path).encode())
        except _UNREADABLE_FILE_ERRORS:
            return Entry(rel_path, False, 0, 0)
        return Entry(rel_path, False, stat.st_size, stat.st_mtime_ns // 1000)

    def _remote_entries(self, parent: str) -> Iterator[Entry]:
        for file_info in self.filesystem.get_file_info(
            fs.FileSelector(self.path(parent))
        ):
            rel_path = posixpath.join(parent, file_info.base_name)
            if file_info.is_file:
                yield Entry(
                    rel_path, False, file_info.size, (file_info.mtime_ns or 0) // 1000
                )
            else:
                yield Entry(rel_path, True)

    def open(self, rel_path: str) -> BinaryIO | None:
        """Open a file for random access, or return None if it is missing or access is denied.

        Other errors may be transient, so they propagate and let Spark retry the task.
        """
        if not _is_safe_relative_path(rel_path):
            return None
        try:
            if self.is_mounted:
                return open(self.path(rel_path).encode(), "rb")
            return self.filesystem.open_input_file(self.path(rel_path))
        except OSError as error:
            if (
                isinstance(error, _UNREADABLE_FILE_ERRORS)
                or error.errno == errno.ENAMETOOLONG
            ):
                return None
            raise

    def read(
        self, rel_path: str, offset: int = 0, length: int | None = None
    ) -> bytes | None:
        """Read a file or a byte range of it. Return None in the same cases as :meth:`open`."""
        file = self.open(rel_path)
        if file is None:
            return None
        with file:
            file.seek(offset)
            return file.read(length)

    def new_sibling(self, name: str) -> Folder | None:
        """Create a sibling folder whose files can be renamed into this one, or return None."""
        resolved_path = os.path.realpath(self._path) if self.is_mounted else self._path
        if (
            not resolved_path
            or self.is_object_store
            or self.is_mounted
            and os.path.ismount(resolved_path)
        ):
            return None
        sibling = Folder(
            self._origin + posixpath.join(posixpath.dirname(resolved_path), name),
            self._connect,
        )
        try:
            sibling.filesystem.create_dir(sibling.path())
        except OSError:
            return None
        return sibling


Location = str | os.PathLike | Folder


class MultiRootFolder:
    """Reads files from multiple folders by full path, in the form ``<root name>/<rel_path>``."""

    def __init__(self, folders: Mapping[str, Folder]):
        self._folders = {f"{name}/": folder for name, folder in folders.items()}
        self.is_mounted = all(folder.is_mounted for folder in folders.values())

    def read(self, path: str, length: int | None = None) -> bytes | None:
        for prefix, folder in self._folders.items():
            if path.startswith(prefix):
                if (
                    content := folder.read(path.removeprefix(prefix), 0, length)
                ) is not None:
                    return content
        return None


class Publisher:
    """Writes each file to an output folder atomically.

    Each task attempt stages its files (drafts) under unique names, so retries and speculative
    execution are idempotent: they overwrite a file with identical bytes.
    """

    def __init__(self, output: Folder, staging: Folder):
        self._output = output
        self._staging = staging
        self._serials = itertools.count()

    def __reduce__(self):
        return type(self), (self._output, self._staging)

    @cached_property
    def _own_folder(self) -> str:
        name = uuid.uuid4().hex
        self._staging.filesystem.create_dir(self._staging.path(name))
        return name

    def put(self, rel_path: str, content: bytes) -> None:
        """Publish a file from in-memory bytes."""
        self._copy_in(io.BytesIO(content), rel_path)

    @contextmanager
    def creating(self, rel_path: str) -> Iterator[BinaryIO]:
        """Yield an output stream that is published as ``rel_path`` if the block succeeds.

        Object stores need no staging file, since an upload is not visible until it completes.
        """
        target = self._target(rel_path)
        if self._output.is_object_store:
            upload = _open_output_stream(self._output, target)
            _unfinished_uploads.add(upload)
            yield upload
            upload.close()
            _unfinished_uploads.remove(upload)
        else:
            draft, stream = self.new_draft()
            with stream:
                yield stream
            self._move(self._staging.path(draft), target)

    def _copy_in(self, source: BinaryIO, rel_path: str) -> None:
        with self.creating(rel_path) as stream:
            shutil.copyfileobj(source, stream, _WRITE_BUFFER_BYTES)

    def new_draft(self) -> tuple[str, BinaryIO]:
        """Create an unpublished staging file and return its name and open output stream."""
        draft = f"{self._own_folder}/{next(self._serials)}.part"
        return draft, _open_output_stream(self._staging, self._staging.path(draft))

    def draft_of(self, content: bytes) -> str:
        draft, stream = self.new_draft()
        with stream:
            stream.write(content)
        return draft

    def is_published(self, draft: str, rel_path: str) -> bool:
        draft_info = self._staging.filesystem.get_file_info(self._staging.path(draft))
        target_info = self._output.filesystem.get_file_info(self._target(rel_path))
        return target_info.is_file and not draft_info.is_file

    def publish(self, draft: str, rel_path: str) -> None:
        """Move a closed staging file to ``rel_path``. Any task can do this, not just its writer."""
        self._move(self._staging.path(draft), self._target(rel_path))

    def _target(self, rel_path: str) -> str:
        if not _is_safe_relative_path(rel_path):
            raise ValueError(
                f"{rel_path!r} is not a plain path below the output folder"
            )
        return self._output.path(rel_path)

    def _move(self, draft: str, target: str) -> None:
        if not self._output.is_object_store:
            self._output.filesystem.create_dir(posixpath.dirname(target))
        self._output.filesystem.move(draft, target)


class _MountedPublisher(Publisher):
    def _move(self, draft: str, target: str) -> None:
        # Cross-directory renames contend for a single lock per file system; hard links do not.
        try:
            os.link(draft.encode(), target.encode())
        except OSError:
            super()._move(draft, target)
        else:
            os.unlink(draft.encode())


class _CopyingPublisher(Publisher):
    """Publishes by copying, for staging files that cannot be moved into the output."""

    def publish(self, draft: str, rel_path: str) -> None:
        with self._staging.filesystem.open_input_file(
            self._staging.path(draft)
        ) as source:
            self._copy_in(source, rel_path)
        self._staging.filesystem.delete_file(self._staging.path(draft))


class _CopyAndRenamePublisher(_CopyingPublisher):
    """Copies to a hidden temp file in the output and renames it, e.g. for a mount point.

    The temp name is derived from the target path, so the next writer reuses any file left by a
    killed run. The file is guarded by a lock that is released when its holder exits. An attempt
    that cannot acquire the lock writes to a unique name in ``overflow``, a hidden folder that is
    removed at the end of the run.

    If locks are not enforced across hosts, attempts share the temp file: they write identical
    bytes and never truncate each other's data. An attempt that finds the file already published
    by another fails, without touching any new file at the temp path.
    """

    def __init__(self, output: Folder, staging: Folder, overflow: Folder):
        super().__init__(output, staging)
        self._overflow = overflow

    def __reduce__(self):
        return type(self), (self._output, self._staging, self._overflow)

    @contextmanager
    def creating(self, rel_path: str) -> Iterator[BinaryIO]:
        target = self._target(rel_path)
        target_dir = posixpath.dirname(target)
        self._output.filesystem.create_dir(target_dir)
        temp_path = f"{target_dir}/.{uuid.uuid5(uuid.NAMESPACE_URL, rel_path).hex}.part"
        with (
            _open_locked(temp_path.encode())
            if self._output.is_mounted
            else nullcontext()
        ) as stream:
            if stream is None:
                self._output.filesystem.create_dir(self._overflow.path())
                temp_path = self._overflow.path(f"{uuid.uuid4().hex}.part")
            with stream or _open_output_stream(self._output, temp_path) as file:
                yield file
                if stream:
                    stream.truncate()
                    _require_same_file(stream, temp_path.encode())
            self._output.filesystem.move(temp_path, target)


def _open_output_stream(folder: Folder, path: str) -> BinaryIO:
    if folder.is_mounted:
        return open(path.encode(), "wb")
    return folder.filesystem.open_output_stream(path, None, _WRITE_BUFFER_BYTES)


@contextmanager
def _open_locked(path: bytes) -> Iterator[BinaryIO | None]:
    """Open or create a file for writing without truncating it. Yield None if locking fails.

    The lock is held until the block exits, even if the stream is closed earlier. If the block
    raises, the file is deleted if this call created it.
    """
    fd, is_new = _open_without_truncating(path)
    with open(fd, "wb") as lock_file:
        try:
            fcntl.flock(lock_file, fcntl.LOCK_EX | fcntl.LOCK_NB)
            # The previous lock holder may have published the file since it was opened.
            _require_same_file(lock_file, path)
            stream = open(os.dup(fd), "wb")
        except OSError as error:
            stream = None
            if is_new and error.errno in _LOCK_UNSUPPORTED_ERRNOS:
                os.unlink(path)
        try:
            yield stream
        except BaseException:
            if is_new and stream:
                with suppress(OSError):
                    _require_same_file(lock_file, path)
                    os.unlink(path)
            raise


def _open_without_truncating(path: bytes) -> tuple[int, bool]:
    """Return a writable file descriptor and whether this call created the file."""
    while True:
        with suppress(FileExistsError):
            return os.open(path, os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o666), True
        with suppress(FileNotFoundError):
            return os.open(path, os.O_WRONLY | os.O_NOFOLLOW), False


def _require_same_file(file: BinaryIO, path: bytes) -> None:
    if not os.path.samestat(os.fstat(file.fileno()), os.stat(path)):
        raise FileNotFoundError(f"{os.fsdecode(path)} now belongs to another attempt")


@contextmanager
def publishing(output: Location, shared: Folder | None = None) -> Iterator[Publisher]:
    """Yield a :class:`Publisher` with a new staging folder, which is deleted on exit.

    The staging folder is always outside the output, so a killed run leaves no staging files there.
    It is created next to the output or, for a bucket or mount point, under ``shared``. Callers
    that do not create staging files themselves can omit ``shared``.
    """
    output_dir = Folder(output)
    staging_name = f".staging-{uuid.uuid4().hex}"
    output_dir.filesystem.create_dir(output_dir.path())
    sibling = output_dir.new_sibling(staging_name)
    staging = sibling or shared and shared / staging_name
    temp_dirs = [staging] if staging else []
    if sibling and output_dir.is_mounted:
        publisher = _MountedPublisher(output_dir, staging)
    elif staging and output_dir.shares_store_with(staging):
        publisher = Publisher(output_dir, staging)
    elif output_dir.is_object_store:
        publisher = _CopyingPublisher(output_dir, staging)
    else:
        temp_dirs.append(output_dir / staging_name)
        publisher = _CopyAndRenamePublisher(
            output_dir, staging, overflow=output_dir / staging_name
        )
    try:
        yield publisher
    finally:
        for temp_dir in temp_dirs:
            with suppress(OSError):
                temp_dir.filesystem.delete_dir(temp_dir.path())
